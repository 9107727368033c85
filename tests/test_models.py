"""Tests for model accuracy on held-out rows, data leakage, and handling of sparse or edge-case data."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from funnelboard.models import duckdb_sql
from funnelboard.models.memos import fallout_memo_classifier
from funnelboard.models.orders import install_time_model, ps_completion_model
from funnelboard.models.peers import FEATURE_COLUMNS, sto_peer_groups, with_peer_group
from funnelboard.models.volume import closing_nowcast, daily_io_forecast
from tests.builders import at, make_sale, write_tables
from tests.compare import assert_matches_sql, collect_sorted, run_duckdb_query

# Maps each model to its prediction column and the reference SQL for its remaining columns.
KNOWN_COLUMNS = {
    ps_completion_model: ("probability", duckdb_sql.COMPLETION_OUTCOMES),
    install_time_model: ("predicted_hours", duckdb_sql.ACTUAL_INSTALL_HOURS),
    daily_io_forecast: ("forecast_io", duckdb_sql.ACTUAL_AND_BASELINE_IO),
    closing_nowcast: ("predicted_io", duckdb_sql.IO_AT_CUTOFFS),
    sto_peer_groups: ("peer_group", duckdb_sql.STO_FEATURES),
    fallout_memo_classifier: ("predicted_category", duckdb_sql.HELD_OUT_FALLOUTS),
}


@pytest.mark.parametrize("model", KNOWN_COLUMNS, ids=lambda model: model.__name__)
def test_every_edge_case_row_gets_a_prediction(
    spark, awkward_dir, empty_dir, model
) -> None:
    prediction_col, reference_sql = KNOWN_COLUMNS[model]
    for data_dir in (awkward_dir, empty_dir):
        result_df = model(spark, data_dir)
        assert_matches_sql(result_df.drop(prediction_col), reference_sql, data_dir)
        for (value,) in result_df.select(prediction_col).collect():
            assert isinstance(value, str) or (math.isfinite(value) and value >= 0)


def test_completion_model_meets_min_auc_and_is_calibrated(
    spark, sample_dir, large_dir
) -> None:
    for data_dir, min_auc in ((sample_dir, 0.58), (large_dir, 0.66)):
        labeled_pdf = (
            ps_completion_model(spark, data_dir).dropna(subset="succeeded").toPandas()
        )
        num_positives = labeled_pdf.succeeded.sum()
        concordant_pairs = (
            labeled_pdf.probability.rank()[labeled_pdf.succeeded].sum()
            - num_positives * (num_positives + 1) / 2
        )
        assert (
            concordant_pairs / (num_positives * (len(labeled_pdf) - num_positives))
            >= min_auc
        )
    assert labeled_pdf.probability.mean() == pytest.approx(
        labeled_pdf.succeeded.mean(), abs=0.05
    )


def test_install_time_model_beats_training_median_baseline(
    spark, sample_dir, large_dir
) -> None:
    for data_dir, max_mae_ratio in ((sample_dir, 1.0), (large_dir, 0.9)):
        [(median,)] = run_duckdb_query(duckdb_sql.MEDIAN_TRAINING_HOURS, data_dir)
        rows = install_time_model(spark, data_dir).collect()
        mae = fmean(abs(row.actual_hours - row.predicted_hours) for row in rows)
        assert mae < max_mae_ratio * fmean(
            abs(row.actual_hours - median) for row in rows
        )


def test_forecast_beats_training_mean_baseline(spark, large_dir) -> None:
    rows = daily_io_forecast(spark, large_dir).collect()
    forecast_error = sum(abs(row.actual_io - row.forecast_io) for row in rows)
    assert forecast_error <= 0.75 * sum(
        abs(row.actual_io - row.baseline_io) for row in rows
    )


def test_nowcast_beats_linear_extrapolation_baseline(spark, large_dir) -> None:
    rows = closing_nowcast(spark, large_dir).collect()
    assert all(row.predicted_io >= row.io_so_far for row in rows)
    baseline_error = sum(
        abs(row.final_io - row.io_so_far * 24 / (row.as_of.hour + 0.25)) for row in rows
    )
    assert (
        sum(abs(row.final_io - row.predicted_io) for row in rows)
        <= 0.75 * baseline_error
    )


def test_future_orders_do_not_leak_into_forecast_or_nowcast(spark, tmp_path) -> None:
    past_orders = [
        make_sale(io_ts=datetime(2024, 4, 1) + timedelta(hours=hours))
        for hours in range(49 * 24 + 12)
    ]
    future_orders = [make_sale(io_ts=at("05-20 12:15:01"))] * 500

    def collect_predictions(dir_name: str, orders: list[dict]) -> tuple:
        data_dir = write_tables(tmp_path / dir_name, order_detail=orders)
        nowcast_df = (
            closing_nowcast(spark, data_dir)
            .where("as_of <= '2024-05-20 12:15:00'")
            .drop("final_io")
        )
        return collect_sorted(
            daily_io_forecast(spark, data_dir).drop("actual_io")
        ), collect_sorted(nowcast_df)

    forecast, nowcast = collect_predictions("known", past_orders)
    assert collect_predictions("surge", past_orders + future_orders) == (
        forecast,
        nowcast,
    )
    assert [row[-1] for row in forecast] == [24.0] * 7


def test_peer_groups_explain_at_least_half_of_variance(
    spark, sample_dir, large_dir
) -> None:
    for data_dir in (sample_dir, large_dir):
        stos_pdf = sto_peer_groups(spark, data_dir).toPandas()
        features_pdf = stos_pdf[list(FEATURE_COLUMNS)]
        within_cluster_sse = (
            np.square(
                features_pdf
                - features_pdf.groupby(stos_pdf.peer_group).transform("mean")
            )
            .to_numpy()
            .sum()
        )
        assert set(stos_pdf.peer_group) == {0, 1, 2, 3}
        assert (
            within_cluster_sse
            <= 0.5 * np.square(features_pdf - features_pdf.mean()).to_numpy().sum()
        )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_all_peer_groups_are_used_when_most_stos_have_identical_features(
    spark, distinct: int
) -> None:
    shares = [0.0] * 300 + [1.0, 0.001, 0.000001, 0.999][: distinct - 1]
    features_df = spark.createDataFrame(
        [(share, 0.0, 0.0) for share in shares], list(FEATURE_COLUMNS)
    )
    assignments = collect_sorted(with_peer_group(features_df, 4).distinct())
    assert len(assignments) == distinct
    assert {row[-1] for row in assignments} == set(range(min(distinct, 4)))


def test_memo_classifier_meets_min_accuracy(spark, sample_dir) -> None:
    rows = (
        fallout_memo_classifier(spark, sample_dir)
        .dropna(subset="fallout_category")
        .collect()
    )
    assert fmean(row.predicted_category == row.fallout_category for row in rows) >= 0.75


def test_memo_classifier_uses_full_text_and_is_case_insensitive(
    spark, tmp_path
) -> None:
    # These memos are synthetic test data.
    training_examples = [("ports taken", "PORT FULL"), ("nobody home", "AWAY")]
    held_out_memos = [
        "PORTS TAKEN",
        "xx " * 20_000 + "ports",
        "xx " * 20_000 + "Nobody",
    ]
    fallout_fields = {"fallout_ts": at("05-01 09:00")}
    orders = [
        fallout_fields | {"c_engineermemo": memo, "fallout_category": category}
        for memo, category in training_examples
    ]
    orders += [
        fallout_fields | {"c_engineermemo": memo, "order_id": order_id}
        for order_id, memo in enumerate(held_out_memos)
    ]
    predictions_df = fallout_memo_classifier(
        spark, write_tables(tmp_path, order_detail=orders)
    )
    assert [row[-1] for row in collect_sorted(predictions_df)] == [
        "PORT FULL",
        "PORT FULL",
        "AWAY",
    ]


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path) -> None:
    order = make_sale(
        io_ts=at("05-21 09:00"),
        ps_ts=at("05-22 09:00"),
        fallout_ts=at("05-21 12:00"),
        c_engineermemo="",
    )
    data_dir = write_tables(tmp_path, order_detail=[order])
    assert ps_completion_model(spark, data_dir).first().probability == pytest.approx(
        0.5
    )
    assert install_time_model(spark, data_dir).first().predicted_hours == pytest.approx(
        24
    )
    assert fallout_memo_classifier(spark, data_dir).first().predicted_category is None
