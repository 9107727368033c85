"""Test the document filters: quality rules, language identification and quality ranking."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, split, when
from sentencepiece import SentencePieceProcessor

from funnelboard.llm import duckdb_sql, fertility, language, queries, ranking
from funnelboard.llm.corpus import held_out, read_table
from funnelboard.llm.language import LanguageModel, subword_bag
from funnelboard.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    random_text,
    load_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)

LATIN_TO_CYRILLIC = str.maketrans("abcdefghijklmnopqrstuvw", "абцдефгхийклмнопкрстувш")


@pytest.fixture(scope="module")
def pieces(spark) -> Vocabulary:
    return Vocabulary.read(spark, queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def language_model(spark, sample_dir) -> LanguageModel:
    return LanguageModel.fit(
        read_table(spark, sample_dir, "documents").filter(~held_out())
    )


def test_word_counts_match_sql(spark, sample_dir, pieces) -> None:
    boundary_texts = [
        "a b c d a b c",
        "a a a a",
        "x\n\nx\n \n \nx\r\n<#|>",
        random_text(1, 49),
        random_text(1, 50),
        random_text(1, 30) * 2,
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, *load_sample_texts(sample_dir)[:200]]
    metrics_df = fertility.compute_text_metrics(
        with_conflicting_columns(documents(spark, texts), "n_words script"), [pieces]
    )
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    assert_matches_sql(metrics_df, duckdb_sql.WORD_COUNTS, documents=table)


def test_fertility_metrics_match_hand_computed_values(spark, pieces) -> None:
    """The first text has four tokens, two distinct; the second encodes as a space plus four byte-fallback tokens."""
    docs_df = documents(spark, ["the of\nthe of", "\U0001f9ec", None])
    common, rare, empty = collect_sorted_by_id(
        fertility.compute_text_metrics(docs_df, [pieces])
    )
    assert (common.chars_per_token, common.byte_share, common.token_entropy) == (
        [13 / 4],
        [0],
        pytest.approx([0.5]),
    )
    assert (rare.chars_per_token, rare.byte_share, rare.token_entropy) == (
        [1 / 5],
        [4 / 5],
        [1],
    )
    assert (common.script, rare.script, empty.chars_per_token, empty.base_failed) == (
        "Latin",
        "Other",
        [0],
        True,
    )


def test_bands_fall_back_from_language_to_script(spark) -> None:
    baseline = (
        [("aa", "Latin", 4.0)] * 60
        + [("bb", "Latin", 2.0)] * 20
        + [("aa", "Greek", 1.0)] * 20
    )
    cases = [
        ("aa", "Latin", 2.0),
        ("bb", "Latin", 2.1),
        (None, "Greek", 1.1),
        ("cc", "Greek", 4.0),
        ("aa", "Han", 9.0),
    ]
    cases.append(("aa", "Han", 0.9))
    rows = [
        (doc_id, lang, script, [value])
        for doc_id, (lang, script, value) in enumerate(cases + baseline)
    ]
    metrics_df = spark.createDataFrame(
        rows, "doc_id long, lang string, script string, chars_per_token array<double>"
    )
    metrics_df = metrics_df.selectExpr(
        "*",
        "array(0D) AS byte_share",
        "array(1D) AS token_entropy",
        "false AS base_failed",
    )
    results = collect_sorted_by_id(
        fertility.apply_bands(
            with_conflicting_columns(metrics_df, "kept bands own row"),
            fertility.fit_bands(metrics_df),
        )
    )
    assert [row.kept for row in results] == [False, True, True, False, False, True] + [
        True
    ] * len(baseline)
    assert [row.band for row in results[:6]] == ["language"] * 2 + ["script"] * 2 + [
        "fallback"
    ] * 2
    assert (results[0].out_of_band, results[0].bands) == (["chars_per_token"], "clash")
    assert (
        fertility.apply_bands(
            metrics_df.limit(0), fertility.fit_bands(metrics_df.limit(0))
        ).collect()
        == []
    )


def test_bands_keep_good_documents_and_reject_low_quality_missed_by_fixed_rules(
    spark, sample_dir
) -> None:
    verdicts_df = queries.fertility_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rate_rows = (
        verdicts_df.groupBy("base_failed", "quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    keep_rates = {(failed, quality): rate for failed, quality, rate in rate_rows}
    assert keep_rates[False, 1] >= 0.99 and keep_rates[False, 0] <= 0.4
    assert keep_rates[True, 0] == keep_rates[True, 1] == 0


def test_metrics_and_verdicts_match_reference(spark, sample_dir, pieces) -> None:
    reference = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_VOCABULARY)
    )
    rows = collect_sorted_by_id(
        queries.fertility_verdicts(spark, sample_dir, [queries.PIECE_VOCABULARY])
    )
    by_language = defaultdict(list)
    for row, doc in zip(
        rows,
        collect_sorted_by_id(read_table(spark, sample_dir, "documents")),
        strict=True,
    ):
        if not row.base_failed:
            text = " ".join(doc.text.split())
            ids = reference.encode(text)
            n_windows = max(round(len(ids) / 128), 1)
            counts = Counter(
                (i * n_windows // len(ids), token) for i, token in enumerate(ids)
            ).values()
            entropy = 1 - sum(count * math.log(count) for count in counts) / len(
                ids
            ) / math.log(len(ids) / n_windows)
            metrics = [
                len(text) / len(ids),
                sum(map(reference.is_byte, ids)) / len(ids),
                entropy,
            ]
            assert (
                row.chars_per_token + row.byte_share + row.token_entropy
                == pytest.approx(metrics)
            )
            by_language[doc.lang].append((*metrics, row.kept))

    for results in map(np.array, by_language.values()):
        metrics = results[:, :3]
        keep_flags = results[:, 3]
        q1, median, q3 = np.percentile(metrics.round(3), [25, 50, 75], axis=0)
        lower_margin = np.maximum(3.5 * (q3 - q1), [0.2 * median[0], 1, 0.07])
        upper_margin = np.maximum(3.5 * (q3 - q1), [0.35 * median[0], 0.05, 1])
        assert np.array_equal(
            (
                (median - lower_margin <= metrics) & (metrics <= median + upper_margin)
            ).all(axis=1),
            keep_flags,
        )
    assert (
        fertility.compute_text_metrics(documents(spark, []), [pieces]).collect() == []
    )


def test_predictions_match_reference_forward_pass(
    spark, sample_dir, language_model
) -> None:
    def hash_to_bucket(subword: str) -> int:
        state = 0
        for char in subword:
            state = (state + ord(char)) * 0x9E3779B1 % 2**32
        return state >> 32 - language.BUCKET_BITS

    texts = [
        text[: 4 + 9 * i]
        for i, text in enumerate(load_sample_texts(sample_dir)[:60])
        if text[0].isalpha()
    ]
    for row in language_model.predict(documents(spark, texts)).collect():
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", row.text.lower())]
        subwords = (
            word[start : start + n]
            for word in words
            for n in range(1, 5)
            for start in range(len(word) - n + 1)
        )
        counts = Counter(
            hash_to_bucket(subword) for subword in subwords if subword != " "
        )
        hidden = np.average(
            language_model.embeddings[list(counts)],
            axis=0,
            weights=np.sqrt(list(counts.values())),
        )
        logits = (
            hidden
            @ language_model.output
            * language_model.scale
            * len(counts) ** language_model.exponent
        )
        assert row.lang_pred == language_model.languages[logits.argmax()]
        assert row.score == pytest.approx(
            1 / np.exp(logits - logits.max()).sum(), abs=1e-4
        )


def test_subwords_do_not_cross_word_boundaries() -> None:
    """Each "ab" yields the subwords a, b, _a, ab, b_, _ab, ab_ and _ab_."""
    assert subword_bag("Ab, 12 aB!").counts.tolist() == [2] * 8


def test_held_out_language_predictions_are_accurate_and_calibrated(
    spark, sample_dir, language_model
) -> None:
    held_out_df = read_table(spark, sample_dir, "documents").filter(held_out())
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    accuracy, acceptance_rate = (
        language_model.predict(held_out_df)
        .agg(avg(is_correct), avg(expr("int(accepted)")))
        .first()
    )
    assert accuracy >= 0.98 and acceptance_rate >= 0.98

    single_words_df = held_out_df.select(
        "lang", explode(F.slice(split("text", " "), 1, 20)).alias("text")
    )
    stats_df = (
        language_model.predict(single_words_df, 0.65)
        .groupBy("accepted")
        .agg(avg(is_correct), avg("score"))
    )
    rejected, accepted = sorted(stats_df.collect())
    assert rejected[1] < 0.7 < 0.9 < accepted[1] == pytest.approx(accepted[2], abs=0.05)


def test_default_thresholds_reject_unseen_latin_script_languages(
    spark, language_model
) -> None:
    # Synthetic sentences in Italian, Dutch, Portuguese, Polish, Finnish and Indonesian.
    texts = [
        "La settimana scorsa abbiamo visitato il vecchio mercato della città, dove i contadini vendono frutta.",
        "Vorige week bezochten wij de oude markt van de stad, waar de boeren elke ochtend fruit en kaas verkopen.",
        "Na semana passada visitámos o velho mercado da cidade, onde os agricultores vendem fruta e queijo.",
        "W zeszłym tygodniu odwiedziliśmy stary rynek miasta, gdzie rolnicy każdego ranka sprzedają owoce i ser.",
        "Viime viikolla kävimme kaupungin vanhalla torilla, jossa viljelijät myyvät hedelmiä ja juustoa joka aamu.",
        "Minggu lalu kami mengunjungi pasar tua di kota, tempat para petani menjual buah dan keju setiap pagi.",
    ]
    assert not any(
        row.accepted
        for row in language_model.predict(documents(spark, texts)).collect()
    )


def test_language_prediction_handles_edge_case_texts(spark, language_model) -> None:
    texts = [
        "12 + 3 = 15 \U0001f600",
        random_text(4, 300).translate(LATIN_TO_CYRILLIC),
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_sorted_by_id(
        language_model.predict(
            with_conflicting_columns(documents(spark, texts), "score accepted lang")
        )
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (language_model.languages if has_letter else ["und"])
        assert (
            0 < row.score <= 1
            if has_letter
            else (row.score, row.accepted) == (0, False)
        )
    assert not predictions[1].accepted


def test_training_ignores_row_order_duplicates_and_invalid_rows(
    spark, sample_dir
) -> None:
    docs_df = (
        read_table(spark, sample_dir, "documents")
        .filter("doc_id < 30")
        .select("doc_id", "text", "lang")
    )
    invalid_df = spark.createDataFrame(
        [(None, "abc", "xx"), (-1, None, "xx"), (-2, "abc", None)], docs_df.schema
    )
    clean_model = LanguageModel.fit(docs_df)
    noisy_model = LanguageModel.fit(
        docs_df.union(invalid_df).union(docs_df).repartition(3)
    )
    assert clean_model.languages == noisy_model.languages and np.array_equal(
        clean_model.embeddings, noisy_model.embeddings
    )

    untrained_model = LanguageModel.fit(docs_df.limit(0))
    assert {row.lang_pred for row in untrained_model.predict(docs_df).collect()} == {
        "und"
    }
    assert untrained_model.predict(docs_df.limit(0)).collect() == []


def test_held_out_quality_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
) -> None:
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = queries.quality_scores(spark, sample_dir)
    positive_rates = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert dict(positive_rates)[0] <= 0.1 and dict(positive_rates)[1] >= 0.97

    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_by_id(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(scored_df)


def test_ranker_learns_order_from_preferences_and_thresholds_by_quantile(spark) -> None:
    """Each document is preferred to the next, which has one more capital letter."""
    texts = ["A" * n_upper + "a" * (40 - n_upper) for n_upper in range(40)]
    features_df = ranking.with_features(documents(spark, texts))
    ranker = ranking.Ranker.fit(
        features_df, spark.range(41).selectExpr("id AS winner", "id + 1 AS loser")
    )
    results = collect_sorted_by_id(
        ranker.judge(features_df, ranker.threshold(features_df, 0.25)).withColumn(
            "strength", ranker.strength()
        )
    )
    assert all(
        better.strength > worse.strength and better.score >= worse.score
        for better, worse in pairwise(results)
    )
    assert [row.kept for row in results] == [True] * 30 + [False] * 10


def test_ranker_matches_reference_pairwise_fit_and_quantile(spark, sample_dir) -> None:
    texts = load_sample_texts(sample_dir)[:300]
    features = np.array(
        [ranking.extract_text_features(text.encode()) for text in texts], float
    )
    pairs = [
        sorted(pair, key=lambda doc_id: -len(texts[doc_id]))
        for pair in pairwise(range(300))
    ]
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    feature_scale = np.sqrt((differences**2).mean(axis=0)) + 0.01
    scaled = differences / feature_scale
    weights = np.zeros(len(feature_scale))
    for _ in range(20_000):
        weights += 0.002 * (scaled.T @ (1 / (1 + np.exp(scaled @ weights))) - weights)

    features_df = ranking.with_features(documents(spark, texts))
    ranker = ranking.Ranker.fit(
        features_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    assert np.array(ranker.weights) * feature_scale == pytest.approx(weights, abs=1e-4)
    strengths = features @ (weights / feature_scale)
    assert np.mean(strengths < ranker.threshold(features_df, 0.4)) == pytest.approx(
        0.4, abs=0.005
    )


@pytest.mark.parametrize(
    "texts, quality", [(EDGE_CASE_TEXTS, 1), (EDGE_CASE_TEXTS, 0), ([], 1)]
)
def test_single_class_labels_keep_all_edge_case_rows(
    spark, texts: list, quality: int
) -> None:
    features_df = ranking.with_features(
        with_conflicting_columns(documents(spark, texts), "features score kept quality")
    ).cache()
    rows = [
        (0, quality),
        (0, quality),
        (1, None),
        (None, 1 - quality),
        (500, 1 - quality),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    ranker, threshold = queries.fit_quality_ranker(features_df, labels_df)
    results = ranker.judge(features_df, threshold).collect()
    assert [
        row.kept and ranking.PASS_THRESHOLD <= row.score <= 1 for row in results
    ] == [True] * len(texts)
