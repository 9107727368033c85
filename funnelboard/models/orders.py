"""Predict, at the time an order reaches IO, whether it will be activated and how long that will take.

Both models are additive in a few categorical features. Orders with identical features are aggregated into one
weighted row before fitting, so the history is scanned once and the cost per iteration does not grow with it.
Feature hashing avoids the need for a vocabulary, and null and unseen values contribute nothing.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, explode, hour, lit, log, when

from funnelboard.functions.clock import (
    follows_within,
    seconds_between,
    timestamp_ntz_literal,
)
from funnelboard.operators.funnel import filter_in_scope
from funnelboard.scratch import materialize, new_scratch_path
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

PREDICTORS = (
    "branch",
    "wok",
    "sto_co",
    "channel_name",
    "payment_method",
    "product_commercial_name",
    "io_hour",
)
SUCCESS_WINDOW = timedelta(days=7)
MAX_INSTALL_DURATION = timedelta(days=30)

_NUM_FEATURES = 1 << 15
# L2 strength: the effective number of orders at which a feature value's coefficient is shrunk by half.
_COMPLETION_REGULARIZATION = 8.0
_INSTALL_TIME_REGULARIZATION = 6.0


def with_success(sales: DataFrame) -> DataFrame:
    """Filter to sales that reached IO and add ``succeeded``: whether PS followed within ``SUCCESS_WINDOW``."""
    io_sales = sales.filter(col("io_ts").isNotNull())
    return io_sales.withColumn(
        "succeeded", follows_within("io_ts", "ps_ts", SUCCESS_WINDOW)
    )


def train_completion(train_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to ``with_success`` rows and save it to a new directory."""
    aggregated = (
        _with_hour(train_df)
        .groupBy(*PREDICTORS, col("succeeded").cast("double").alias("label"))
        .count()
    )
    weighted_df, total_weight = _training_rows(aggregated, prior_labels=[0.0, 1.0])
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_COMPLETION_REGULARIZATION / total_weight,
        standardization=False,
        tol=1e-4,
    )
    estimator.fit(weighted_df).save(model_path)


def predict_completion(sales: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` that each sale is activated within ``SUCCESS_WINDOW``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(_with_hour(sales))
    )
    predictions = scored.withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
    return predictions.drop("io_hour", "features", "rawPrediction", "prediction")


def ps_completion_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 5, 13),
    known_before: date = date(2024, 5, 28),
    spec: ReportSpec = DEFAULT_SPEC,
    model_path: str | None = None,
) -> DataFrame:
    """Predict at IO how likely each order is to reach PS within a week, so at-risk orders can be prioritized.

    Scoring starts one week after ``train_before``, once all training labels are known. Orders that reach IO on or
    after ``known_before`` have an incomplete observation window, so their ``succeeded`` is null.
    """
    model_path = model_path or new_scratch_path(spark, "ps-completion")
    sales = with_success(filter_in_scope(Tables(spark, data_dir).orders, spec))
    io_ts = col("io_ts")
    train_completion(
        sales.filter(io_ts < timestamp_ntz_literal(train_before)), model_path
    )
    scored = predict_completion(
        sales.filter(io_ts >= timestamp_ntz_literal(train_before + SUCCESS_WINDOW)),
        model_path,
    )
    succeeded = when(io_ts < timestamp_ntz_literal(known_before), col("succeeded"))
    return scored.select(
        "order_id", "io_ts", succeeded.alias("succeeded"), "probability"
    )


def with_install_hours(sales: DataFrame) -> DataFrame:
    """Filter to sales whose PS followed IO within ``MAX_INSTALL_DURATION`` and add the duration as ``actual_hours``."""
    installed = sales.filter(
        (col("ps_ts") > col("io_ts"))
        & follows_within("io_ts", "ps_ts", MAX_INSTALL_DURATION)
    )
    return installed.withColumn(
        "actual_hours", seconds_between("io_ts", "ps_ts").cast("double") / 3600
    )


def train_install_time(train_df: DataFrame, model_path: str) -> None:
    """Fit a ridge regression to the logarithm of ``actual_hours`` and save it to a new directory.

    Install times are long-tailed. The log scale makes the model estimate the typical duration rather than the mean.
    """
    aggregated = (
        _with_hour(train_df)
        .groupBy(*PREDICTORS)
        .agg(avg(log("actual_hours")).alias("label"), count("*").alias("count"))
    )
    weighted_df, total_weight = _training_rows(aggregated, prior_labels=[math.log(24)])
    estimator = LinearRegression(
        weightCol="count",
        regParam=_INSTALL_TIME_REGULARIZATION / total_weight,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    estimator.fit(weighted_df).save(model_path)


def predict_install_time(sales: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_hours`` from IO to PS."""
    scored = LinearRegressionModel.load(model_path).transform(
        _hash_features(_with_hour(sales))
    )
    return scored.withColumn("predicted_hours", exp("prediction")).drop(
        "io_hour", "features", "prediction"
    )


def install_time_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 5, 20),
    spec: ReportSpec = DEFAULT_SPEC,
    model_path: str | None = None,
) -> DataFrame:
    """Train on activations before ``train_before`` and predict the hours from IO to PS for later ones."""
    model_path = model_path or new_scratch_path(spark, "install-time")
    sales = with_install_hours(filter_in_scope(Tables(spark, data_dir).orders, spec))
    is_training = col("ps_ts") < timestamp_ntz_literal(train_before)
    train_install_time(sales.filter(is_training), model_path)
    scored = predict_install_time(sales.filter(~is_training), model_path)
    return scored.select("order_id", "io_ts", "actual_hours", "predicted_hours")


def _with_hour(sales: DataFrame) -> DataFrame:
    return sales.withColumn("io_hour", hour("io_ts").cast("string"))


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        numFeatures=_NUM_FEATURES, inputCols=list(PREDICTORS), outputCol="features"
    ).transform(df)


def _training_rows(
    aggregated: DataFrame, prior_labels: list[float]
) -> tuple[DataFrame, int]:
    """Return the weighted training rows and their total weight.

    Adding one row with null features per prior label keeps the fit well-defined when the history is empty or has
    only one class.
    """
    single_row_df = aggregated.sparkSession.range(1, numPartitions=1)
    prior_df = single_row_df.select(
        explode(lit(prior_labels)).alias("label"), lit(1).alias("count")
    )
    weighted_df = materialize(
        aggregated.unionByName(prior_df, allowMissingColumns=True), "training"
    )
    return _hash_features(weighted_df), weighted_df.agg(F.sum("count")).first()[0]
