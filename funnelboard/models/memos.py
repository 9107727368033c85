"""Classify the reason for a blocked installation from the crew's free-text memo."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelboard.functions.clock import timestamp_ntz_literal
from funnelboard.scratch import new_scratch_path
from funnelboard.sources.tables import Tables

_NUM_FEATURES = 1 << 13
# Smoothing applies to every hash bucket, even empty ones, so a larger value would outweigh a rare category's term counts.
_SMOOTHING = 0.01


def train_memo_classifier(train_df: DataFrame, model_path: str) -> None:
    """Fit naive Bayes to predict ``fallout_category`` from ``c_engineermemo`` and save it to a new directory.

    Both columns must be non-null. The whole memo is lowercased, and term frequencies are binary. Training takes
    a single aggregation, and feature hashing keeps the model size fixed.
    """
    label_indexer = StringIndexer(inputCol="fallout_category", outputCol="label").fit(
        train_df
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="c_engineermemo",
                outputCol="words",
                pattern=r"[\p{L}\p{N}]+",
                gaps=False,
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=_SMOOTHING),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
    )
    pipeline.fit(label_indexer.transform(train_df)).save(model_path)


def predict_category(memos: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_category``. Every row must have a memo."""
    return (
        PipelineModel.load(model_path)
        .transform(memos)
        .select(*memos.columns, "predicted_category")
    )


def fallout_memo_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 5, 20),
    model_path: str | None = None,
) -> DataFrame:
    """Train on labeled memos before ``train_before`` and predict fallout categories for later and unlabeled ones."""
    output_cols = ["order_id", "fallout_ts", "fallout_category"]
    fallouts = Tables(spark, data_dir).orders.filter(
        "fallout_ts IS NOT NULL AND c_engineermemo IS NOT NULL"
    )
    memos = fallouts.select(*output_cols, "c_engineermemo")
    is_training = col("fallout_category").isNotNull() & (
        col("fallout_ts") < timestamp_ntz_literal(train_before)
    )
    train_df = memos.filter(is_training)
    holdout_df = memos.filter(~is_training)
    if train_df.isEmpty():
        return holdout_df.select(
            *output_cols, lit(None).cast("string").alias("predicted_category")
        )
    model_path = model_path or new_scratch_path(spark, "fallout-memos")
    train_memo_classifier(train_df, model_path)
    return predict_category(holdout_df, model_path).drop("c_engineermemo")
