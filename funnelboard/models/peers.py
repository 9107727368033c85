"""Cluster STOs into peer groups, so each is benchmarked against STOs with similar sales and installation profiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from funnelboard.functions.clock import follows_within
from funnelboard.operators.funnel import get_region_sales
from funnelboard.scratch import materialize
from funnelboard.settings import DEFAULT_SPEC, ReportSpec
from funnelboard.sources.tables import Tables

FEATURE_COLUMNS = ("ps_share", "fast_share", "ezw_share")
MIN_ORDERS = 5

_NUM_STARTS = 3
_MAX_EXTRA_STARTS = 20


def compute_sto_features(sales: DataFrame) -> DataFrame:
    """Compute each STO's share of orders that were activated, activated within a day, and in the EZW segment.

    Only STOs with at least ``MIN_ORDERS`` orders that reached IO are included.
    """
    conditions = (
        col("ps_ts").isNotNull(),
        follows_within("io_ts", "ps_ts", timedelta(days=1)),
        col("segment") == "ezw",
    )
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(FEATURE_COLUMNS, conditions)
    )
    return (
        sales.filter(col("io_ts").isNotNull() & col("sto").isNotNull())
        .groupBy("sto")
        .agg(count("*").alias("io"), *shares)
        .filter(col("io") >= MIN_ORDERS)
    )


def with_peer_group(sto_features: DataFrame, groups: int) -> DataFrame:
    """Add ``peer_group`` by running k-means on ``FEATURE_COLUMNS`` with several restarts.

    Select the model with the fewest empty clusters, breaking ties by lowest training cost.
    """
    stos = materialize(sto_features, "traits")
    assemble_features = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform
    points = materialize(stos.groupBy(*FEATURE_COLUMNS).count(), "points")
    groups = min(groups, points.count())
    if groups < 2:
        return stos.withColumn("peer_group", lit(0))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_empty_clusters = groups - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost

    # k-means|| may find too few centroids among near-identical points; random initialization on distinct points never does.
    models = []
    for seed, init_mode in enumerate(
        ["k-means||"] * _NUM_STARTS + ["random"] * _MAX_EXTRA_STARTS
    ):
        estimator = KMeans(
            k=groups,
            seed=seed,
            initMode=init_mode,
            weightCol="count",
            predictionCol="peer_group",
        )
        models.append(estimator.fit(assemble_features(points)))
        best_model = min(models, key=evaluate_model)
        if len(models) >= _NUM_STARTS and evaluate_model(best_model)[0] == 0:
            break
    return best_model.transform(assemble_features(stos)).drop("features")


def sto_peer_groups(
    spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC, groups: int = 4
) -> DataFrame:
    """Cluster STOs by conversion rate, activation speed and product mix."""
    return with_peer_group(
        compute_sto_features(get_region_sales(Tables(spark, data_dir).orders, spec)),
        groups,
    )
