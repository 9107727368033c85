"""Corpus table access and conventions shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    shiftright,
    struct,
)

from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``conversations`` from any directory Spark can access."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(col(column)), lit(""))


def held_out() -> Column:
    """Flag documents in the held-out fold (25%), which must not be used for training. Null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == HELD_OUT_FOLD


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into (matched, unmatched) by whether ``doc_id`` is in ``ids``. Null ids are unmatched.

    The ids are packed into a bitmap with one 64-bit word per row. When ids are dense, far more of them fit under
    the broadcast threshold, which avoids shuffling the text.
    """
    word_index = shiftright(col("doc_id").cast("long"), 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap_df = materialize(
        ids.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")),
        "id-bits",
        max_rows=ids.count(),
    )
    joined_df = lookup_join(
        docs.select(struct("*").alias("row"), word_index, bit_mask.alias("bit")),
        bitmap_df,
        ["word"],
        "left",
    )
    is_matched = expr("coalesce(bits & bit, 0) <> 0")
    return joined_df.filter(is_matched).select("row.*"), joined_df.filter(
        ~is_matched
    ).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    The ids are counted first, so no text is shuffled when there are no duplicates.
    """
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    duplicates_df, unique_df = split_by_ids(docs, duplicate_ids)
    max_row = max_by(struct("*"), struct("text", struct("*").cast("string")))
    deduplicated_df = (
        duplicates_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return deduplicated_df.unionByName(unique_df)
