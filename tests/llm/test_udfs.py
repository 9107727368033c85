"""Test the Arrow batch size limit for Python UDFs."""

from __future__ import annotations

from pyspark.sql.functions import col

from funnelboard.llm.udfs import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batch_size,
    with_udf_columns,
)


def test_text_exceeding_batch_size_is_not_truncated(spark) -> None:
    session = spark.newSession()
    df = session.range(3, numPartitions=1).selectExpr(
        f"repeat('a', int(id * {BATCH_BYTES})) AS text"
    )
    with_lengths = with_udf_columns(
        df, lambda text: (len(text),), "length long", col("text")
    )
    assert [row.length for row in with_lengths.drop("text").collect()] == [
        0,
        BATCH_BYTES,
        2 * BATCH_BYTES,
    ]
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == str(BATCH_BYTES)


def test_preserves_user_configured_batch_size(spark) -> None:
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1000000")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "1000000"
