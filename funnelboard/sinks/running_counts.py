"""Persistent counts that are updated incrementally, one batch at a time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelboard.operators.funnel import sum_aggs
from funnelboard.operators.grids import collect_distinct_dates
from funnelboard.scratch import cached
from funnelboard.sinks.ledger import MetadataStore
from funnelboard.sinks.parquet import DatePartitionedTable, replace_table


class RunningCounts:
    """Running counts per ``business_date`` and key, with each batch applied exactly once.

    A batch first stages the new totals for the affected dates, and then overwrites those partitions with them.
    If it fails before staging completes, the table is unchanged; if it fails later, recovery copies the staged
    totals again. Only the last batch's staged totals are retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, count_cols: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = ", ".join(
            [
                "business_date date",
                key_schema,
                *(f"{name} bigint" for name in count_cols),
            ]
        )
        self._counts = count_cols
        self._not_all_zero = " OR ".join(f"{name} <> 0" for name in count_cols)
        self._staged_path = f"{path}/staged"
        self._ledger = MetadataStore(spark, path)
        self.table = DatePartitionedTable(spark, f"{path}/counts", self._schema)

    def last_batch(self) -> int:
        """Return the ID of the last applied batch, or -1. A batch interrupted after staging is completed first."""
        state = self._ledger.read()
        if state.get("staged") != state.get("added"):
            self._copy_staged(
                state["staged"], collect_distinct_dates(self._staged(), "business_date")
            )
        return state.get("staged", -1)

    def add(self, batch: int, increments_df: DataFrame) -> DataFrame:
        """Apply increments, which may be negative, and return the new totals for the affected dates.

        Only those dates are rewritten. A row whose counts all drop to 0 is removed from the table.
        """
        if batch > self.last_batch():
            with cached(increments_df.filter(self._not_all_zero)) as nonzero_df:
                days = collect_distinct_dates(nonzero_df, "business_date")
                keys = [name for name in nonzero_df.columns if name not in self._counts]
                totals_df = (
                    self.table.read(days)
                    .unionByName(nonzero_df)
                    .groupBy(*keys)
                    .agg(*sum_aggs(self._counts))
                )
                replace_table(totals_df, self._staged_path)
            self._ledger.update(staged=batch)
            self._copy_staged(batch, days)
        return self._staged()

    def _staged(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._staged_path)

    def _copy_staged(self, batch: int, days: list[date]) -> None:
        self.table.replace_dates(self._staged().filter(self._not_all_zero), days)
        self._ledger.update(added=batch)
