"""Helpers to create a SparkSession and run concurrent jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": False,
    # Recording a Python call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # A report run or micro-batch generates over a hundred classes; keep them cached for the next one.
    "spark.sql.codegen.cache.maxEntries": 2000,
}


def build_session(
    master: str | None = None, conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with ``conf`` overrides. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("funnelboard")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group. Any failure is raised after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
