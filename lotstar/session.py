"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the jobs run on any session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A star schema load overflows the default codegen cache, which would force recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("lotstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action on a few items, one thread each, so that small jobs do not wait for large ones."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently and wait for all of them. Raise the first failure in argument order."""
    map_concurrently(spark, lambda step: step(), steps)
