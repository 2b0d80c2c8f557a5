"""Spark session configuration tuned for the jobs, plus partitioning and concurrency helpers."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress so well in Parquet that a few megabytes justify several tasks, and
    # their on-disk size would put tables that are far too large under the broadcast threshold.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.fileCompressionFactor": "4",
    # A run compiles more stages than the default 100 entries, and streams reuse theirs every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Target rows per task: this many narrow rows can be grouped and sorted in a few hundred megabytes.
TASK_ROWS = 1 << 19


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_SETTINGS, **(overrides or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for small but compute-heavy inputs that Spark would under-partition."""
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    # On a cluster, the currently allocated cores may be only a fraction of those available.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows round-robin into `get_parallelism` partitions."""
    return df.repartition(get_parallelism(df.sparkSession))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int, by_range: bool = False
) -> DataFrame:
    """Repartition up to `n_rows` rows by key, targeting at most `TASK_ROWS` rows per task.

    Spark never increases the partition count, and coalesces partitions by compressed size, which
    is small for these rows. The count is therefore left to Spark only for small tables.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(n_rows / TASK_ROWS)
    repartition = df.repartitionByRange if by_range else df.repartition
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return repartition(*keys)
    return repartition(max(required_partitions, get_parallelism(spark)), *keys)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent functions concurrently; return their results or raise the first one's error.

    Run sequentially, their small stages and straggler tasks would leave most of the cluster idle.
    """
    # One wrapper per function, because each holds a copy of Spark's mutable thread-local properties.
    wrapped_funcs = [inheritable_thread_target(spark)(func) for func in funcs]
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [pool.submit(copy_context().run, func) for func in wrapped_funcs]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, func: Callable[[Any], None], items: Iterable
) -> None:
    """Apply `func` to each item in order, two at a time, and stop submitting after an error."""
    futures = deque()
    with ThreadPoolExecutor(2) as pool:
        for item in items:
            if len(futures) == 2:
                futures.popleft().result()
            wrapped_func = inheritable_thread_target(spark)(func)
            futures.append(pool.submit(copy_context().run, wrapped_func, item))
        for future in futures:
            future.result()
