"""Spark session setup for the CLI, and parallelism helpers."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Recording each column's Python call site takes several more JVM calls than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Folds and trials reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs keep state for every user ever seen, so they need a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return the task count needed to use every core with at most ``max_per_task`` units of work per task.

    Adaptive query execution sizes tasks by bytes, which is too coarse for stages with a high compute cost per row.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / max_per_task)
    )


def run_concurrently(spark: SparkSession, func: Callable, inputs: Iterable) -> list:
    """Apply ``func`` to each input in a thread pool, so that one Spark job can use the cores another leaves idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately so that it gets its own copy of the caller's job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), value)
            for value in inputs
        ]
        return [future.result() for future in futures]


def reduce_worker_gc_overhead() -> None:
    """Exclude the worker's existing objects from GC. Call this inside the tasks of jobs with many short tasks.

    A Python worker runs garbage collection after every task, which takes 50 ms with its libraries loaded.
    Freezing their objects makes later collections skip them.
    """
    if not gc.get_freeze_count():
        gc.freeze()
