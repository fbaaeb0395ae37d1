"""Spark session setup for the command-line jobs, and helpers for concurrent actions and task sizing."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few batches, so it can keep a writer open for each instead of sorting by batch.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression takes longer than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Order lines take 20 to 30 times their Parquet size in a sort buffer, so Spark's default 128 MB would need gigabytes.
SMALL_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    # Lowered proportionally, so that small files are still packed into one task.
    "spark.sql.files.openCostInBytes": 256 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
# Writer options for small row groups, so that Parquet files of any size can be split across small tasks.
SMALL_ROW_GROUP_CONF = {"parquet.block.size": 4 * 2**20}
# One open writer per output partition avoids sorting by the partition columns. There are 48 batches per day.
SMALL_TASK_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}

_small_tasks_lock = threading.Lock()
# Per session: the number of active `small_tasks` contexts and the config to restore when the last one exits.
_small_task_contexts: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


def build_session(
    app_name: str = "tillroll", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run Spark actions concurrently, so that small writes use the task slots a large one leaves idle.

    All actions finish before this returns or raises, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce partition sizes so that tasks can sort or aggregate in memory, regardless of input size.

    The config is session-wide, so it also affects other threads until the last active context exits. Sizes that are
    already smaller are left unchanged. A task cannot read less than one Parquet row group.
    """
    with _small_tasks_lock:
        ref_count, previous_conf = _small_task_contexts.get(spark) or (
            0,
            _apply_small_task_conf(spark),
        )
        _small_task_contexts[spark] = ref_count + 1, previous_conf
    try:
        yield
    finally:
        with _small_tasks_lock:
            ref_count, previous_conf = _small_task_contexts.pop(spark)
            if ref_count > 1:
                _small_task_contexts[spark] = ref_count - 1, previous_conf
            else:
                _restore_conf(spark, previous_conf)


def _apply_small_task_conf(spark: SparkSession) -> dict[str, str | None]:
    """Apply the small-task settings where needed and return their previous values (None if unset)."""
    updates = {
        key: size
        for key, size in SMALL_TASK_SIZE_CONF.items()
        if _parse_byte_size(spark.conf.get(key)) > size
    }
    updates |= {
        key: count
        for key, count in SMALL_TASK_WRITER_CONF.items()
        if int(spark.conf.get(key)) < count
    }
    previous_conf = {key: spark.conf.get(key, None) for key in updates}
    for key, value in updates.items():
        spark.conf.set(key, value)
    return previous_conf


def _restore_conf(spark: SparkSession, previous_conf: Mapping[str, str | None]) -> None:
    for key, value in previous_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as '4096', '16m' or '64MB', to a number of bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
