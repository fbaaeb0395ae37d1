"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, so a lost executor costs a re-read instead of a recomputation. It also
provides the exact row count used for broadcast decisions.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.paths import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_dirs: dict[str | None, str] = {}


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors. It is deleted when this process exits."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir not in _run_dirs:
        _run_dirs[checkpoint_dir] = _create_run_dir(spark, checkpoint_dir)
    return f"{_run_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex[:12]}"


def _create_run_dir(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if checkpoint_dir:
        run_dir = SharedPath(spark, f"{checkpoint_dir}/tillroll-{uuid.uuid4().hex}")
        run_dir.make_folder()
    elif spark.sparkContext.master.startswith("local"):
        run_dir = SharedPath(spark, Path(tempfile.mkdtemp(prefix="tillroll-")).as_uri())
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    atexit.register(run_dir.discard)
    return run_dir.qualified()


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table, with the row count and metrics collected during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the files without waiting for process exit; `frame` cannot be read afterwards."""
        SharedPath(self.frame.sparkSession, self._path).discard()

    def __enter__(self) -> DataFrame:
        """Return the table's DataFrame. Its files are deleted when the context exits."""
        return self.frame

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(df: DataFrame, prefix: str, **metrics: Column) -> MaterializedTable:
    """Write `df` to a scratch table, computing the aggregate `metrics` in the same pass."""
    spark = df.sparkSession
    path = scratch_dir(spark, prefix)
    observed_df, observation = observe_metrics(df, **metrics)
    observed_df.write.parquet(path)
    metric_values = observation.get
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path),
        metric_values["rows"],
        metric_values,
        path,
    )


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation that collects `rows` and `metrics` on the next action, without an extra scan."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        df.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )
