"""Helpers for starting streaming queries and persisting their results.

Each job stores its checkpoint and output in the same directory to keep them in sync. With `every=None` it processes
all available data and stops; with a trigger interval such as "30 minutes" it keeps running.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.schemas import LONG, columns
from tillroll.sources.merged import MergedTable

# State grows with the number of orders processed, so use RocksDB to keep it on executor disk instead of the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in `job_dir`."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_conf(spark):
        return writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()


@dataclass(frozen=True)
class UpsertSink:
    """A table sink that stores the latest row per `key` of a streaming aggregation."""

    schema: StructType
    key: Sequence[str]

    def start(
        self, aggregated_df: DataFrame, job_dir: str, every: str | None
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of each micro-batch. Replaying a micro-batch is idempotent."""
        table = self._table(aggregated_df.sparkSession, job_dir)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge_resolved(batch_df.withColumn("micro_batch", F.lit(batch_id)))

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return start(aggregated_df.sparkSession, writer, job_dir, every)

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Read the current output of the job in `job_dir`. Can be called while the job is running."""
        return self._table(spark, job_dir).read().drop("micro_batch")

    def _table(self, spark: SparkSession, job_dir: str) -> MergedTable:
        return MergedTable(
            spark,
            f"{job_dir}/table",
            columns(*self.schema, micro_batch=LONG),
            self.key,
            self._latest,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(col_name for col_name in df.columns if col_name not in self.key)
        )
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(value_struct, "micro_batch").alias("values")
        )
        return latest_df.select(*self.key, "values.*")


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STATE_STORE_CONF` for keys not already set. A query copies the session config on start."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
