"""Stream-stream join of orders and order lines that adds the user ID to each line.

Rows are buffered in Parquet, partitioned by landing hour, instead of in the executors' state store. Each micro-batch
writes its rows there and joins against neighbouring hours only. As a result, there is no watermark to drop late rows,
a backlog can be split at any point, and a skewed order key is spread across tasks as in any batch join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.batches import to_timestamp_ltz, minutes_interval
from tillroll.operators.baskets import join_order_users
from tillroll.operators.frames import union_with_source
from tillroll.paths import SharedPath
from tillroll.schemas import LONG, TEXT, UTC_TIME, columns
from tillroll.scratch import observe_metrics
from tillroll.sources.merged import MergedTable
from tillroll.streaming.runner import start

MATCHES = columns(batch_id=TEXT, order_id=LONG, user_id=LONG, product_id=LONG)
ARRIVALS = columns(*MATCHES, side=TEXT, landed_at=UTC_TIME)
WAITING = columns(*ARRIVALS, hour=LONG, micro_batch=LONG)


def match_orders_and_lines(
    orders: DataFrame,
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    within_minutes: int = 30,
) -> StreamingQuery:
    """Join orders and lines of the same delivery that land at most `within_minutes` apart, and upsert the matches.

    Either side may arrive first, and both streams may be out of order.
    """
    spark = orders.sparkSession
    matches_table = get_matches_table(spark, folder)

    def join_micro_batch(batch_df: DataFrame, micro_batch: int) -> None:
        if hours := _write_micro_batch(batch_df, f"{folder}/waiting", micro_batch):
            candidates_df = _read_nearby_partitions(
                spark, f"{folder}/waiting", hours, math.ceil(within_minutes / 60)
            )
            matches_table.merge(
                _new_matches(candidates_df, micro_batch, within_minutes)
            )

    events_df = union_with_source({"order": orders, "line": lines}, "side").filter(
        F.col("order_id").isNotNull()
    )
    return start(
        spark,
        events_df.select(ARRIVALS.names).writeStream.foreachBatch(join_micro_batch),
        folder,
        every,
    )


def get_matches_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of distinct matches. Late redeliveries and replayed micro-batches add no duplicates."""
    return MergedTable(
        spark, f"{folder}/table", MATCHES, MATCHES.names, lambda df: df.distinct()
    )


def _write_micro_batch(batch_df: DataFrame, folder: str, micro_batch: int) -> list[int]:
    """Write the distinct rows, overwriting any previous attempt, and return the hour partitions written."""
    hour = F.floor(F.unix_seconds(to_timestamp_ltz(F.col("landed_at"))) / 3600)
    output_df = batch_df.distinct().withColumns(
        {"hour": hour, "micro_batch": F.lit(micro_batch)}
    )
    observed_df, observation = observe_metrics(
        output_df.hint("rebalance", "hour"), hours=F.collect_set("hour")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("hour", "micro_batch").parquet(folder)
    return observation.get["hours"]


def _read_nearby_partitions(
    spark: SparkSession, folder: str, hours: list[int], reach: int
) -> DataFrame:
    """Read the partitions within `reach` hours of the given ones, without listing any other partition."""
    candidate_paths = sorted(
        {
            f"{folder}/hour={hour + offset}"
            for hour in hours
            for offset in range(-reach, reach + 1)
        }
    )
    existing_paths = (
        path for path in candidate_paths if SharedPath(spark, path).exists()
    )
    return (
        spark.read.schema(WAITING).option("basePath", folder).parquet(*existing_paths)
    )


def _new_matches(rows: DataFrame, micro_batch: int, within_minutes: int) -> DataFrame:
    """Return the matches where at least one side arrived in this micro-batch."""

    def select_side(side: str, value_col: str) -> DataFrame:
        metadata_cols = (
            F.col(name).alias(f"{side}_{name}")
            for name in ("batch_id", "landed_at", "micro_batch")
        )
        return rows.filter(F.col("side") == side).select(
            "order_id", value_col, *metadata_cols
        )

    return (
        join_order_users(
            select_side("line", "product_id"), select_side("order", "user_id")
        )
        .filter(F.col("line_batch_id") == F.col("order_batch_id"))
        .filter(
            F.abs(F.col("line_landed_at") - F.col("order_landed_at"))
            <= minutes_interval(within_minutes)
        )
        .filter(F.greatest("line_micro_batch", "order_micro_batch") == micro_batch)
        .withColumnRenamed("order_batch_id", "batch_id")
    )
