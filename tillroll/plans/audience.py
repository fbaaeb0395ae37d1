"""Unique shoppers over time, estimated from HyperLogLog sketches that persist after a refresh discards the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillroll.operators.estimates import build_hll_sketches
from tillroll.operators.ranking import AssociativeAggregate, add_prefix_aggregates
from tillroll.schemas import LONG, TEXT, columns
from tillroll.sources.merged import MergedTable

BATCH_SUMMARY_SCHEMA = columns(
    batch_id=TEXT, part=TEXT, order_rows=LONG, users=BinaryType()
)
SUMMARY_KEY = ("batch_id", "part")


def get_batch_summary_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the summary table: a row count and an HLL sketch of up to about 16 KB per batch or batch part."""
    return MergedTable(
        spark, folder, BATCH_SUMMARY_SCHEMA, SUMMARY_KEY, _merge_summaries
    )


def upsert_batch_summaries(summaries: MergedTable, orders: DataFrame) -> None:
    """Upsert summaries of the batches in `orders`. Each batch or `part` must be complete; replays are idempotent."""
    if "part" not in orders.columns:
        orders = orders.withColumn("part", F.lit(None).cast(TEXT))
    summaries.merge_resolved(
        build_hll_sketches(orders, SUMMARY_KEY, "user_id").toDF(
            *BATCH_SUMMARY_SCHEMA.names
        )
    )


def estimate_unique_users(summaries: MergedTable) -> DataFrame:
    """Estimate per-batch and cumulative unique shoppers using only the stored summaries."""
    by_batch = summaries.read().groupBy("batch_id")
    batches = by_batch.agg(
        F.sum("order_rows").alias("order_rows"), F.hll_union_agg("users").alias("users")
    )
    sketch_union = AssociativeAggregate(F.col("users"), F.hll_union_agg, F.hll_union)
    cumulative_sketch = F.coalesce(
        F.hll_union("earlier_users", "users"), F.col("users")
    )
    return add_prefix_aggregates(
        batches, [F.col("batch_id")], earlier_users=sketch_union
    ).select(
        "batch_id",
        "order_rows",
        F.hll_sketch_estimate("users").alias("batch_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*SUMMARY_KEY).agg(
        F.max("order_rows").alias("order_rows"), F.hll_union_agg("users").alias("users")
    )
