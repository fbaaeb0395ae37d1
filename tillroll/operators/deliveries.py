"""Deduplicate and audit deliveries of order data to the landing zone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.batches import CYCLE_MINUTES, parse_batch_id, minutes_interval
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import union_with_source, union_all
from tillroll.operators.joins import join_skewed, prefilter_by_bitmap
from tillroll.schemas import ORDER_PRODUCTS, ORDERS

DELIVERY_KEY = ("order_id", "batch_id", "landed_at")


class BatchRange(NamedTuple):
    first: str | None
    last: str | None


def get_batch_range(df: DataFrame) -> BatchRange:
    """Return the minimum and maximum batch ids. Both are None if `df` is empty."""
    return BatchRange(
        *df.select("batch_id")
        .distinct()
        .agg(F.min("batch_id"), F.max("batch_id"))
        .first()
    )


def count_rows_per_batch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `row_count` and the number of distinct `order_ids` per fact table and batch."""
    combined = union_with_source(
        {ORDERS.name: orders, ORDER_PRODUCTS.name: lines}, "table_name"
    )
    return combined.groupBy("table_name", "batch_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("order_id").alias("order_ids")
    )


def get_latest_deliveries(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order with `columns` from its latest delivery. Ties are broken by `columns`, descending."""
    latest_record = F.max(F.struct("batch_id", "landed_at", *columns))
    latest = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest_record.alias("newest"))
    )
    return latest.select("order_id", *(f"newest.{name}" for name in columns))


def latest_baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct lines of each order's latest delivery, avoiding the skew of a window over `order_id`.

    An order delivered once with unique cart positions needs no deduplication. A per-delivery aggregate identifies
    these orders, so their lines pass through without a shuffle.
    """
    lines, delivery = lines.filter(F.col("order_id").isNotNull()), F.struct(
        "batch_id", "landed_at"
    )
    position_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("add_to_cart_order", F.lit(64))
    )
    delivery_stats = lines.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("lines"), F.bit_count(F.bit_or(position_bit)).alias("places")
    )
    dedup_candidates = (
        delivery_stats.groupBy("order_id")
        .agg(
            F.max(delivery).alias("newest"),
            F.sum("lines").alias("lines"),
            F.max("places").alias("places"),
        )
        .filter(~F.col("lines").eqNullSafe(F.col("places")))
    )
    unique_lines, candidate_lines = (
        prefilter_by_bitmap(lines, dedup_candidates, "order_id", how)
        for how in ("anti", "semi")
    )
    latest_deliveries, order_sizes = (
        dedup_candidates.select("order_id", name) for name in ("newest", "lines")
    )
    joined = join_skewed(
        candidate_lines, latest_deliveries, "order_id", "left", order_sizes
    )
    latest_lines = joined.filter(
        F.col("newest").isNull() | (delivery == F.col("newest"))
    )
    return unique_lines.union(latest_lines.select(*lines.columns).distinct())


def reconcile_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return deliveries whose line count differs from the declared basket size, e.g. after a partial write."""
    # Aggregating the union once avoids two aggregations and a full outer join.
    combined = union_all(
        orders.select(
            "batch_id", "order_id", F.lit(1).alias("is_order"), "product_count"
        ),
        lines.select("batch_id", "order_id", F.lit(1).alias("is_line")),
    )
    mismatch_type = (
        F.when(F.col("order_rows") == 0, "no_order")
        .when(F.col("actual_lines") == 0, "no_lines")
        .otherwise("count_differs")
    )
    return (
        combined.filter(F.col("order_id").isNotNull())
        .groupBy("batch_id", "order_id")
        .agg(
            F.count("is_order").alias("order_rows"),
            sum_or_zero("product_count").alias("expected_lines"),
            F.count("is_line").alias("actual_lines"),
        )
        .filter(F.col("expected_lines") != F.col("actual_lines"))
        .withColumn("problem", mismatch_type)
    )


def batch_delivery_report(orders: DataFrame) -> DataFrame:
    """Break down each batch's row count into new orders, previously seen orders, duplicates and rows with a null id.

    Late-arriving rows, which landed at least one full cycle after their batch started, are also counted.
    """
    is_late = F.col("landed_at") >= parse_batch_id(
        F.col("batch_id")
    ) + minutes_interval(CYCLE_MINUTES)
    has_id = F.col("order_id").isNotNull()
    return (
        orders.groupBy("order_id", "batch_id")
        .agg(F.count("*").alias("copies"), F.count_if(is_late).alias("late"))
        # After aggregation, even a hot order has only one row per batch, so window partitions stay small.
        .withColumn(
            "is_first",
            F.col("batch_id") == F.min("batch_id").over(Window.partitionBy("order_id")),
        )
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("order_rows"),
            sum_or_zero(F.when(~has_id, F.col("copies"))).alias("no_id_rows"),
            F.count_if(has_id & F.col("is_first")).alias("new_orders"),
            F.count_if(has_id & ~F.col("is_first")).alias("known_orders"),
            sum_or_zero(F.when(has_id, F.col("copies") - 1)).alias("repeat_rows"),
            F.sum("late").alias("late_rows"),
        )
    )
