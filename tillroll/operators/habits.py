"""Reports on order timing and reorder behaviour.

Lines are pre-aggregated per order before being joined to orders. Each join therefore handles only a few rows per
order, even for an order with millions of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.functions.numbers import (
    count_reorders,
    finite_or_null,
    percent,
    sum_or_zero,
)
from tillroll.operators.deliveries import get_latest_deliveries
from tillroll.operators.ranking import desc_with_tiebreakers
from tillroll.scratch import materialize

DAYS, HOURS = 7, 24
MAX_GAP_DAYS = 30
MAX_CART_POSITION = 20


def weekly_staffing_grid(orders: DataFrame) -> DataFrame:
    """Count orders and items for all 168 hours of the week, with each hour's share and rank within its day."""
    slot_cols = ["order_dow", "order_hour_of_day"]
    week_grid = orders.sparkSession.range(DAYS * HOURS, numPartitions=1).select(
        F.floor(F.col("id") / HOURS).cast("int").alias("order_dow"),
        (F.col("id") % HOURS).cast("int").alias("order_hour_of_day"),
    )
    demand = (
        orders.filter(
            F.col("order_dow").between(0, DAYS - 1)
            & F.col("order_hour_of_day").between(0, HOURS - 1)
        )
        .groupBy(slot_cols)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("product_count").alias("item_count"),
        )
    )
    day_window = Window.partitionBy("order_dow")
    return (
        week_grid.join(demand, slot_cols, "left")
        .fillna(0, ["order_count", "item_count"])
        .withColumn(
            "day_share_pct",
            percent(F.col("order_count"), F.sum("order_count").over(day_window)),
        )
        .withColumn(
            "busy_rank",
            F.row_number().over(
                day_window.orderBy(
                    *desc_with_tiebreakers("item_count", "order_hour_of_day")
                )
            ),
        )
    )


def department_time_mix(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines by department, day type and day period. A `lift` above 1 means the department is overrepresented."""
    order_periods = get_latest_deliveries(
        orders, "order_dow", "order_hour_of_day"
    ).select(
        "order_id",
        labels.day_type(F.col("order_dow")).alias("day_type"),
        labels.day_period(F.col("order_hour_of_day")).alias("period"),
    )
    line_counts = (
        lines.groupBy("order_id", "department")
        .count()
        .join(order_periods, "order_id")
        .groupBy("department", "day_type", "period")
        .agg(F.sum("count").alias("line_count"))
    )
    time_mix = materialize(line_counts, "time-mix", total=F.sum("line_count"))
    share_in_department = F.col("line_count") / F.sum("line_count").over(
        Window.partitionBy("department")
    )
    overall_share = F.sum("line_count").over(
        Window.partitionBy("day_type", "period")
    ) / F.lit(time_mix.metrics["total"])
    return time_mix.frame.withColumn("lift", share_in_department / overall_share)


def reorder_rate_by_gap(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the reorder rate by whole days since the prior order, capped at 30. Invalid gaps become null."""
    gap = F.col("days_since_prior_order")
    cleaned_orders = orders.withColumn(
        "days_since_prior_order", F.when(gap >= 0, finite_or_null(gap))
    )
    gap_days = F.floor(F.when(gap > MAX_GAP_DAYS, MAX_GAP_DAYS).otherwise(gap)).cast(
        "int"
    )
    baskets = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), count_reorders().alias("reorders")
    )
    return (
        get_latest_deliveries(cleaned_orders, "days_since_prior_order")
        .join(baskets, "order_id", "left")
        .groupBy(gap_days.alias("gap_days"))
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("lines").alias("line_count"),
            sum_or_zero("reorders").alias("reorder_count"),
        )
        .withColumn(
            "reorder_rate_pct", percent(F.col("reorder_count"), F.col("line_count"))
        )
    )


def reorder_rate_by_cart_position(lines: DataFrame) -> DataFrame:
    """Compute the reorder rate and cumulative share of lines by cart position within each department.

    Cart positions are capped at 20.
    """
    department_window = Window.partitionBy("department")
    running_total = F.sum("line_count").over(department_window.orderBy("cart_position"))
    return (
        lines.filter(F.col("add_to_cart_order") >= 1)
        .groupBy(
            "department",
            F.least("add_to_cart_order", F.lit(MAX_CART_POSITION)).alias(
                "cart_position"
            ),
        )
        .agg(F.count("*").alias("line_count"), count_reorders().alias("reorder_count"))
        .withColumn(
            "reorder_rate_pct", percent(F.col("reorder_count"), F.col("line_count"))
        )
        .withColumn(
            "cumulative_pct",
            percent(running_total, F.sum("line_count").over(department_window)),
        )
    )
