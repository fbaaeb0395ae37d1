"""Shopping patterns: when orders are placed, and from which aisles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.operators.marts import aisles_by_volume, count_orders_by
from tillroll.operators.ranking import ascending_nulls_last, desc_with_tiebreakers


def orders_by_time_period(hourly_distribution: DataFrame) -> DataFrame:
    """Count orders per six-hour period of the day. Unknown hours are grouped under a null period."""
    period = labels.day_period(F.col("order_hour_of_day"), labels.PERIOD_LABELS)
    return _orders_per_label(hourly_distribution, "period", period)


def weekday_vs_weekend(
    dow_distribution: DataFrame, weekend: Sequence[int] = labels.WEEKEND_DAYS
) -> DataFrame:
    """Count orders on `weekend` days versus all other days."""
    return _orders_per_label(
        dow_distribution, "day_type", labels.day_type(F.col("order_dow"), weekend)
    )


def peak_vs_off_peak(
    hourly_distribution: DataFrame, peak: Sequence[int] = labels.PEAK_HOURS
) -> DataFrame:
    """Count orders in `peak` hours versus all other hours."""
    return _orders_per_label(
        hourly_distribution,
        "category",
        labels.hour_type(F.col("order_hour_of_day"), peak),
    )


def orders_by_day_of_week(dow_distribution: DataFrame) -> DataFrame:
    """Return order counts by day name, starting with Sunday."""
    return dow_distribution.orderBy(ascending_nulls_last("order_dow")).select(
        labels.day_name(F.col("order_dow")).alias("day"),
        F.col("order_count").alias("total_orders"),
        "order_dow",
    )


def orders_by_hour(hourly_distribution: DataFrame) -> DataFrame:
    """Return order counts by hour, starting at midnight."""
    return hourly_distribution.orderBy(
        ascending_nulls_last("order_hour_of_day")
    ).select(
        F.col("order_hour_of_day").alias("hour"),
        F.col("order_count").alias("total_orders"),
    )


def top_aisles(aisle_stats: DataFrame, n: int = 15) -> DataFrame:
    """Return the top `n` aisles by volume, with their departments."""
    return aisles_by_volume(aisle_stats, n).select(
        F.col("aisle").alias("aisle_name"),
        "department",
        F.col("total_products_ordered").alias("total_products"),
    )


def top_aisles_in_department(
    aisle_stats: DataFrame, department: str = "produce", n: int = 10
) -> DataFrame:
    """Return a department's top `n` aisles by volume, considering only the overall top aisles stored in the mart."""
    return top_aisles(aisle_stats.filter(F.col("department") == department), n).drop(
        "department"
    )


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per reported basket size, sorted by ascending size."""
    return count_orders_by(orders, "product_count").withColumnRenamed(
        "product_count", "basket_size"
    )


def _orders_per_label(mart: DataFrame, col_name: str, label_expr: Column) -> DataFrame:
    totals = mart.groupBy(label_expr.alias(col_name)).agg(
        F.sum("order_count").alias("total_orders")
    )
    return totals.orderBy(desc_with_tiebreakers("total_orders", col_name))
