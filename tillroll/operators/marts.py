"""The five data marts that the dashboards read.

All are plain aggregations, which Spark combines map-side; distinct counts are shuffled by both group and value.
Skew towards one product or department therefore does not produce an oversized task.
Duplicate deliveries are not deduplicated, and strings are compared without normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import reorder_rate
from tillroll.operators.ranking import ascending_nulls_last, desc_with_tiebreakers

MART_ROW_LIMIT = 30

PRODUCT_KEY = ("product_id", "product_name")
DEPARTMENT_KEY = ("department_id", "department")
AISLE_KEY = ("aisle_id", "aisle", "department")
MART_KEYS = {
    "top_products": PRODUCT_KEY,
    "department_stats": DEPARTMENT_KEY,
    "aisle_stats": AISLE_KEY,
    "hourly_distribution": ("order_hour_of_day",),
    "dow_distribution": ("order_dow",),
}


def top_products(lines: DataFrame, n: int | None = MART_ROW_LIMIT) -> DataFrame:
    """Return the `n` most ordered products, or all if `n` is None. Here `order_count` counts lines."""
    products = lines.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("order_count"),
        F.sum("reordered").alias("reorder_count"),
        reorder_rate(F.sum("reordered"), F.count("*")).alias("reorder_rate"),
    )
    return products_by_volume(products, n)


def department_stats(lines: DataFrame) -> DataFrame:
    """Compute volume, distinct counts and reorder rate per department. Here `order_count` counts distinct orders."""
    departments = lines.groupBy(*DEPARTMENT_KEY).agg(
        F.count("*").alias("total_products_ordered"),
        F.count_distinct("product_id").alias("unique_products"),
        F.sum("reordered").alias("reorder_count"),
        F.count_distinct("order_id").alias("order_count"),
        reorder_rate(F.sum("reordered"), F.count("*")).alias("reorder_rate"),
    )
    return departments_by_volume(departments)


def aisle_stats(lines: DataFrame, n: int | None = MART_ROW_LIMIT) -> DataFrame:
    """Return line and distinct product counts for the top `n` aisles by volume, or all if `n` is None."""
    aisles = lines.groupBy(*AISLE_KEY).agg(
        F.count("*").alias("total_products_ordered"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return aisles_by_volume(aisles, n)


def hourly_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per hour of day. Hours with no orders are omitted."""
    return count_orders_by(orders, "order_hour_of_day")


def dow_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per day of week. Days with no orders are omitted."""
    return count_orders_by(orders, "order_dow")


def count_orders_by(orders: DataFrame, column: str) -> DataFrame:
    """Count orders per value of `column`, sorted by that value. Null and unknown values get their own rows."""
    return (
        orders.groupBy(column)
        .agg(F.count("*").alias("order_count"))
        .orderBy(ascending_nulls_last(column))
    )


def build_all_marts(orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Build all marts, keyed by warehouse table name."""
    return {
        "top_products": top_products(lines),
        "department_stats": department_stats(lines),
        "aisle_stats": aisle_stats(lines),
        "hourly_distribution": hourly_distribution(orders),
        "dow_distribution": dow_distribution(orders),
    }


def products_by_volume(products: DataFrame, n: int | None = None) -> DataFrame:
    """Sort the product mart by descending volume, optionally limited to `n` rows."""
    return _apply_limit(
        products.orderBy(desc_with_tiebreakers("order_count", *PRODUCT_KEY)), n
    )


def least_ordered_products(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` least ordered products in the product mart, sorted by ascending volume."""
    return products.orderBy(ascending_nulls_last("order_count", *PRODUCT_KEY)).limit(n)


def departments_by_volume(departments: DataFrame, n: int | None = None) -> DataFrame:
    """Sort the department mart by descending volume, optionally limited to `n` rows."""
    return _apply_limit(
        departments.orderBy(
            desc_with_tiebreakers("total_products_ordered", *DEPARTMENT_KEY)
        ),
        n,
    )


def aisles_by_volume(aisles: DataFrame, n: int | None = None) -> DataFrame:
    """Sort the aisle mart by descending volume, optionally limited to `n` rows."""
    return _apply_limit(
        aisles.orderBy(desc_with_tiebreakers("total_products_ordered", *AISLE_KEY)), n
    )


def _apply_limit(ranked: DataFrame, n: int | None) -> DataFrame:
    return ranked if n is None else ranked.limit(n)
