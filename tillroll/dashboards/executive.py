"""Executive summary cards: KPIs and top-selling departments and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import percent, sum_or_zero
from tillroll.operators.frames import union_all
from tillroll.operators.marts import (
    AISLE_KEY,
    DEPARTMENT_KEY,
    MART_ROW_LIMIT,
    departments_by_volume,
    products_by_volume,
)
from tillroll.operators.ranking import desc_with_tiebreakers

KPI_COLUMNS = (
    "total_orders",
    "total_products_ordered",
    "unique_users",
    "avg_basket_size",
    "reorder_rate_pct",
    "unique_products",
    "total_departments",
    "total_aisles",
)


def kpi_total_orders(orders: DataFrame) -> DataFrame:
    """Count order rows, including redelivered records."""
    return _aggregate_order_kpis(orders).select("total_orders")


def kpi_total_products_ordered(order_products: DataFrame) -> DataFrame:
    """Count order lines."""
    return _aggregate_line_kpis(order_products).select("total_products_ordered")


def kpi_unique_users(orders: DataFrame) -> DataFrame:
    """Count distinct users."""
    return _aggregate_order_kpis(orders).select("unique_users")


def kpi_avg_basket_size(orders: DataFrame) -> DataFrame:
    """Return the mean reported basket size, including empty baskets."""
    return _aggregate_order_kpis(orders).select("avg_basket_size")


def kpi_reorder_rate(order_products: DataFrame) -> DataFrame:
    """Return the percentage of order lines that are reorders."""
    return _aggregate_line_kpis(order_products).select("reorder_rate_pct")


def kpi_unique_products(order_products: DataFrame) -> DataFrame:
    """Count distinct product names. Product IDs that share a name count once."""
    return _aggregate_line_kpis(order_products).select("unique_products")


def kpi_total_departments(department_stats: DataFrame) -> DataFrame:
    """Count distinct department names."""
    return department_stats.agg(
        F.count_distinct("department").alias("total_departments")
    )


def kpi_total_aisles(aisle_stats: DataFrame) -> DataFrame:
    """Count the aisles in the aisle mart, which contains only the top aisles by volume."""
    return aisle_stats.agg(F.count("*").alias("total_aisles"))


def kpi_mean_product_reorder_rate(top_products: DataFrame) -> DataFrame:
    """Average the top products' reorder rates (unweighted), using decimals so row order cannot affect rounding."""
    mean_rate = F.avg(F.col("reorder_rate").cast("decimal(18,2)"))
    return top_products.agg(
        F.round(mean_rate, 2).cast("double").alias("avg_reorder_rate")
    )


def executive_kpis(
    orders: DataFrame,
    order_products: DataFrame,
    department_stats: DataFrame,
    aisle_stats: DataFrame,
) -> DataFrame:
    """Return the eight executive KPIs as a single row."""
    return _combine_kpis(
        _aggregate_order_kpis(orders),
        _aggregate_line_kpis(order_products),
        kpi_total_departments(department_stats),
        kpi_total_aisles(aisle_stats),
    )


def executive_kpis_without_marts(
    orders: DataFrame, order_products: DataFrame
) -> DataFrame:
    """Compute the executive KPIs directly from the fact tables, scanning the order lines once."""
    line_counts = order_products.groupBy("product_name", *AISLE_KEY).agg(
        F.count("*").alias("lines"), F.sum("reordered").alias("reorders")
    )
    line_kpis = line_counts.agg(
        sum_or_zero("lines").alias("total_products_ordered"),
        F.round(percent(F.sum("reorders"), F.sum("lines")), 2).alias(
            "reorder_rate_pct"
        ),
        F.count_distinct("product_name").alias("unique_products"),
        F.count_distinct("department").alias("total_departments"),
        F.least(F.count_distinct(F.struct(*AISLE_KEY)), F.lit(MART_ROW_LIMIT)).alias(
            "total_aisles"
        ),
    )
    return _combine_kpis(_aggregate_order_kpis(orders), line_kpis)


def top_departments(department_stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` departments by order line count."""
    return departments_by_volume(department_stats, n).select(
        "department", "total_products_ordered"
    )


def department_share_with_others(department_stats: DataFrame, n: int = 5) -> DataFrame:
    """Return order line counts for the top `n` departments, grouping the rest as 'Others'."""
    join_key = F.struct(*DEPARTMENT_KEY).alias("key")
    top_keys = departments_by_volume(department_stats, n).select(
        join_key, F.lit(True).alias("leads")
    )
    return (
        department_stats.select("*", join_key)
        .join(top_keys, "key", "left")
        .groupBy(
            F.when(F.col("leads"), F.col("department"))
            .otherwise("Others")
            .alias("category")
        )
        .agg(F.sum("total_products_ordered").alias("total"))
        .orderBy(desc_with_tiebreakers("total", "category"))
    )


def best_selling_products(top_products: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most ordered products."""
    return best_sellers_with_reorder_rate(top_products, n).select(
        F.col("product_name").alias("product"),
        F.col("order_count").alias("total_orders"),
    )


def best_sellers_with_reorder_rate(top_products: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most ordered products with their reorder rates. Useful as a sanity check after a load."""
    return products_by_volume(top_products, n).select(
        "product_name", "order_count", "reorder_rate"
    )


def _combine_kpis(*kpi_dfs: DataFrame) -> DataFrame:
    return union_all(*kpi_dfs).agg(*(F.max(name).alias(name) for name in KPI_COLUMNS))


def _aggregate_order_kpis(orders: DataFrame) -> DataFrame:
    """Compute all order-level KPIs in one scan. Spark prunes the aggregates that a card does not select."""
    return orders.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_users"),
        F.round(F.avg("product_count"), 2).alias("avg_basket_size"),
    )


def _aggregate_line_kpis(order_products: DataFrame) -> DataFrame:
    return order_products.agg(
        F.count("*").alias("total_products_ordered"),
        F.round(percent(F.sum("reordered"), F.count("*")), 2).alias("reorder_rate_pct"),
        F.count_distinct("product_name").alias("unique_products"),
    )
