"""Reorder and loyalty cards. Product-level cards cover only the top products stored in the product mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import Tiers
from tillroll.operators.marts import (
    DEPARTMENT_KEY,
    PRODUCT_KEY,
    departments_by_volume,
    products_by_volume,
    least_ordered_products,
)
from tillroll.operators.ranking import (
    AssociativeAggregate,
    add_prefix_aggregates,
    desc_with_tiebreakers,
)

# Reorder rate tiers for the leaderboard, the loyalty chart and the loyalty profile, respectively.
GRADES = Tiers((70, 50, 30), ("Excellent", "Good", "Average", "Low"))
LOYALTY_TIERS = Tiers(
    (60, 30), ("High Loyalty (>60%)", "Medium Loyalty (30-60%)", "Low Loyalty (<30%)")
)
PROFILE_TIERS = Tiers((60, 40), ("High Loyalty", "Medium Loyalty", "Low Loyalty"))


def department_reorder_ranking(department_stats: DataFrame) -> DataFrame:
    """Return all departments sorted by descending reorder rate."""
    ranked = department_stats.orderBy(
        desc_with_tiebreakers("reorder_rate", *DEPARTMENT_KEY)
    )
    return ranked.select("department", F.col("reorder_rate").alias("reorder_rate_pct"))


def department_volume_vs_reorder(
    department_stats: DataFrame, n: int | None = None
) -> DataFrame:
    """Return volume and reorder rate for the top `n` departments by volume (all by default)."""
    return departments_by_volume(department_stats, n).select(
        "department",
        F.col("total_products_ordered").alias("total_products"),
        F.col("reorder_rate").alias("reorder_rate_pct"),
    )


def top_departments_vs_reorder(department_stats: DataFrame, n: int = 10) -> DataFrame:
    """Return volume and reorder rate for the top `n` departments. The default limit fits a bar chart."""
    return department_volume_vs_reorder(department_stats, n)


def product_volume_vs_reorder(top_products: DataFrame) -> DataFrame:
    """Return volume and reorder rate for every product in the mart."""
    return products_by_volume(top_products).select(_product_columns())


def top_reordered_products(top_products: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` products in the mart with the highest reorder rates."""
    return (
        top_products.orderBy(desc_with_tiebreakers("reorder_rate", *PRODUCT_KEY))
        .limit(n)
        .select(_product_columns())
    )


def bottom_products(top_products: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` least ordered products in the mart. See `slow_moving_products` for the full assortment."""
    return (
        least_ordered_products(top_products, n)
        .select(_product_columns())
        .drop("reorder_rate_pct")
    )


def product_leaderboard(top_products: DataFrame, n: int | None = None) -> DataFrame:
    """Rank all input products, or only the top `n`, by order count. Ranks start at 1 and ties get distinct ranks.

    A mart of unknown size is ranked by range partition. A single-partition window is used only after limiting to `n`.
    """
    sort_cols = desc_with_tiebreakers("order_count", *PRODUCT_KEY)
    if n is None:
        ranked = add_prefix_aggregates(
            top_products, sort_cols, before=AssociativeAggregate.total(F.lit(1))
        )
        return ranked.select(
            (F.zeroifnull("before") + 1).alias("ranking"), *_product_columns()
        ).orderBy("ranking")
    ranking = F.row_number().over(Window.orderBy(*sort_cols))
    return products_by_volume(top_products, n).select(
        ranking.cast("long").alias("ranking"), *_product_columns()
    )


def graded_product_leaderboard(
    top_products: DataFrame, grades: Tiers = GRADES, n: int | None = None
) -> DataFrame:
    """Return the product leaderboard with a grade for each product's reorder rate."""
    return product_leaderboard(top_products, n).withColumn(
        "reorder_category", grades.of(F.col("reorder_rate_pct"))
    )


def loyalty_distribution(
    top_products: DataFrame, tiers: Tiers = LOYALTY_TIERS
) -> DataFrame:
    """Count the top products in each loyalty tier."""
    return (
        top_products.groupBy(tiers.of(F.col("reorder_rate")).alias("loyalty_level"))
        .agg(F.count("*").alias("product_count"))
        .orderBy(desc_with_tiebreakers("product_count", "loyalty_level"))
    )


def loyalty_profile(top_products: DataFrame, tiers: Tiers = PROFILE_TIERS) -> DataFrame:
    """Return the count and mean volume of top products per loyalty tier, using a higher middle-tier threshold."""
    return (
        top_products.groupBy(tiers.of(F.col("reorder_rate")).alias("loyalty_level"))
        .agg(
            F.count("*").alias("product_count"),
            F.round(F.avg("order_count"), 2).alias("avg_order_count"),
        )
        .orderBy("loyalty_level")
    )


def reorder_vs_new(order_products: DataFrame) -> DataFrame:
    """Count reordered and first-time order lines. Each invalid flag value gets its own row with a null label."""
    flag = F.col("reordered")
    return (
        order_products.groupBy(flag)
        .count()
        .select(
            F.when(flag == 1, "Reorder")
            .when(flag == 0, "New Order")
            .alias("order_type"),
            "count",
        )
        .orderBy(desc_with_tiebreakers("count", "order_type"))
    )


def _product_columns() -> list[Column]:
    return [
        F.col("product_name").alias("product"),
        F.col("order_count").alias("total_orders"),
        F.col("reorder_rate").alias("reorder_rate_pct"),
    ]
