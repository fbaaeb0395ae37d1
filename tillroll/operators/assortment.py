"""Inventory planning reports covering the full assortment, not just the top sellers stored in the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import count_reorders, percent, sum_or_zero
from tillroll.operators.baskets import apply_per_order
from tillroll.operators.frames import union_all
from tillroll.operators.ranking import (
    AssociativeAggregate,
    ascending_nulls_last,
    add_prefix_aggregates,
    desc_with_tiebreakers,
    top_n_per_group,
)
from tillroll.scratch import materialize

LEVELS = ("product", "aisle", "department")
# Z-score for a 95% confidence interval.
Z_95 = 1.96


def assortment_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line, order, product and reorder counts to the 'aisle', 'department' and 'all' levels.

    A single rollup with two distinct counts would expand every line into nine rows. Instead, lines are pre-aggregated
    to one row per product and aisle, and only the order count is rolled up from the raw lines.
    """
    level = (
        F.when(F.grouping("department") == 1, "all")
        .when(F.grouping("aisle") == 1, "department")
        .otherwise("aisle")
    )

    def roll_up(df: DataFrame, *measures: Column) -> DataFrame:
        return df.rollup("department", "aisle").agg(level.alias("level"), *measures)

    product_counts = lines.groupBy("department", "aisle", "product_id").agg(
        F.count("*").alias("lines"), F.sum("reordered").alias("reorders")
    )
    rollups = union_all(
        roll_up(
            product_counts,
            F.sum("lines").alias("line_count"),
            F.count_distinct("product_id").alias("unique_products"),
            F.sum("reorders").alias("reorder_count"),
        ),
        roll_up(lines, F.count_distinct("order_id").alias("order_count")),
        # A rollup of empty input has no grand total row, but the report must always include one.
        lines.sparkSession.range(1).select(F.lit("all").alias("level")),
    )
    measures = ("line_count", "order_count", "unique_products", "reorder_count")
    report = rollups.groupBy("level", "department", "aisle").agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
    materialized = materialize(report, "assortment", all_lines=F.max("line_count"))
    return materialized.frame.withColumn(
        "share_pct",
        percent(F.col("line_count"), F.lit(materialized.metrics["all_lines"])),
    )


def explode_levels(lines: DataFrame, level_column: str) -> DataFrame:
    """Explode lines into product, aisle and department rows, with the level in `level_column` and id in `group_id`."""
    groups = (
        F.struct(
            F.lit(level).alias(level_column), F.col(f"{level}_id").alias("group_id")
        )
        for level in LEVELS
    )
    return lines.select("*", F.inline(F.array(*groups)))


def reorder_rate_margins(lines: DataFrame) -> DataFrame:
    """Compute the reorder rate and its 95% margin of error for every product, aisle and department.

    The service samples whole orders, whose lines are correlated, so this uses the standard error of a ratio estimator
    under cluster sampling. The margin is null for groups with a single order. Redelivered lines are deduplicated.
    """
    input_columns = (
        "order_id",
        *(f"{level}_id" for level in LEVELS),
        "add_to_cart_order",
        "reordered",
    )

    def count_per_order_and_group(df: DataFrame) -> DataFrame:
        grouped = explode_levels(df.distinct(), "level").groupBy(
            "level", "group_id", "order_id"
        )
        return grouped.agg(
            F.count("*").alias("lines"), count_reorders().alias("reorders")
        )

    per_order_counts = apply_per_order(
        lines.select(*input_columns), count_per_order_and_group
    )
    # Collapse orders with identical counts into one row, so even the largest window partition stays small.
    histogram = per_order_counts.groupBy(
        "level", "group_id", "lines", "reorders"
    ).count()

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("count") * value)

    line_count = F.col("lines")
    reorder_count = F.col("reorders")
    group_window = Window.partitionBy("level", "group_id")
    total_lines, total_reorders = (
        weighted_sum(column).over(group_window).cast("decimal(19)")
        for column in (line_count, reorder_count)
    )
    deviation = (reorder_count * total_lines - line_count * total_reorders).cast(
        "double"
    ) / total_lines
    n = F.sum("count")
    sum_of_squares = weighted_sum(F.col("deviation") ** 2)
    return (
        histogram.withColumn("deviation", deviation)
        .groupBy("level", "group_id")
        .agg(
            n.alias("order_count"),
            weighted_sum(line_count).alias("line_count"),
            percent(weighted_sum(reorder_count), weighted_sum(line_count)).alias(
                "reorder_rate_pct"
            ),
            percent(
                Z_95 * F.sqrt(F.try_divide(n, n - 1) * sum_of_squares),
                weighted_sum(line_count),
            ).alias("margin_pct"),
        )
    )


def top_products_per_department(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` best-selling products in each department, with their share of its lines."""
    product_lines = lines.filter(F.col("product_id").isNotNull())
    counts = product_lines.groupBy("department", "product_id").agg(
        F.count("*").alias("line_count")
    )
    totals = counts.groupBy(F.col("department").alias("of_department")).agg(
        F.sum("line_count").alias("total")
    )
    return (
        top_n_per_group(
            counts, ["department"], desc_with_tiebreakers("line_count", "product_id"), n
        )
        .join(totals, F.col("department").eqNullSafe(F.col("of_department")))
        .withColumn("share_pct", percent(F.col("line_count"), F.col("total")))
        .select("department", "ranking", "product_id", "line_count", "share_pct")
    )


def slow_moving_products(
    lines: DataFrame, catalog: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` least-ordered catalog products in each department, as candidates for promotion or delisting.

    Products that were never ordered rank first.
    """
    # max() on a string column needs a sort-based aggregate; pre-aggregating per batch avoids sorting the raw lines.
    sales = (
        lines.groupBy("product_id", "batch_id")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("line_count"), F.max("batch_id").alias("last_batch_id")
        )
    )
    catalog_sales = catalog.join(sales, "product_id", "left").fillna(0, ["line_count"])
    slow_movers = top_n_per_group(
        catalog_sales,
        ["department"],
        ascending_nulls_last("line_count", "product_id"),
        n,
    )
    return slow_movers.select(
        "department",
        "ranking",
        "product_id",
        "product_name",
        "line_count",
        "last_batch_id",
    )


def product_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank ordered products by line count, with their cumulative share of lines and ABC inventory class.

    A product is in class 'A' if higher-ranked products account for less than `a_percent` of all lines, in 'B' if they
    account for less than `b_percent`, and in 'C' otherwise.
    """
    product_lines = lines.filter(F.col("product_id").isNotNull())
    counts = materialize(
        product_lines.groupBy("product_id").agg(F.count("*").alias("line_count")),
        "product-counts",
        total=F.sum("line_count"),
    )
    total_lines = F.lit(counts.metrics["total"]).cast("long")
    ranked = add_prefix_aggregates(
        counts.frame,
        desc_with_tiebreakers("line_count", "product_id"),
        products_before=AssociativeAggregate.total(F.lit(1)),
        lines_before=AssociativeAggregate.total(F.col("line_count")),
    ).fillna(0, ["products_before", "lines_before"])

    lines_before = F.col("lines_before")
    below_a_cutoff, below_b_cutoff = (
        lines_before * 100 < total_lines * cutoff for cutoff in (a_percent, b_percent)
    )
    return ranked.select(
        "product_id",
        (F.col("products_before") + 1).alias("ranking"),
        "line_count",
        percent(lines_before + F.col("line_count"), total_lines).alias(
            "cumulative_pct"
        ),
        F.when(below_a_cutoff, "A")
        .when(below_b_cutoff, "B")
        .otherwise("C")
        .alias("stock_class"),
    )
