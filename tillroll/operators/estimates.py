"""Approximate reports built from mergeable sketches. Each scans once and shuffles sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.functions.numbers import finite_or_null
from tillroll.operators.frames import select_non_null
from tillroll.operators.marts import DEPARTMENT_KEY

# 2^14 registers give a standard error of 0.8%, and small counts are practically exact.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Per-partition sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def build_hll_sketches(
    df: DataFrame, group_cols: Sequence[str], *sketch_cols: str
) -> DataFrame:
    """Return each group's exact `row_count` and a HyperLogLog sketch of each given column's non-null values."""
    sketch_aggs = (
        F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name) for name in sketch_cols
    )
    union_aggs = (F.hll_union_agg(name).alias(name) for name in sketch_cols)
    partial_sketches = _group_by_salted_key(df, *group_cols).agg(
        F.count("*").alias("row_count"), *sketch_aggs
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"), *union_aggs
    )


def approx_department_stats(lines: DataFrame) -> DataFrame:
    """Build the department mart with approximate distinct counts to avoid shuffling every order ID."""
    return build_hll_sketches(lines, DEPARTMENT_KEY, "product_id", "order_id").select(
        *DEPARTMENT_KEY,
        F.col("row_count").alias("total_products_ordered"),
        F.hll_sketch_estimate("product_id").alias("unique_products"),
        F.hll_sketch_estimate("order_id").alias("order_count"),
    )


def approx_basket_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of basket size and days between orders per day of week. Estimates are observed values."""
    measures = orders.select(
        "order_dow",
        F.col("product_count").cast("double").alias("basket_size"),
        finite_or_null(F.col("days_since_prior_order")).alias("gap_days"),
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("order_dow", None, "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("order_dow", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).alias("percent"),
            quantiles.alias("estimate"),
        )
        .select(
            "order_dow",
            "measure",
            "value_count",
            F.inline(F.arrays_zip("percent", "estimate")),
        )
        .select("order_dow", "measure", "percent", "value_count", "estimate")
    )


def approx_heavy_products(
    lines: DataFrame, min_share: float = 0.002, max_error: float = 0.0004
) -> DataFrame:
    """Return the heavy hitters: products whose estimated line count is at least `min_share` of all lines.

    The frequent-items sketch uses a fixed number of counters regardless of product cardinality. Its error is
    at most `max_error` times the total line count, for any row order.
    """
    # A sketch with m slots and a load factor of 0.75 has an error of at most 3.5 / m.
    num_counters = math.ceil(0.75 * 3.5 / max_error)
    sketches = _group_by_salted_key(select_non_null(lines, "product_id")).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias("sketch"),
        F.count("*").alias("lines"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_counters})"
    )
    return (
        # Spark cannot combine zero sketches. Group by a constant so that empty input produces no groups.
        sketches.groupBy(F.lit("all"))
        .agg(top_k.alias("products"), F.sum("lines").alias("lines"))
        .select("lines", F.inline("products"))
        .filter(F.col("count") >= F.col("lines") * min_share)
        .select(
            F.col("item").alias("product_id"), F.col("count").alias("estimated_lines")
        )
    )


def _group_by_salted_key(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *group_cols, "merge_group"
    )
