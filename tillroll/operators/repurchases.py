"""Repurchase metrics for individual shoppers. Shared accounts would distort them and are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import get_basket_items, join_order_users
from tillroll.operators.deliveries import get_latest_deliveries
from tillroll.operators.frames import select_non_null
from tillroll.operators.habits import MAX_GAP_DAYS
from tillroll.operators.joins import join_many_to_many_skewed, join_skewed
from tillroll.operators.ranking import (
    AssociativeAggregate,
    ascending_nulls_last,
    add_prefix_aggregates,
    desc_with_tiebreakers,
    top_n_per_group,
)
from tillroll.scratch import materialize

# Days are summed as decimals, so that the difference of two running totals is exact however large they grow.
DAYS_TYPE = "decimal(26,16)"


def product_repurchase_cycles(
    orders: DataFrame, lines: DataFrame, shared_accounts: DataFrame
) -> DataFrame:
    """Return the mean and median days to repurchase each product, with counts of `intervals` and `shoppers`.

    Orders have no dates, only the days since the prior order, so intervals are measured only within a run of a
    shopper's consecutive orders.
    """
    purchases = join_skewed(
        get_basket_items(lines),
        build_order_timelines(orders, shared_accounts),
        "order_id",
    )
    previous_day = F.lag("day").over(
        Window.partitionBy("run", "product_id").orderBy("day")
    )
    intervals = purchases.withColumn(
        "days", (F.col("day") - previous_day).cast("double")
    )
    histogram = (
        select_non_null(intervals, "product_id", "user_id", "days")
        .groupBy("product_id", "user_id", "days")
        .count()
    )
    return histogram.groupBy("product_id").agg(
        F.sum("count").alias("intervals"),
        F.count_distinct("user_id").alias("shoppers"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
    )


def build_order_timelines(orders: DataFrame, shared_accounts: DataFrame) -> DataFrame:
    """Sessionize each shopper's orders, assigning a `run` ID and a `day` offset that is comparable within the run.

    An order continues the previous order's run if its number is one higher and its gap is from 0 to 30 days.
    """
    gap = F.col("days_since_prior_order")
    sort_cols = ("user_id", "order_number", "order_id")
    with_valid_gaps = orders.withColumn(
        "gap", F.when(gap.between(0, MAX_GAP_DAYS), gap)
    )
    latest_orders = get_latest_deliveries(
        with_valid_gaps, "user_id", "order_number", "gap"
    ).dropna(subset=sort_cols)
    individual_orders = _exclude_shared_accounts(
        materialize(latest_orders, "latest-orders").frame, shared_accounts
    )
    with_previous = add_prefix_aggregates(
        individual_orders,
        ascending_nulls_last(*sort_cols),
        previous=AssociativeAggregate.greatest(F.struct(*sort_cols)),
    )
    order_number_diff = F.col("order_number").cast("long") - F.col(
        "previous.order_number"
    )
    continues_run = (
        (F.col("previous.user_id") == F.col("user_id"))
        & (order_number_diff == 1)
        & F.col("gap").isNotNull()
    )
    increments = with_previous.select(
        *sort_cols,
        F.when(continues_run, 0).otherwise(1).alias("starts"),
        F.when(continues_run, F.col("gap")).otherwise(0).cast(DAYS_TYPE).alias("days"),
    )
    increment_cols = {"run": F.col("starts"), "day": F.col("days")}
    prefix_sums = add_prefix_aggregates(
        increments,
        ascending_nulls_last(*sort_cols),
        **{
            name: AssociativeAggregate.total(col)
            for name, col in increment_cols.items()
        },
    )
    running_totals = (
        (F.zeroifnull(name) + col).alias(name) for name, col in increment_cols.items()
    )
    return prefix_sums.select("order_id", "user_id", *running_totals)


def weak_product_review(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    shared_accounts: DataFrame,
    bottom_products: DataFrame,
) -> DataFrame:
    """Return metrics for deciding whether to discontinue or promote each catalog product.

    These are its line count, whether it is in `bottom_products`, its buyers, its repeat buyers, the buyers who bought
    nothing else from its aisle, and its top substitute: the product in that aisle with the most buyers in common.
    """
    order_users = _exclude_shared_accounts(
        select_non_null(orders, "order_id", "user_id").distinct(), shared_accounts
    )
    by_user_product = join_order_users(
        get_basket_items(lines), materialize(order_users, "owners").frame
    ).groupBy("user_id", "product_id")
    purchases = materialize(
        by_user_product.agg((F.count("*") > 1).alias("again")), "purchases"
    ).frame
    with_aisle = materialize(
        join_skewed(
            purchases, select_non_null(catalog, "product_id", "aisle_id"), "product_id"
        ),
        "shelved",
    ).frame

    # Self-join each shopper's products only within an aisle; large groups are tiled to handle skew.
    user_products = with_aisle.select("user_id", "aisle_id", "product_id")
    pairs = join_many_to_many_skewed(
        user_products,
        user_products.toDF("user_id", "aisle_id", "substitute_id"),
        ["user_id", "aisle_id"],
    )
    by_substitute_pair = pairs.filter(
        F.col("product_id") != F.col("substitute_id")
    ).groupBy("product_id", "substitute_id")
    substitute_counts = by_substitute_pair.agg(F.count("*").alias("substitute_buyers"))
    multi_product_buyers = (
        user_products.groupBy("user_id", "aisle_id").count().filter(F.col("count") > 1)
    )
    buyers = F.count("*").alias("buyers")
    repeat_buyers = F.count_if("again").alias("repeat_buyers")
    metric_dfs = (
        lines.groupBy("product_id").agg(F.count("*").alias("line_count")),
        bottom_products.select(
            "product_id", F.lit(True).alias("bottom_ten")
        ).distinct(),
        purchases.groupBy("product_id").agg(buyers, repeat_buyers),
        user_products.join(multi_product_buyers, ["user_id", "aisle_id"], "semi")
        .groupBy("product_id")
        .agg(F.count("*").alias("flexible")),
        top_n_per_group(
            substitute_counts,
            ["product_id"],
            desc_with_tiebreakers("substitute_buyers", "substitute_id"),
            1,
        ),
    )
    review = catalog.select("product_id")
    for metric_df in metric_dfs:
        review = review.join(metric_df, "product_id", "left")
    count_cols = [
        "line_count",
        "buyers",
        "repeat_buyers",
        "flexible",
        "substitute_buyers",
    ]
    return review.fillna(dict.fromkeys(count_cols, 0) | {"bottom_ten": False}).select(
        *("product_id", "line_count", "bottom_ten", "buyers", "repeat_buyers"),
        (F.col("buyers") - F.col("flexible")).alias("stranded_buyers"),
        *("substitute_id", "substitute_buyers"),
    )


def _exclude_shared_accounts(
    orders: DataFrame, shared_accounts: DataFrame
) -> DataFrame:
    return join_skewed(orders, shared_accounts.select("user_id"), "user_id", "anti")
