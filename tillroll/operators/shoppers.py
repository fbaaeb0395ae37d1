"""Shopper loyalty metrics. Skew from a shared guest account, however large, does not cause straggler tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import count_reorders, sum_or_zero
from tillroll.operators.baskets import materialize_baskets
from tillroll.operators.deliveries import get_latest_deliveries
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import (
    AssociativeAggregate,
    ascending_nulls_last,
    add_prefix_aggregates,
)
from tillroll.scratch import materialize

ORDER_PAIR_KEY = ("order_id", "user_id", "previous_order_id")


def customer_loyalty_tiers(
    orders: DataFrame,
    lines: DataFrame,
    high_percent: int = 60,
    medium_percent: int = 30,
) -> DataFrame:
    """Return each shopper's purchase counts, top department and loyalty tier based on their reorder rate."""
    order_users = get_latest_deliveries(orders, "user_id").filter(
        F.col("user_id").isNotNull()
    )
    department_counts = (
        lines.groupBy("order_id", "department")
        .agg(F.count("*").alias("lines"), count_reorders().alias("reorders"))
        .join(order_users, "order_id")
        .groupBy("user_id", "department")
        .agg(F.sum("lines").alias("lines"), F.sum("reorders").alias("reorders"))
    )
    line_count = sum_or_zero("lines")
    reorder_count = sum_or_zero("reorders")
    loyalty_level = (
        F.when(reorder_count * 100 > line_count * high_percent, "High")
        .when(reorder_count * 100 > line_count * medium_percent, "Medium")
        .otherwise("Low")
    )
    top_department = F.min(
        F.when(F.col("department").isNotNull(), F.struct(-F.col("lines"), "department"))
    )["department"]
    return (
        union_all(
            department_counts,
            order_users.groupBy("user_id").agg(F.count("*").alias("orders")),
        )
        .groupBy("user_id")
        .agg(
            F.sum("orders").alias("order_count"),
            line_count.alias("line_count"),
            reorder_count.alias("reorder_count"),
            loyalty_level.alias("loyalty_level"),
            top_department.alias("top_department"),
        )
    )


def reorder_flag_audit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each product's lines with an inconsistent `reordered` flag, which all reorder rates use unvalidated.

    A missed reorder is flagged as new although the shopper ordered the product before; an impossible one is flagged
    as a reorder in the shopper's first order. Any other reorder may refer to an order that was never fetched.
    """
    is_flagged_new = F.col("reordered") == 0
    is_first_order = F.col("order_number") == 1
    purchases = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_flagged_new).alias("new"),
            count_reorders().alias("reorders"),
        )
        .join(
            get_latest_deliveries(orders, "user_id", "order_number").dropna(),
            "order_id",
        )
        .withColumn(
            "impossible", F.when(is_first_order, F.col("reorders")).otherwise(0)
        )
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "new", "impossible")]
    new_in_first_purchase = F.min_by("new", "order_number").alias("new_at_first")
    return (
        purchases.groupBy("user_id", "product_id", "order_number")
        .agg(*sums)
        .groupBy("user_id", "product_id")
        .agg(*sums, new_in_first_purchase)
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.col("new") - F.col("new_at_first")).alias("missed_reorders"),
            F.sum("impossible").alias("impossible_reorders"),
        )
        .filter((F.col("missed_reorders") > 0) | (F.col("impossible_reorders") > 0))
    )


def get_consecutive_orders(orders: DataFrame) -> DataFrame:
    """Pair each order with the same shopper's `previous_order_id`, excluding each shopper's first order."""
    sort_cols = ("user_id", "order_number", "order_id")
    latest_orders = get_latest_deliveries(orders, "user_id", "order_number").dropna()
    return (
        add_prefix_aggregates(
            latest_orders,
            ascending_nulls_last(*sort_cols),
            previous=AssociativeAggregate.greatest(F.struct(*sort_cols)),
        )
        .filter(F.col("previous.user_id") == F.col("user_id"))
        .select(
            "order_id", "user_id", F.col("previous.order_id").alias("previous_order_id")
        )
    )


def basket_carryover(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the products kept, added and dropped in each order relative to the shopper's previous order."""
    order_pairs = get_consecutive_orders(orders)
    baskets = materialize_baskets(lines)
    if baskets.bulk is None:
        return _compare_packed_baskets(order_pairs, baskets.packed)

    bulk_orders = baskets.bulk.select("order_id", F.lit(True)).distinct()
    flagged = order_pairs.join(
        bulk_orders.toDF("order_id", "is_bulk"), "order_id", "left"
    ).join(
        bulk_orders.toDF("previous_order_id", "follows_bulk"),
        "previous_order_id",
        "left",
    )
    involves_bulk = F.coalesce("is_bulk", "follows_bulk", F.lit(False))
    materialized = materialize(
        flagged, "consecutive-orders", with_bulk=F.count_if(involves_bulk)
    )
    return _compare_packed_baskets(
        materialized.frame.filter(~involves_bulk), baskets.packed
    ).union(
        _compare_exploded_baskets(
            materialized.frame.filter(involves_bulk),
            materialized.metrics["with_bulk"],
            baskets.items,
        )
    )


def _compare_packed_baskets(order_pairs: DataFrame, packed: DataFrame) -> DataFrame:
    current, previous = (F.coalesce(name, F.array()) for name in ("now", "before"))
    kept_count = F.size(F.array_intersect(current, previous)).cast("long")
    added_count = F.size(current) - kept_count
    dropped_count = F.size(previous) - kept_count
    return (
        order_pairs.join(packed.toDF("order_id", "now"), "order_id", "left")
        .join(packed.toDF("previous_order_id", "before"), "previous_order_id", "left")
        .select(
            *ORDER_PAIR_KEY,
            kept_count.alias("kept"),
            added_count.alias("added"),
            dropped_count.alias("dropped"),
        )
    )


def _compare_exploded_baskets(
    order_pairs: DataFrame, pair_count: int, items: DataFrame
) -> DataFrame:
    """Compare baskets item by item. Each order pair needs at least one product, which a bulk basket guarantees."""
    pair_baskets = order_pairs.select(
        *ORDER_PAIR_KEY,
        F.explode(F.array("order_id", "previous_order_id")).alias("basket_id"),
    )
    is_current_basket = F.col("basket_id") == F.col("order_id")
    in_current = F.col("now")
    in_previous = F.col("before")
    return (
        join_lookup(
            items.toDF("basket_id", "product_id"),
            pair_baskets,
            "basket_id",
            2 * pair_count,
        )
        .groupBy(*ORDER_PAIR_KEY, "product_id")
        .agg(
            F.bool_or(is_current_basket).alias("now"),
            F.bool_or(~is_current_basket).alias("before"),
        )
        .groupBy(*ORDER_PAIR_KEY)
        .agg(
            F.count_if(in_current & in_previous).alias("kept"),
            F.count_if(in_current & ~in_previous).alias("added"),
            F.count_if(in_previous & ~in_current).alias("dropped"),
        )
    )
