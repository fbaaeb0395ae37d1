"""Build baskets: the distinct products of each order across all its deliveries.

Nearly every basket fits in a short array, which is by far the cheapest representation to process. Order size is
unbounded, though, so lines are counted per order first and only small orders are packed into arrays. The rest,
called bulk orders, stay as rows that Spark can distribute across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import select_non_null, get_shuffle_partitions
from tillroll.operators.joins import join_many_to_many_skewed, join_lookup, join_skewed
from tillroll.scratch import MaterializedTable, materialize

MAX_PACKED_LINES = 1_000
PAIRS_PER_TASK = 100_000_000
LINES_PER_TASK = 200_000


@dataclass(frozen=True)
class OrderSizeSplit:
    """Order lines split into small and bulk orders, with the number of bulk orders."""

    small: DataFrame
    bulk: DataFrame
    bulk_orders: int


@dataclass(frozen=True)
class Baskets:
    """Baskets stored as arrays for small orders and as rows for bulk orders.

    `packed` has one ascending `products` array per small order, and `bulk` has one row per bulk order and product.
    `count` is the total number of baskets, and `packed_pairs` is the number of product pairs in the packed baskets.
    """

    packed: DataFrame
    bulk: DataFrame | None
    count: int
    packed_pairs: int

    def support(self, min_baskets: int, min_share: Fraction) -> int:
        """Return the minimum support count that meets both `min_baskets` and `min_share`, using exact arithmetic."""
        return max(min_baskets, math.ceil(self.count * min_share))

    @property
    def items(self) -> DataFrame:
        """All baskets as one row per order and product."""
        unpacked = self.packed.select(
            "order_id", F.explode("products").alias("product_id")
        )
        return unpacked if self.bulk is None else unpacked.union(self.bulk)

    def narrowed_to(self, products: MaterializedTable) -> DataFrame:
        """Return each packed basket's matching `products` rows as an ascending array of structs.

        Baskets with fewer than two matches are dropped. Downstream cost depends on the number of pairs rather than
        on data size, so the partition count is based on pairs.
        """
        items = self.packed.select(
            "order_id", F.explode("products").alias("product_id")
        )
        num_partitions = max(
            get_shuffle_partitions(items), math.ceil(self.packed_pairs / PAIRS_PER_TASK)
        )
        matched_items = join_lookup(
            items, products.frame, "product_id", products.rows
        ).repartition(num_partitions, "order_id")
        sorted_products = F.sort_array(
            F.collect_list(F.struct(*products.frame.columns))
        )
        return (
            matched_items.groupBy("order_id")
            .agg(sorted_products.alias("products"))
            .filter(F.size("products") >= 2)
        )

    @cached_property
    def popularity(self) -> MaterializedTable:
        """The number of `baskets` containing each `product_id`."""
        return materialize(
            self.items.groupBy("product_id").agg(F.count("*").alias("baskets")),
            "popularity",
        )


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null (`order_id`, `product_id`) pairs."""
    return select_non_null(lines, "order_id", "product_id").distinct()


def split_by_order_size(lines: DataFrame) -> OrderSizeSplit:
    """Split lines into small orders and bulk orders (those with more than `MAX_PACKED_LINES` lines)."""
    order_sizes = lines.groupBy("order_id").count()
    bulk_ids = materialize(
        order_sizes.filter(F.col("count") > MAX_PACKED_LINES).select("order_id"),
        "bulk-orders",
    )
    if bulk_ids.rows == 0:
        return OrderSizeSplit(lines, lines.limit(0), 0)
    small_lines, bulk_lines = (
        join_lookup(lines, bulk_ids.frame, "order_id", bulk_ids.rows, how)
        for how in ("anti", "semi")
    )
    return OrderSizeSplit(small_lines, bulk_lines, bulk_ids.rows)


def apply_per_order(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the lines with a non-null `order_id`. All of its groupings must include `order_id`.

    Small orders are repartitioned by `order_id`, so one shuffle serves every grouping. The partition count scales with
    the line count so that groups fit in memory. Bulk orders are shuffled by each grouping instead, to avoid skew.
    """
    lines = lines.filter(F.col("order_id").isNotNull())
    size_split = split_by_order_size(lines)
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(lines.count() / LINES_PER_TASK),
    )
    small_result = transform(size_split.small.repartition(num_partitions, "order_id"))
    return (
        small_result.unionByName(transform(size_split.bulk))
        if size_split.bulk_orders
        else small_result
    )


def join_order_users(items: DataFrame, order_users: DataFrame) -> DataFrame:
    """Join each item to every user of its order.

    Placeholder order ids shared by many users go through a skew-aware many-to-many join.
    """
    size_split = split_by_order_size(order_users)
    joined = join_skewed(items, size_split.small, "order_id")
    return (
        joined.unionByName(
            join_many_to_many_skewed(items, size_split.bulk, ["order_id"])
        )
        if size_split.bulk_orders
        else joined
    )


def materialize_baskets(lines: DataFrame) -> Baskets:
    """Materialize the baskets of all orders, since pair mining scans them several times."""
    size_split = split_by_order_size(select_non_null(lines, "order_id", "product_id"))
    basket_arrays = size_split.small.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )
    basket_size = F.size("products").cast("long")
    packed = materialize(
        basket_arrays,
        "packed-baskets",
        ordered_pairs=sum_or_zero(basket_size * (basket_size - 1)),
    )
    bulk = (
        materialize(size_split.bulk.distinct(), "bulk-baskets").frame
        if size_split.bulk_orders
        else None
    )
    return Baskets(
        packed.frame,
        bulk,
        packed.rows + size_split.bulk_orders,
        packed.metrics["ordered_pairs"] // 2,
    )
