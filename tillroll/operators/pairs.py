"""Exact counts of frequent product pairs, avoiding a cost that is quadratic in the largest basket.

Products that cannot meet the support threshold, alone or with a given partner, are pruned before counting. Packed
baskets are small by construction, so their work per line is bounded. Bulk baskets are probed for the pairs that can
still qualify, and generate new candidates only among products that appear in enough of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.baskets import Baskets
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_many_to_many_skewed, join_lookup
from tillroll.scratch import MaterializedTable, materialize

# Minimum support of a pair, given each product's basket count. Must be symmetric and non-decreasing in both counts.
SupportThreshold = Callable[[Column, Column], Column]

PAIR_COLUMNS = ("product_a", "product_b", "orders_a", "orders_b")


def find_frequent_pairs(baskets: Baskets, min_support: SupportThreshold) -> DataFrame:
    """Return pairs `product_a < product_b` whose `pair_orders` meets `min_support`, with `orders_a` and `orders_b`."""
    can_qualify = F.col("baskets") >= min_support(F.col("baskets"), F.lit(1))
    eligible = materialize(
        baskets.popularity.frame.filter(can_qualify), "eligible-products"
    )
    counts = _count_packed_pairs(baskets.narrowed_to(eligible), min_support)
    if baskets.bulk is not None:
        candidates = union_all(
            counts, _find_bulk_only_candidates(baskets.bulk, eligible, min_support)
        )
        counts = _add_bulk_counts(
            _prune_by_upper_bound(candidates, baskets, min_support), baskets.bulk
        )
    return counts.filter(_meets_threshold(F.col("pair_orders"), min_support))


def _count_packed_pairs(packed: DataFrame, min_support: SupportThreshold) -> DataFrame:
    """Count pairs in packed baskets. One stage explodes and aggregates map-side, so raw pairs are never shuffled."""
    exploded = packed.select("products", F.posexplode("products").alias("place", "a"))
    pairs = exploded.select(
        "a",
        F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias(
            "b"
        ),
    )
    flattened = pairs.select(
        "a.product_id", "b.product_id", "a.baskets", "b.baskets"
    ).toDF(*PAIR_COLUMNS)
    candidates = flattened.filter(
        _meets_threshold(F.least("orders_a", "orders_b"), min_support)
    )
    return candidates.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("pair_orders"))


def _find_bulk_only_candidates(
    bulk: DataFrame, eligible: MaterializedTable, min_support: SupportThreshold
) -> DataFrame:
    """Use prefix filtering to find a superset of the pairs that qualify on bulk baskets alone.

    A pair that shares k baskets co-occurs in the smallest of them, and each of its products is in at least k baskets
    of that size or larger. A product can therefore be pruned from any basket too large to satisfy this, so a few
    very large baskets generate no pairs at all.
    """
    basket_sizes = bulk.groupBy("order_id").agg(F.count("*").alias("size"))
    items = bulk.join(basket_sizes, "order_id").withColumnRenamed(
        "product_id", "product_a"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("product_a").orderBy(F.desc("size"))
    )
    histogram = (
        items.groupBy("product_a", "size").count().withColumn("reach", cumulative_count)
    )
    eligible_sizes = _join_product_order_counts(histogram, "a", eligible).filter(
        F.col("reach") >= min_support(F.col("orders_a"), F.lit(1))
    )
    prefixes = items.join(eligible_sizes, ["product_a", "size"]).select(
        "order_id", "product_a", "orders_a"
    )
    prefixes = materialize(prefixes, "bulk-prefixes").frame
    pairs = join_many_to_many_skewed(
        prefixes, prefixes.toDF("order_id", "product_b", "orders_b"), ["order_id"]
    )
    is_candidate = (F.col("product_a") < F.col("product_b")) & _meets_threshold(
        F.least("orders_a", "orders_b"), min_support
    )
    return pairs.filter(is_candidate).select(*PAIR_COLUMNS)


def _prune_by_upper_bound(
    candidates: DataFrame, baskets: Baskets, min_support: SupportThreshold
) -> DataFrame:
    """Return the pairs, with partial counts, that could meet `min_support` given maximal overlap in bulk baskets."""
    pairs = candidates.groupBy(*PAIR_COLUMNS).agg(
        sum_or_zero("pair_orders").alias("pair_orders")
    )
    bulk_counts = baskets.bulk.groupBy("product_id").count()
    for product_col, count_col in (("product_a", "bulk_a"), ("product_b", "bulk_b")):
        pairs = join_lookup(
            pairs,
            bulk_counts.toDF(product_col, count_col),
            product_col,
            baskets.popularity.rows,
            "left",
        )
    upper_bound = F.col("pair_orders") + F.least("bulk_a", "bulk_b")
    return materialize(
        pairs.fillna(0).filter(_meets_threshold(upper_bound, min_support)),
        "pairs-within-reach",
    ).frame


def _add_bulk_counts(pairs: DataFrame, bulk: DataFrame) -> DataFrame:
    """Add bulk co-occurrences to each pair's count by probing the rarer product's baskets for the other product."""
    a = F.col("product_a")
    b = F.col("product_b")
    a_is_rarer = F.col("bulk_a") <= F.col("bulk_b")
    rarer = F.when(a_is_rarer, a).otherwise(b)
    partner = F.when(a_is_rarer, b).otherwise(a)
    probes = pairs.select(
        *PAIR_COLUMNS, rarer.alias("product_id"), partner.alias("partner")
    )
    cooccurrences = join_many_to_many_skewed(bulk, probes, ["product_id"]).join(
        bulk.withColumnRenamed("product_id", "partner"), ["order_id", "partner"], "semi"
    )
    partial_counts = pairs.select(*PAIR_COLUMNS, "pair_orders").union(
        cooccurrences.select(*PAIR_COLUMNS, F.lit(1))
    )
    return partial_counts.groupBy(*PAIR_COLUMNS).agg(
        F.sum("pair_orders").alias("pair_orders")
    )


def _join_product_order_counts(
    df: DataFrame, side: str, eligible: MaterializedTable
) -> DataFrame:
    """Keep the rows whose `product_<side>` is eligible, and add its `orders_<side>`."""
    lookup = eligible.frame.toDF(f"product_{side}", f"orders_{side}")
    return join_lookup(df, lookup, f"product_{side}", eligible.rows)


def _meets_threshold(support: Column, min_support: SupportThreshold) -> Column:
    return support >= min_support(F.col("orders_a"), F.col("orders_b"))
