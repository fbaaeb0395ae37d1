"""Market basket analysis: co-purchased product pairs and the product families formed by strongly associated pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import materialize_baskets
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.scratch import materialize


def product_pair_affinity(
    lines: DataFrame, min_baskets: int = 3, min_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Compute confidence and lift for pairs that co-occur in at least `min_baskets` and `min_share` of all baskets."""
    baskets = materialize_baskets(lines)
    min_support = baskets.support(min_baskets, min_share)
    pair_orders, orders_a, orders_b = (
        F.col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return find_frequent_pairs(baskets, lambda a, b: F.lit(min_support)).select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (pair_orders / orders_a).alias("confidence_ab"),
        (pair_orders / orders_b).alias("confidence_ba"),
        (pair_orders * baskets.count / (orders_a * orders_b)).alias("lift"),
    )


def product_families(
    lines: DataFrame, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign every ordered product to a family: its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and the Jaccard similarity of their
    basket sets is at least `min_jaccard`.
    """

    def get_min_support(orders_a: Column, orders_b: Column) -> Column:
        # pair_orders / (orders_a + orders_b - pair_orders) >= p / q, solved for pair_orders.
        p, q = min_jaccard.as_integer_ratio()
        return F.greatest(
            F.lit(min_baskets), F.ceil((orders_a + orders_b) * p / (p + q))
        )

    baskets = materialize_baskets(lines)
    edges = materialize(
        find_frequent_pairs(baskets, get_min_support).select("product_a", "product_b"),
        "product-links",
    )
    endpoints = edges.frame.select(
        F.explode(F.array("product_a", "product_b")).alias("product_id")
    )
    members = (
        baskets.popularity.frame.join(
            connected_components(edges).toDF("product_id", "root"), "product_id", "left"
        )
        .join(
            endpoints.groupBy("product_id").agg(F.count("*").alias("links")),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            F.coalesce("root", "product_id").alias("family_id"),
            F.zeroifnull("links").alias("links"),
        )
    )
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    members_with_size = join_lookup(
        members, family_sizes, "family_id", baskets.popularity.rows
    )
    return members_with_size.select("product_id", "family_id", "family_size", "links")
