"""Model add-to-cart sequences as a directed graph of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import split_by_order_size
from tillroll.operators.frames import select_non_null
from tillroll.operators.graphs import page_rank
from tillroll.operators.joins import join_many_to_many_skewed
from tillroll.scratch import materialize


def cart_flow_rank(lines: DataFrame) -> DataFrame:
    """Score every product with PageRank on the add-to-cart transition graph from `build_cart_edges`."""
    nodes = (
        _get_cart_positions(lines).select(F.col("product_id").alias("node")).distinct()
    )
    edges = materialize(build_cart_edges(lines), "cart-links")
    return page_rank(nodes, edges).withColumnRenamed("node", "product_id")


def build_cart_edges(lines: DataFrame) -> DataFrame:
    """Build edges whose `weight` is the number of orders that add `target` right after `source`, excluding self-loops.

    Conflicting deliveries can put several products at one cart position, so this uses a self-join instead of a window.
    """
    size_split = split_by_order_size(
        materialize(_get_cart_positions(lines).distinct(), "placements").frame
    )
    sources, targets = _get_edge_endpoints(size_split.small)
    transitions = sources.join(targets, ["order_id", "place"])
    if size_split.bulk_orders:
        transitions = transitions.unionByName(
            join_many_to_many_skewed(
                *_get_edge_endpoints(size_split.bulk), ["order_id", "place"]
            )
        )
    order_edges = (
        transitions.filter(F.col("source") != F.col("target")).drop("place").distinct()
    )
    return order_edges.groupBy("source", "target").agg(F.count("*").alias("weight"))


def _get_cart_positions(lines: DataFrame) -> DataFrame:
    positions = lines.withColumn("place", F.col("add_to_cart_order").cast("long"))
    return select_non_null(positions, "order_id", "place", "product_id")


def _get_edge_endpoints(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each product as a `source` keyed by its cart position and a `target` keyed by the previous position."""
    sources = positions.select("order_id", "place", F.col("product_id").alias("source"))
    targets = positions.select(
        "order_id",
        (F.col("place") - 1).alias("place"),
        F.col("product_id").alias("target"),
    )
    return sources, targets
