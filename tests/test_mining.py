"""Compare basket mining with brute-force results, focusing on code paths for very large orders and catalogs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests import accuracy
from tests.compare import (
    assert_matches_sql,
    connect_duckdb,
    collect_rows,
    collect_sorted_rows,
)
from tests.shop import make_basket_lines, line, create_lines_df, write_tables
from tillroll.operators import baskets, joins
from tillroll.operators.affinity import product_pair_affinity
from tillroll.operators.baskets import materialize_baskets, join_order_users
from tillroll.operators.graphs import connected_components
from tillroll.operators.itemsets import mine_itemsets
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.queries.baskets import basket_carryover, cart_flow_rank, product_families
from tillroll.queries.registry import get_query_sql
from tillroll.scratch import materialize


@pytest.fixture
def tiny_limits(monkeypatch):
    """Treat orders of more than six lines as bulk, disable lookup broadcasts, and use three-row join tiles."""
    monkeypatch.setattr(baskets, "MAX_PACKED_LINES", 6)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(joins, "TILE_ROWS", 3)


def random_baskets() -> list[list[int]]:
    rng = random.Random(5)
    bulk_baskets = [[90, 91, *rng.sample(range(25), size)] for size in (6, 6, 9)]
    return [
        rng.choices(range(-2, 25), k=rng.randrange(1, 11)) for _ in range(60)
    ] + bulk_baskets


def brute_force_itemsets(
    transactions: list[list[int]], size: int, min_support: int
) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in transactions
        for itemset in combinations(sorted(set(basket)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def test_pairs_are_exact_across_packed_and_bulk_baskets(spark, tiny_limits):
    transactions = random_baskets()
    materialized = materialize_baskets(
        create_lines_df(
            spark, [*make_basket_lines(transactions), line(None, 1), line(999, None)]
        )
    )
    pairs = find_frequent_pairs(materialized, lambda a, b: F.lit(3)).collect()
    assert materialized.count == len(transactions)
    assert {
        (row.product_a, row.product_b): row.pair_orders for row in pairs
    } == brute_force_itemsets(transactions, 2, 3)


def test_itemsets_of_any_size_are_found(spark, tiny_limits):
    transactions = random_baskets() + [[1, 2, 3, 4, 5]] * 2 + [list(range(12))]
    actual = collect_sorted_rows(
        mine_itemsets(
            materialize_baskets(
                create_lines_df(spark, make_basket_lines(transactions))
            ),
            support=3,
        )
    )
    expected = [
        (list(itemset), n)
        for size in range(1, 13)
        for itemset, n in brute_force_itemsets(transactions, size, 3).items()
    ]
    assert actual == sorted(expected)
    assert ([1, 2, 3, 4, 5], 3) in actual


@pytest.mark.parametrize("query", [product_families, basket_carryover])
def test_results_are_exact_across_packed_and_bulk_baskets(
    spark, awkward_dir, tiny_limits, query
):
    assert_matches_sql(query(spark, awkward_dir), get_query_sql(query), awkward_dir)


def test_bulk_basket_is_counted_without_generating_all_pairs(spark):
    num_products = 60_000
    # Each product pair (2k, 2k + 1) shares two small baskets. Expanding the bulk basket would give 1.8 billion pairs.
    small_df = spark.range(num_products).selectExpr(
        "explode(array(id div 2, -1 - id div 2)) AS order_id", "id AS product_id"
    )
    bulk_df = spark.range(num_products).selectExpr(
        f"{num_products}L AS order_id", "id AS product_id"
    )
    pairs_df = find_frequent_pairs(
        materialize_baskets(small_df.union(bulk_df)), lambda a, b: F.lit(3)
    )
    distance_counts_df = pairs_df.groupBy(
        F.col("product_b") - F.col("product_a"), "pair_orders"
    ).count()
    assert collect_rows(distance_counts_df) == [(1, 3, num_products / 2)]


def test_shared_order_id_joins_every_item_to_every_user(spark, tiny_limits):
    items_df = spark.range(12).selectExpr("id div 10 AS order_id", "id AS product_id")
    users_df = spark.range(9).selectExpr("id div 8 AS order_id", "id AS user_id")
    assert collect_sorted_rows(
        join_order_users(items_df, users_df)
    ) == collect_sorted_rows(items_df.join(users_df, "order_id"))


def test_pair_confidence_and_lift_match_hand_computed_values(spark):
    lines_df = create_lines_df(
        spark, make_basket_lines([[1, 2, 2]] * 3 + [[1], [3], [3]])
    )
    assert collect_rows(product_pair_affinity(lines_df)) == [
        (1, 2, 3, 4, 3, 0.75, 1.0, 1.5)
    ]


def test_long_chain_forms_single_connected_component(spark):
    chain = random.Random(3).sample(range(10, 310), 300)
    edges = [sorted(edge) for edge in pairwise(chain)] + [[1, 5], [2, 5]]
    roots_df = connected_components(
        materialize(spark.createDataFrame(edges, "a long, b long"), "edges")
    )
    assert dict(collect_rows(roots_df)) == {node: 10 for node in range(11, 310)} | {
        2: 1,
        5: 1,
    }


def test_cart_flow_is_accurate_for_bulk_orders(spark, awkward_dir, tiny_limits):
    with connect_duckdb(awkward_dir) as connection:
        accuracy.cart_flow_rank(
            collect_rows(cart_flow_rank(spark, awkward_dir)), connection
        )


@pytest.mark.parametrize(
    "carts",
    [[[1], [2, 2]], [[1, 2], [2, 1], [3, 1], [4, 3], [5, 6]]],
    ids=["no links", "a loop that traps the flow"],
)
def test_cart_flow_converges_on_degenerate_graphs(spark, tmp_path, carts):
    data_dir = write_tables(tmp_path, {"raw_products": make_basket_lines(carts)})
    with connect_duckdb(data_dir) as connection:
        accuracy.cart_flow_rank(
            collect_rows(cart_flow_rank(spark, data_dir)), connection
        )
