from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.shop import (
    generate_edge_case_tables,
    make_batch_id,
    frame,
    line,
    create_lines_df,
    order,
    create_orders_df,
)
from tillroll.operators import joins
from tillroll.operators.deliveries import latest_baskets
from tillroll.plans import audience
from tillroll.plans.history import (
    basket_history,
    merge_baskets,
    merge_orders,
    order_history,
)
from tillroll.plans.history_marts import HistoryMarts
from tillroll.queries.history import (
    MAINTAIN_HISTORY_MARTS_SQL,
    MERGE_BASKET_HISTORY_SQL,
    MERGE_ORDER_HISTORY_SQL,
)
from tillroll.schemas import LONG, columns
from tillroll.sources import merged
from tillroll.sources.journal import Journal


@pytest.mark.parametrize(
    ("source", "open_history", "merge", "statement"),
    [
        ("raw_orders", order_history, merge_orders, MERGE_ORDER_HISTORY_SQL),
        ("raw_products", basket_history, merge_baskets, MERGE_BASKET_HISTORY_SQL),
    ],
    ids=["orders", "baskets"],
)
def test_history_is_independent_of_batching_load_order_and_replays(
    spark, tmp_path, awkward_dir, source, open_history, merge, statement
):
    rows = generate_edge_case_tables(seed=1)[source]
    random.Random(2).shuffle(rows)
    # The large loads trigger compaction; the small ones at the end remain uncompacted.
    for batch in (rows[20:100], rows[100:], [], rows[:10], rows[10:20], rows[:10]):
        merge(open_history(spark, str(tmp_path)), frame(spark, source, batch))
    assert_matches_sql(
        open_history(spark, str(tmp_path)).read().drop("landed_at"),
        statement,
        awkward_dir,
    )


def test_newer_batch_replaces_whole_basket_and_older_batch_is_ignored(spark, tmp_path):
    history = basket_history(spark, str(tmp_path))
    for batch_number, lines in (
        (1, [(1, 10), (1, 11), (2, 20)]),
        (2, [(1, 12)]),
        (0, [(1, 13)]),
    ):
        merge_baskets(
            history,
            create_lines_df(
                spark,
                [line(*ids, batch_id=make_batch_id(batch_number)) for ids in lines],
            ),
        )
    assert collect_sorted_rows(history.read().select("order_id", "product_id")) == [
        (1, 12),
        (2, 20),
    ]


def test_baskets_without_duplicates_keep_their_partition(spark):
    lines_df = spark.range(2_000, numPartitions=4).selectExpr(
        "id div 10 AS order_id",
        "int(id % 10) AS add_to_cart_order",
        "'a' AS batch_id",
        "0 AS landed_at",
    )
    partition_ids_df = latest_baskets(lines_df).select(
        "order_id", F.spark_partition_id()
    )
    assert collect_sorted_rows(partition_ids_df) == [
        (n // 10, n // 500) for n in range(2_000)
    ]


@pytest.mark.parametrize("words", [1, joins.MAX_BROADCAST_ENTRIES])
def test_lines_are_deduplicated_for_any_cart_position(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", words)
    positions_by_order = {
        1: [None, None],
        2: [1, 65],
        3: [-1, 63, 63],
        4: [2, None, None],
        5: [7, 7],
        65: [1, 2],
        None: [1],
    }
    rows = [
        line(order_id, add_to_cart_order=pos)
        for order_id, positions in positions_by_order.items()
        for pos in positions
    ]
    actual = collect_sorted_rows(
        latest_baskets(create_lines_df(spark, rows)).select(
            "order_id", "add_to_cart_order"
        )
    )
    assert len(actual) == 10
    assert set(actual) == {
        (order_id, pos)
        for order_id, positions in positions_by_order.items()
        for pos in positions
        if order_id
    }


def test_load_above_broadcast_limit_resolves_few_unrelated_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "can_broadcast", lambda entries: False)
    mock_resolve = mock.Mock(side_effect=lambda df: df.distinct())
    table = merged.MergedTable(
        spark, str(tmp_path), columns(id=LONG), ["id"], mock_resolve
    )
    for batch_df in (spark.range(1_000), spark.range(990, 1_010)):
        table.merge(batch_df)
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(1_010)]
    assert mock_resolve.call_args.args[0].count() < 40


def test_load_larger_than_history_is_merged_without_rewrite(spark, tmp_path):
    history = order_history(spark, str(tmp_path))
    merge_orders(
        history,
        create_orders_df(spark, [order(5, batch_id=make_batch_id(1), product_count=9)]),
    )
    files_before = set(history.read().inputFiles())
    merge_orders(history, create_orders_df(spark, [order(n) for n in range(100)]))
    assert files_before < set(history.read().inputFiles())
    assert collect_sorted_rows(history.read().groupBy("product_count").count()) == [
        (1, 99),
        (9, 1),
    ]


def test_failed_load_leaves_history_unchanged(spark, tmp_path):
    history = order_history(spark, str(tmp_path))
    merge_orders(history, create_orders_df(spark, [order(1)]))
    rows_before = collect_sorted_rows(history.read())
    failing_col = F.when(F.col("order_id") == 3, F.raise_error("unreadable")).otherwise(
        F.col("user_id")
    )
    with pytest.raises(PySparkException, match="unreadable"):
        merge_orders(
            history,
            create_orders_df(spark, [order(2), order(3)])
            .repartition(2)
            .withColumn("user_id", failing_col),
        )
    assert (
        collect_sorted_rows(order_history(spark, str(tmp_path)).read()) == rows_before
    )


def test_small_load_does_not_rewrite_large_history(spark, tmp_path):
    history = order_history(spark, str(tmp_path))
    merge_orders(history, create_orders_df(spark, [order(n) for n in range(100)]))
    files_before = set(history.read().inputFiles())
    merge_orders(
        history,
        create_orders_df(spark, [order(5, batch_id=make_batch_id(1), product_count=9)]),
    )
    assert files_before < set(history.read().inputFiles())
    assert collect_sorted_rows(history.read().groupBy("product_count").count()) == [
        (1, 99),
        (9, 1),
    ]


def test_compaction_deletes_only_parts_written_by_same_run(spark, tmp_path):
    merge_orders(
        order_history(spark, str(tmp_path)), create_orders_df(spark, [order(0)])
    )
    (previous_run_part,) = tmp_path.glob("parts/*")
    history = order_history(spark, str(tmp_path))
    for order_id in (1, 2, 3):
        merge_orders(history, create_orders_df(spark, [order(order_id)]))
    assert previous_run_part.exists()
    assert len(list(tmp_path.glob("parts/*"))) == 3
    assert history.read().count() == 4


def test_noop_loads_leave_no_extra_parts(spark, tmp_path):
    for _ in range(3):
        merge_baskets(
            basket_history(spark, str(tmp_path)),
            create_lines_df(spark, [line(1), line(2, None)]),
        )
    assert len(list(tmp_path.glob("parts/*"))) == 1


def test_any_run_can_identify_unreferenced_parts(spark, tmp_path):
    for order_id in range(3):
        merge_orders(
            order_history(spark, str(tmp_path)),
            create_orders_df(spark, [order(order_id)]),
        )
    history = order_history(spark, str(tmp_path))
    active_parts = {file.split("/")[-2] for file in history.read().inputFiles()}
    unreferenced_parts = {part_dir.split("/")[-1] for part_dir in history.dead_parts()}
    assert (len(active_parts), len(unreferenced_parts)) == (1, 2)
    assert (
        unreferenced_parts
        == {part.name for part in tmp_path.glob("parts/*")} - active_parts
    )


def test_small_loads_are_compacted_without_rewriting_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "COMBINE_AT_LOADS", 2)
    history = order_history(spark, str(tmp_path))
    merge_orders(history, create_orders_df(spark, [order(n) for n in range(100)]))
    files_before = set(history.read().inputFiles())
    for batch_number in (2, 1):
        merge_orders(
            history,
            create_orders_df(
                spark,
                [
                    order(
                        5,
                        batch_id=make_batch_id(batch_number),
                        product_count=10 * batch_number,
                    )
                ],
            ),
        )
    assert len(
        set(history.read().inputFiles()) - files_before
    ) == 1 and files_before < set(history.read().inputFiles())
    assert collect_sorted_rows(history.read().groupBy("product_count").count()) == [
        (1, 99),
        (20, 1),
    ]


def test_history_marts_are_independent_of_batching_and_replays(
    spark, tmp_path, awkward_dir
):
    rows = generate_edge_case_tables(seed=1)["raw_products"]
    random.Random(3).shuffle(rows)
    for batch in (rows[40:], rows[:40], rows[20:60]):
        HistoryMarts(spark, str(tmp_path)).apply(create_lines_df(spark, batch))
    assert_matches_sql(
        HistoryMarts(spark, str(tmp_path)).read(),
        MAINTAIN_HISTORY_MARTS_SQL,
        awkward_dir,
    )


def test_history_marts_write_each_line_once_and_add_no_parts_on_replay(
    spark, tmp_path, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    written_counts = []

    def write_and_count_lines(writer, path):
        write_parquet(writer, path)
        if "product_name" in writer._df.columns:
            written_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_lines)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", 10)
    marts = HistoryMarts(spark, str(tmp_path))
    for order_ids in (range(2), range(2, 100)):
        marts.apply(create_lines_df(spark, [line(n) for n in order_ids]))
    assert sum(written_counts) == 100
    parts_before = set(tmp_path.glob("*/parts/*"))
    marts.apply(create_lines_df(spark, [line(n) for n in range(20)]))
    assert set(tmp_path.glob("*/parts/*")) == parts_before
    assert (
        collect_sorted_rows(marts.read().select("line_count", "order_count"))
        == [(100, 100)] * 3
    )


def test_history_marts_retract_replaced_basket_and_update_atomically(spark, tmp_path):
    marts = HistoryMarts(spark, str(tmp_path))
    marts.apply(
        create_lines_df(
            spark,
            [
                line(1, 10, aisle_id=5),
                line(1, 11, reordered=1),
                line(2, 11, reordered=None),
            ],
        )
    )
    rows_before = collect_sorted_rows(marts.read()), collect_sorted_rows(
        marts.read("baskets")
    )
    replacement_df = create_lines_df(spark, [line(1, None, batch_id=make_batch_id(1))])
    with mock.patch.object(
        Journal, "append", side_effect=OSError("away")
    ), pytest.raises(OSError, match="away"):
        marts.apply(replacement_df)
    assert (
        collect_sorted_rows(marts.read()),
        collect_sorted_rows(marts.read("baskets")),
    ) == rows_before
    marts.apply(replacement_df)
    assert collect_sorted_rows(marts.read()) == [
        ("aisle", 1, 2, 2, 1, 0),
        ("department", 1, 2, 2, 1, 0),
        ("product", 11, 1, 1, 1, 0),
        ("product", None, 1, 1, 0, 0),
    ]


def test_unique_users_are_estimated_from_batch_summaries_alone(spark, tmp_path):
    batches = ((0, [1, 2, None]), (2, [None]), (1, [2, 3]), (1, [2, 3, 4]))
    for batch_number, user_ids in batches:
        orders_df = create_orders_df(
            spark,
            [
                order(user_id=user_id, batch_id=make_batch_id(batch_number))
                for user_id in user_ids
            ],
        )
        audience.upsert_batch_summaries(
            audience.get_batch_summary_table(spark, str(tmp_path)), orders_df
        )
    assert collect_sorted_rows(
        audience.estimate_unique_users(
            audience.get_batch_summary_table(spark, str(tmp_path))
        )
    ) == [
        (make_batch_id(0), 3, 2, 2),
        (make_batch_id(1), 3, 3, 4),
        (make_batch_id(2), 1, 0, 4),
    ]


def test_batch_parts_are_aggregated_and_replayed_part_counts_once(spark, tmp_path):
    summary_table = audience.get_batch_summary_table(spark, str(tmp_path))
    for part, user_ids in (("a", [1, 2, 3]), ("b", [3, 4]), ("b", [3, 4])):
        orders_df = create_orders_df(
            spark, [order(user_id=user_id) for user_id in user_ids]
        )
        audience.upsert_batch_summaries(
            summary_table, orders_df.withColumn("part", F.lit(part))
        )
    assert collect_sorted_rows(audience.estimate_unique_users(summary_table)) == [
        (make_batch_id(0), 5, 4, 4)
    ]
