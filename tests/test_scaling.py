"""Test scalability properties: pruned scans, single-pass parsing, bounded broadcasts and no single-task stages."""

from __future__ import annotations

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_rows
from tillroll.operators import baskets, joins
from tillroll.operators.cart_flow import build_cart_edges
from tillroll.operators.ranking import AssociativeAggregate, add_prefix_aggregates
from tillroll.queries.registry import QUERIES, get_query_sql
from tillroll.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_dir
from tillroll.sources.tables import read_lines


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["top_products", "aisle_stats", "top_departments", "product_leaderboard"]
)
def test_top_n_queries_avoid_global_sort_and_prune_columns(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert "order_id" not in plan


@pytest.mark.parametrize(
    "name", ["scan_order_payloads", "flatten_orders", "flatten_order_products"]
)
def test_bodies_are_parsed_once_without_python_udfs(spark, sample_dir, name):
    df = QUERIES[name](spark, sample_dir)
    parse_types = re.findall(
        r"from_json\(.*?days_since_prior_order,(\w+)Type.*?product_name,(\w+)Type",
        get_physical_plan(df),
    )
    fallback_parse_types = [
        ("Double", "Variant"),
        ("Double", "Variant"),
        ("String", "String"),
    ]
    assert parse_types == [*fallback_parse_types, ("Double", "String")]
    assert "Python" not in get_physical_plan(df)


@pytest.mark.parametrize(
    "name", ["top_products_per_department", "slow_moving_products"]
)
def test_per_group_rank_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES[name](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [("executive_kpis", 1), ("dashboard_takeaways", 1), ("assortment_rollup", 2)],
)
def test_queries_avoid_redundant_order_line_scans(
    spark, sample_dir, monkeypatch, name, scans
):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or write_parquet(self, path),
    )
    result_df = QUERIES[name](spark, sample_dir)
    line_scan_dfs = [
        df
        for df in (*written_dfs, result_df)
        if any("raw_products" in file for file in df.inputFiles())
    ]
    assert (
        sum(
            len(re.findall("FileScan.*department", get_physical_plan(df)))
            for df in line_scan_dfs
        )
        == scans
    )
    assert len(line_scan_dfs) == 1


def test_cart_edges_use_cart_position_as_join_key(spark, sample_dir):
    plan = get_physical_plan(build_cart_edges(read_lines(spark, sample_dir)))
    assert re.search(r"Join \[order_id#\w+, place#\w+\]", plan)


def test_margins_shuffle_order_lines_once(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["reorder_rate_margins"](spark, awkward_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*order_id", plan)) == 1


def test_margins_match_sql_when_bulk_orders_span_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(baskets, "MAX_PACKED_LINES", 3)
    query = QUERIES["reorder_rate_margins"]
    margins_df = query(spark, awkward_dir)
    assert "Union" in get_physical_plan(margins_df)
    assert_matches_sql(margins_df, get_query_sql(query), awkward_dir)


def test_skew_join_distributes_identical_hot_key_rows_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(4_000, numPartitions=20).selectExpr("id div 3990 AS key")
    joined_df = joins.join_skewed(
        skewed_df, spark.range(2).toDF("key"), "key"
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = joined_df.toPandas().task.value_counts()
    assert rows_per_task.sum() == 4_000
    assert rows_per_task.max() < 4_000 / 3


@pytest.mark.parametrize(
    ("words", "most_rows"), [(1, 20_000), (joins.MAX_BROADCAST_ENTRIES, 250)]
)
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", words)
    candidate_ids = (
        joins.prefilter_by_bitmap(
            spark.range(-10_000, 10_000), spark.range(-10_000, 10_000, 97), "id"
        )
        .toPandas()
        .id
    )
    assert set(range(-10_000, 10_000, 97)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_rows


def test_prefix_aggregates_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [random.Random(key).randrange(100) for key in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "key long, value long")
    aggregates = {
        "total": AssociativeAggregate.total(F.col("value")),
        "previous": AssociativeAggregate.greatest(F.col("key")),
    }
    result_df = add_prefix_aggregates(df, [F.col("key")], **aggregates)
    assert len(result_df.inputFiles()) > 1
    totals = [None, *accumulate(values[:-1])]
    previous_keys = [None, *range(199)]
    assert collect_sorted_rows(result_df) == list(
        zip(range(200), values, totals, previous_keys, strict=True)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_limit_uses_equivalent_salted_join(
    spark, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(6_000).selectExpr(
        "nullif(if(id < 2000, 0, id % 9), 8) AS key", "id"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    broadcast_df, salted_df = (
        joins.join_lookup(skewed_df, lookup_df, "key", size, how)
        for size in (5, joins.MAX_BROADCAST_ENTRIES + 1)
    )
    assert "Broadcast" in get_physical_plan(broadcast_df)
    # Only the bounded list of hot keys is broadcast, once for each side of the join.
    assert (
        get_physical_plan(salted_df).count("BroadcastExchange")
        == get_physical_plan(salted_df).count(f"limit={joins.MAX_HOT_KEYS}")
        == 2
    )
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(salted_df)
        == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "sizes", [{"a": 200, "b": 200}, {"a": 3, "b": 400}, {"a": 400, "b": 3}]
)
def test_many_to_many_join_distributes_hot_key_across_tasks(spark, monkeypatch, sizes):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    left_df, right_df = (
        spark.createDataFrame([(1, n) for n in range(sizes[name])], ["key", name])
        for name in sizes
    )
    joined_pdf = (
        joins.join_many_to_many_skewed(left_df, right_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined_pdf)
        == len(joined_pdf.drop_duplicates(["a", "b"]))
        == sizes["a"] * sizes["b"]
    )
    assert joined_pdf.task.value_counts(normalize=True).max() < 1 / 3


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized = materialize(spark.range(4), "numbers", total=F.sum("id"))
    assert (materialized.rows, materialized.metrics["total"]) == (4, 6)
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized.frame.inputFiles()
    )


def test_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
