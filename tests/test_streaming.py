"""Test that streaming results are independent of input batching, restarts and micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import pytest

from tests.compare import collect_sorted_rows
from tests.shop import (
    append_parquet_file,
    timestamp_at,
    generate_edge_case_tables,
    line,
    order,
)
from tillroll.queries import streams as queries
from tillroll.schemas import ORDERS, RESPONSES
from tillroll.sources.tables import stream_responses, stream_table
from tillroll.streaming import lines, matching, orders, responses
from tillroll.streaming.combining import deduplicate_within_chunks
from tillroll.streaming.runner import STATE_STORE_CONF


@dataclass(frozen=True)
class Job:
    start: Callable
    read: Callable
    sources: list[str]
    statement: str


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing the output and committing."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_rows_are_buffered_across_restarts_when_stream_lags_by_hours(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    batches = [
        ([order(1), order(2), order(3, landed_at=timestamp_at(600))], []),
        (
            [],
            [
                line(1, 10, landed_at=timestamp_at(30)),
                line(2, 20, landed_at=timestamp_at(30.001)),
            ],
        ),
        ([], [line(3, 30, landed_at=timestamp_at(570))]),
    ]
    for new_orders, new_lines in batches:
        append_parquet_file(tmp_path, "raw_orders", new_orders)
        append_parquet_file(tmp_path, "raw_products", new_lines)
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in ("raw_orders", "raw_products")
        )
        matching.match_orders_and_lines(
            *streams, str(tmp_path / "output")
        ).awaitTermination()
    matches_df = matching.get_matches_table(spark, str(tmp_path / "output")).read()
    assert collect_sorted_rows(matches_df.select("order_id", "product_id")) == [
        (1, 10),
        (3, 30),
    ]


def test_backlog_is_joined_in_bounded_micro_batches_reading_only_nearby_hours(
    spark, tmp_path
):
    for hour in (0, 5, 10):
        append_parquet_file(
            tmp_path, "raw_orders", [order(hour, landed_at=timestamp_at(60 * hour))]
        )
        append_parquet_file(
            tmp_path,
            "raw_products",
            [line(hour, landed_at=timestamp_at(60 * hour - 1))],
        )
    streams = (
        stream_table(spark, str(tmp_path), name, max_bytes=1)
        for name in ("raw_orders", "raw_products")
    )
    with mock.patch.object(
        matching, "_new_matches", wraps=matching._new_matches
    ) as join_spy:
        query = matching.match_orders_and_lines(*streams, str(tmp_path / "output"))
        query.awaitTermination()
    assert (
        matching.get_matches_table(spark, str(tmp_path / "output")).read().count() == 3
    )
    assert join_spy.call_count == 3
    assert all(call.args[0].count() < 6 for call in join_spy.call_args_list)
    assert not query.lastProgress.stateOperators


def test_rows_arriving_hours_late_are_still_matched(spark, tmp_path):
    append_parquet_file(
        tmp_path, "raw_orders", [order(2), order(1, landed_at=timestamp_at(600))]
    )
    append_parquet_file(
        tmp_path, "raw_products", [line(3), line(1, landed_at=timestamp_at(600))]
    )
    assert (
        queries.stream_order_line_match(
            spark, str(tmp_path), str(tmp_path / "output")
        ).count()
        == 1
    )
    append_parquet_file(tmp_path, "raw_orders", [order(3)])
    append_parquet_file(tmp_path, "raw_products", [line(2)])
    assert (
        queries.stream_order_line_match(
            spark, str(tmp_path), str(tmp_path / "output")
        ).count()
        == 3
    )


def test_stream_with_trigger_interval_stays_active_and_restores_session_conf(
    spark, tmp_path
):
    append_parquet_file(tmp_path, "raw_products", [line()])
    output_dir = str(tmp_path / "output")
    query = lines.track_product_totals(
        stream_table(spark, str(tmp_path), "raw_products"),
        output_dir,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert lines.PRODUCT_TOTALS_SINK.read(spark, output_dir).count() == 1
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONF] == [None] * len(
        STATE_STORE_CONF
    )


def test_registered_query_resumes_from_given_output_dir(spark, tmp_path):
    for expected in (1, 2):
        append_parquet_file(tmp_path, "raw_products", [line()])
        totals_df = queries.stream_product_totals(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert totals_df.first().order_count == expected


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    for _ in range(2):
        append_parquet_file(tmp_path, "raw_products", [line()])
    output_dir = str(tmp_path / "output")
    query = lines.track_product_totals(
        stream_table(spark, str(tmp_path), "raw_products", max_bytes=1), output_dir
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert lines.PRODUCT_TOTALS_SINK.read(spark, output_dir).first().order_count == 2


def test_rows_are_deduplicated_locally_before_shuffle(spark):
    duplicates_df = spark.range(5_000, numPartitions=2).selectExpr(
        "nullif(least(id, 1), 1) AS value"
    )
    assert collect_sorted_rows(deduplicate_within_chunks(duplicates_df)) == [
        (0,),
        (None,),
        (None,),
    ]
