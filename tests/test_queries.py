"""Check every registered query against its reference SQL or error bounds on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from tests import accuracy
from tests.compare import assert_matches_sql, connect_duckdb, collect_rows
from tests.shop import START, timestamp_at, line, order, write_tables
from tillroll.queries import executive, insights, marts, patterns
from tillroll.queries.registry import QUERIES, get_query_sql

SORTED_MODULES = {module.__name__ for module in (marts, executive, patterns, insights)}


def check(spark: SparkSession, name: str, tables: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    if reference_sql := get_query_sql(query):
        assert_matches_sql(
            result_df,
            reference_sql,
            data_dir,
            ordered=query.__module__ in SORTED_MODULES,
        )
    elif tables == "empty_dir":
        assert collect_rows(result_df) == []
    else:
        with connect_duckdb(data_dir) as connection:
            getattr(accuracy, name)(collect_rows(result_df), connection)


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[tuple[str, str], Future]:
    """Return a future per selected check. Checks run concurrently because small queries leave most cores idle."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(
                check, spark, name, tables, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize(
    "name",
    ["sink_jdbc", "snapshot_history", "load_freshness", "stream_order_line_match"],
)
def test_query_handles_sentinel_timestamps_and_ids(spark, tmp_path, name):
    timestamps = [
        datetime(1960, 1, 1),
        datetime(1970, 1, 1),
        START,
        timestamp_at(90),
        datetime(2100, 1, 1),
        datetime(9999, 12, 31),
    ]
    runs = [
        {"run_id": n, "started_at": timestamps[n], "outcome": "success"}
        for n in (1, 2, 3, 5)
    ]
    tables = {
        "raw_orders": [
            order(2**63 - 1, user_id=n, landed_at=ts) for n, ts in enumerate(timestamps)
        ]
        + [order(1)],
        "raw_products": [
            line(2**63 - 1, n, landed_at=ts) for n, ts in enumerate(timestamps)
        ],
        "load_runs": runs,
    }
    check(spark, name, "placeholders", write_tables(tmp_path, tables))
