"""Sorted writes must scale with input size by using more tasks, not larger ones."""

from __future__ import annotations

import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.shop import frame, line, create_lines_df, product
from tillroll.plans.publish import publish
from tillroll.schemas import RAW_LINES
from tillroll.session import SMALL_TASK_SIZE_CONF, small_tasks

FILES, LINES_PER_FILE = 4, 100
TOTAL_LINES = FILES * LINES_PER_FILE
UNSPLIT_LINES = 6_000


@pytest.fixture(scope="module")
def bulky_files(spark, tmp_path_factory) -> str:
    """Write Parquet files of 3 MB each, using random synthetic product names so that they do not compress."""
    path = str(tmp_path_factory.mktemp("bulky"))
    rng = random.Random(1)
    for _ in range(FILES):
        rows = [
            line(n, product_name=rng.randbytes(15_000).hex())
            for n in range(LINES_PER_FILE)
        ]
        create_lines_df(spark, rows[::-1]).coalesce(1).write.mode("append").parquet(
            path
        )
    return path


@pytest.fixture
def lines(spark, bulky_files) -> Iterator[DataFrame]:
    """Read `bulky_files` as one core's share of a large table, which Spark would assign to a single task."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark.read.schema(RAW_LINES).parquet(bulky_files)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture(scope="module")
def undivided_file(spark, tmp_path_factory) -> str:
    """Write a Parquet file with a single 36 MB row group, using random synthetic product names."""
    path = str(tmp_path_factory.mktemp("undivided"))
    rng = random.Random(2)
    rows = [
        line(n, product_name=rng.randbytes(3_000).hex()) for n in range(UNSPLIT_LINES)
    ]
    create_lines_df(spark, rows[::-1]).coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.fixture
def undivided_lines(spark, undivided_file) -> DataFrame:
    """Return order lines that are read by a single task regardless of the configured split size."""
    return spark.read.schema(RAW_LINES).parquet(undivided_file)


def assert_sorted_in_chunks(output_dir: Path) -> None:
    chunks = [
        pq.read_table(f, columns=["order_id"])["order_id"].to_pylist()
        for f in output_dir.glob("*.parquet")
    ]
    assert sorted(order_id for chunk in chunks for order_id in chunk) == list(
        range(UNSPLIT_LINES)
    )
    assert all(chunk == sorted(chunk) for chunk in chunks)
    assert max(map(len, chunks)) <= UNSPLIT_LINES // 2


def assert_written_by_small_tasks(
    output_dir: Path, expected_rows: int = TOTAL_LINES
) -> None:
    row_counts = [pq.read_metadata(f).num_rows for f in output_dir.rglob("*.parquet")]
    assert sum(row_counts) == expected_rows
    assert max(row_counts) <= 2 * LINES_PER_FILE


def test_small_tasks_only_lowers_sizes_and_restores_conf_on_outermost_exit(
    spark, configure
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    configure({split_size_key: "1GB", "spark.sql.files.openCostInBytes": "64k"})
    original_conf = {key: spark.conf.get(key, None) for key in SMALL_TASK_SIZE_CONF}
    with pytest.raises(OSError, match="away"), small_tasks(spark):
        with small_tasks(spark):
            assert spark.conf.get("spark.sql.files.openCostInBytes") == "64k"
        assert (
            int(spark.conf.get(split_size_key)) == SMALL_TASK_SIZE_CONF[split_size_key]
        )
        raise OSError("away")
    assert {
        key: spark.conf.get(key, None) for key in SMALL_TASK_SIZE_CONF
    } == original_conf
