"""Validate the stored marts against the fact tables. An interrupted reload can leave marts empty or stale."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import union_with_source, union_all
from tillroll.operators.marts import MART_KEYS, build_all_marts
from tillroll.schemas import FACT_TABLES, ORDER_PRODUCTS, ORDERS, WAREHOUSE_TABLES
from tillroll.scratch import materialize
from tillroll.session import run_concurrently, small_tasks
from tillroll.sources.warehouse import Warehouse

PROBLEMS = MISSING, EXTRA, DIFFERING = "missing", "extra", "differing"


@dataclass(frozen=True)
class ValidationResult:
    """Fact table row counts, and a summary of each mart's row counts, mismatch counts and `consistent` flag."""

    fact_rows: dict[str, int]
    summary: DataFrame


def validate(warehouse: Warehouse, folder: str) -> ValidationResult:
    """Compare each mart with one recomputed from the stored facts. Reads only the seven tables and modifies none.

    Missing, extra and differing keys are written to new `<folder>/<mart>` directories, with their `problem` and their
    `stored` and `expected` values. Raises `InconsistentSnapshot` if a table is missing or its columns don't match.
    """
    stored = {table.name: warehouse.inspect(table) for table in WAREHOUSE_TABLES}
    expected = build_all_marts(stored[ORDERS.name], stored[ORDER_PRODUCTS.name])
    checks = {
        name: partial(_compare_mart, name, stored[name], df, folder)
        for name, df in expected.items()
    }
    with small_tasks(warehouse.spark):
        summary_df = union_with_source(
            run_concurrently(warehouse.spark, checks), "table_name"
        )
    return ValidationResult(
        {table.name: stored[table.name].count() for table in FACT_TABLES}, summary_df
    )


def _compare_mart(
    mart: str, stored: DataFrame, expected: DataFrame, folder: str
) -> DataFrame:
    """Diff a mart, grouping by key for null-safe matching. Duplicate stored keys count as differing."""
    key_cols = MART_KEYS[mart]
    sides = {"stored": stored, "expected": expected}
    value_struct = F.struct(*(name for name in stored.columns if name not in key_cols))
    combined_df = union_all(
        *(df.select(*key_cols, value_struct.alias(side)) for side, df in sides.items())
    )
    grouped_df = combined_df.groupBy(*key_cols).agg(
        *(F.count(side).alias(f"{side}_rows") for side in sides),
        *(F.max(side).alias(side) for side in sides),
    )
    mismatch_type = (
        F.when(F.col("stored_rows") == 0, MISSING)
        .when(F.col("expected_rows") == 0, EXTRA)
        .when(
            (F.col("stored_rows") > 1) | (F.col("stored") != F.col("expected")),
            DIFFERING,
        )
    )
    comparison_df = materialize(
        grouped_df.withColumn("problem", mismatch_type), "compared-marts"
    ).frame
    comparison_df.filter(F.col("problem").isNotNull()).write.parquet(f"{folder}/{mart}")
    return comparison_df.agg(
        *(sum_or_zero(f"{side}_rows").alias(f"{side}_rows") for side in sides),
        *(
            F.count_if(F.col("problem") == name).alias(f"{name}_rows")
            for name in PROBLEMS
        ),
        (F.count("problem") == 0).alias("consistent"),
    )
