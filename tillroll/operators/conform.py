"""Validate fact rows against the warehouse's nullability and integer range constraints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillroll.functions.numbers import finite_or_null
from tillroll.schemas import INTEGER_LIMITS, NULLABLE_COLUMNS, Table


class SchemaViolation(ValueError):
    """Raised when rows violate warehouse constraints. Not retryable with the same input."""


def clean_non_finite(
    df: DataFrame, columns: Iterable[str] = NULLABLE_COLUMNS
) -> DataFrame:
    """Replace NaN and infinite values with null in `columns`. Missing and non-floating-point columns are ignored."""
    float_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(
        {name: finite_or_null(F.col(name)) for name in columns if name in float_columns}
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order, without checking constraints."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in table.schema)
    )


def get_valid_rows(df: DataFrame, table: Table, strict: bool = False) -> DataFrame:
    """Return valid rows cast to the table's schema. With `strict`, eagerly raise `SchemaViolation` on invalid rows."""
    if strict:
        assert_valid_rows(df, table)
    return cast_to_schema(df.filter(is_valid_row(table)), table)


def get_invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return invalid rows with their original values and a `violations` array listing the failed checks."""
    violations = (
        F.when(F.expr(condition), description)
        for description, condition in _get_violation_conditions(table).items()
    )
    return df.filter(~is_valid_row(table)).withColumn(
        "violations", F.array_compact(F.array(*violations))
    )


def count_total_and_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return a single row with the total (`row_count`) and valid (`passing_rows`) row counts."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(is_valid_row(table)).alias("passing_rows"),
    )


def build_violation_report(df: DataFrame, table: Table) -> DataFrame:
    """Count disallowed nulls and out-of-range values in a single scan, returning one row per table column."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.expr(_is_missing(name))).alias("null_rows"),
            F.count_if(F.expr(_is_out_of_range(name))).alias("out_of_range_rows"),
        )
        for name in table.schema.names
    )
    return df.agg(F.array(*counts).alias("counts")).select(
        F.lit(table.name).alias("table_name"), F.inline("counts")
    )


def assert_valid_rows(df: DataFrame, table: Table) -> None:
    """Raise `SchemaViolation` if any row is invalid, naming the table and every offending column."""
    errors = [
        f"{table.name}.{row.column_name}: {row.null_rows} null, {row.out_of_range_rows} out of range"
        for row in build_violation_report(df, table).collect()
        if row.null_rows or row.out_of_range_rows
    ]
    if errors:
        raise SchemaViolation("; ".join(errors))


def is_valid_row(table: Table) -> Column:
    """Return whether a row satisfies all of the table's constraints.

    The result is never null: whenever a range check evaluates to null, that column's null check is true.
    """
    return ~F.expr(" OR ".join(_get_violation_conditions(table).values()))


def _get_violation_conditions(table: Table) -> dict[str, str]:
    """Map each violation's description to the SQL condition that detects it."""
    conditions = {}
    for name in table.schema.names:
        conditions[f"{name} is null"] = _is_missing(name)
        conditions[f"{name} is out of range"] = _is_out_of_range(name)
    return conditions


def _is_missing(name: str) -> str:
    return "false" if name in NULLABLE_COLUMNS else f"{name} IS NULL"


def _is_out_of_range(name: str) -> str:
    return (
        f"{name} NOT BETWEEN 0 AND {INTEGER_LIMITS[name]}"
        if name in INTEGER_LIMITS
        else "false"
    )
