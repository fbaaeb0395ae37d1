"""Helpers for preserving full rows through a join, regardless of column name collisions or null and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(*content_cols: str) -> Column:
    """Build a null-safe join key, aliased `key`, from `doc_id` and the hashes of `content_cols`."""
    hashes = (F.xxhash64(name).alias(name) for name in content_cols)
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), *hashes).alias("key")


def packed(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack each row into a `row` struct, alongside `extra_cols`, to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(rows: DataFrame, **output_cols: Column) -> DataFrame:
    """Expand the `row` struct into columns. Each of `output_cols` replaces the field of the same name or is appended."""
    field_names = rows.schema["row"].dataType.names
    columns = {
        name.lower(): F.col("row").getField(name).alias(name) for name in field_names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in output_cols.items()}
        ).values()
    )
