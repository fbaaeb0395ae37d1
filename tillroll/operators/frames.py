"""Generic DataFrame helpers with no business logic."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_non_null(df: DataFrame, *cols: str) -> DataFrame:
    """Select `cols` and drop rows where any is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    for name in cols:
        df = df.filter(F.col(name).isNotNull())
    return df.select(*cols)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a `source_col` column with the name of each row's source."""
    return union_all(
        *(df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items())
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a single-row generator. With a plain projection, each filter on it would recompute it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to `repartition` prevents AQE partition coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
