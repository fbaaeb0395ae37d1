"""Deterministic sort orders, and rankings that never move a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.scratch import materialize


def desc_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys descending by `measure`, then ascending by `tiebreakers`, all with nulls last."""
    return [F.desc_nulls_last(measure), *ascending_nulls_last(*tiebreakers)]


def ascending_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last; Spark defaults to nulls first."""
    return [F.asc_nulls_last(name) for name in names]


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `ranking`.

    Spark also applies the rank filter before the shuffle, so even a hot key shuffles only `n` rows per input task.
    """
    ranking = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("ranking", ranking).filter(F.col("ranking") <= n)


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate of `value`: `over_rows` aggregates a column and `of_two` merges two non-null results."""

    value: Column
    over_rows: Callable[[Column], Column]
    of_two: Callable[[Column, Column], Column]

    @staticmethod
    def total(value: Column) -> AssociativeAggregate:
        return AssociativeAggregate(value, F.sum, lambda left, right: left + right)

    @staticmethod
    def greatest(value: Column) -> AssociativeAggregate:
        return AssociativeAggregate(value, F.max, F.greatest)


def add_prefix_aggregates(
    rows: DataFrame, order: Sequence[Column], **aggregates: AssociativeAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows; it is null for the first row.

    Equivalent to a global window, without the single-partition bottleneck. Rows are range-partitioned by `order`,
    which must have no ties; each partition is aggregated separately, then merged with the carry from preceding ones.
    The partitions are materialized first because their bounds are sampled and must not change between the two reads.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    ).frame

    # One row per shuffle partition: small enough for a global window and a broadcast, regardless of table size.
    partition_totals = partitioned.groupBy("_range").agg(
        *(agg.over_rows(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_cols = (
        _aggregate_preceding_rows(agg, F.col(name), Window.orderBy("_range")).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    carries = partition_totals.select("_range", F.struct(*carry_cols).alias("_carry"))

    def build_prefix_column(name: str, agg: AssociativeAggregate) -> Column:
        carry = F.col("_carry")[name]
        local_prefix = _aggregate_preceding_rows(
            agg, agg.value, Window.partitionBy("_range").orderBy(*order)
        )
        return F.coalesce(agg.of_two(carry, local_prefix), carry, local_prefix)

    with_carry = partitioned.join(F.broadcast(carries), "_range")
    return with_carry.select(
        *rows.columns,
        *(
            build_prefix_column(name, agg).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _aggregate_preceding_rows(
    agg: AssociativeAggregate, value: Column, window: WindowSpec
) -> Column:
    prefix = agg.over_rows(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.when(F.row_number().over(window) > 1, prefix)
