"""All-time product, aisle and department marts, updated incrementally on each load.

A load aggregates the affected baskets before and after the merge, and adds the delta to the stored partial counts.
These are stored per group and product, so a group's distinct product count can decrease as well as increase, and their
size scales with the assortment rather than the history. Baskets, partial counts and marts are committed atomically in
one journal record, so a failed load leaves all three unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.assortment import LEVELS, explode_levels
from tillroll.operators.baskets import apply_per_order
from tillroll.operators.deliveries import DELIVERY_KEY, latest_baskets
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_lookup, prefilter_by_bitmap
from tillroll.schemas import LONG, RAW_LINES, TEXT, columns
from tillroll.scratch import MaterializedTable, materialize
from tillroll.sources.journal import Journal
from tillroll.sources.merged import MergedTable, Parts

GROUP_KEY = ("mart", "group_id")
GROUP_ID_COLUMNS = tuple(f"{level}_id" for level in LEVELS)
COUNT_COLUMNS = ("line_count", "order_count", "reorder_count")
PARTIAL_COUNTS_SCHEMA = columns(
    mart=TEXT, group_id=LONG, product_id=LONG, **dict.fromkeys(COUNT_COLUMNS, LONG)
)
MART_SCHEMA = columns(
    mart=TEXT,
    group_id=LONG,
    line_count=LONG,
    order_count=LONG,
    unique_products=LONG,
    reorder_count=LONG,
)


class HistoryMarts:
    """Marts built from each order's latest delivery, regardless of how loads are split, ordered or replayed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._journal = Journal(spark, f"{folder}/versions")
        self._tables = {
            "baskets": MergedTable(
                spark, f"{folder}/baskets", RAW_LINES, ["order_id"], latest_baskets
            ),
            "tallies": MergedTable(
                spark,
                f"{folder}/tallies",
                PARTIAL_COUNTS_SCHEMA,
                GROUP_KEY,
                lambda df: df,
            ),
            "marts": MergedTable(
                spark, f"{folder}/marts", MART_SCHEMA, GROUP_KEY, lambda df: df
            ),
        }

    def read(self, name: str = "marts") -> DataFrame:
        """Read the current 'marts' (one row per `mart` and `group_id`), or the underlying 'baskets' or 'tallies'."""
        return self._tables[name].read_parts(self._journal.latest().get(name, {}))

    def apply(self, lines: DataFrame) -> None:
        """Add the load's new baskets and retract those it replaces. Stale or duplicate deliveries are no-ops."""
        incoming = lines.filter(F.col("order_id").isNotNull()).to(RAW_LINES)
        affected_orders = materialize(
            incoming.select("order_id").distinct(), "touched-orders"
        )
        previous_version = self._journal.latest()
        with affected_orders as order_ids:
            candidates = prefilter_by_bitmap(
                self.read("baskets"), order_ids, "order_id"
            )
            existing = materialize(
                join_lookup(
                    candidates, order_ids, "order_id", affected_orders.rows, "semi"
                ),
                "baskets-before",
            )
        with existing:
            self._commit(previous_version.get("baskets", {}), existing, incoming)
        current_version = self._journal.latest()
        for name, table in self._tables.items():
            table.tidy(previous_version.get(name, {}), current_version.get(name, {}))

    def dead_parts(self) -> list[str]:
        """Return the orphaned folders, which are safe to delete while no job is using the marts."""
        current_version = self._journal.latest()
        return [
            part
            for name, table in self._tables.items()
            for part in table.dead_parts(current_version.get(name, {}))
        ]

    def _commit(
        self, previous_parts: Parts, existing: MaterializedTable, incoming: DataFrame
    ) -> None:
        baskets, partial_counts, marts = self._tables.values()
        staged_parts = baskets.stage(
            {}, latest_baskets(existing.frame.unionByName(incoming))
        )
        merged = baskets.read_parts(staged_parts)
        # Without a newer delivery a basket can only gain lines, so an equal row count means nothing changed.
        if (
            sum(staged_parts.values()) == existing.rows
            and _get_distinct_deliveries(merged)
            .subtract(_get_distinct_deliveries(existing.frame))
            .isEmpty()
        ):
            return
        deltas = (
            [
                _compute_count_deltas(merged, 1),
                _compute_count_deltas(existing.frame, -1),
            ]
            if existing.rows
            else [_compute_count_deltas(merged, 1)]
        )
        count_parts = partial_counts.stage(
            {}, _merge_partial_counts(union_all(self.read("tallies"), *deltas))
        )
        mart_parts = marts.stage(
            {}, _aggregate_marts(partial_counts.read_parts(count_parts))
        )
        self._journal.append(
            baskets=baskets.compact(previous_parts | staged_parts),
            tallies=count_parts,
            marts=mart_parts,
        )


def _get_distinct_deliveries(baskets: DataFrame) -> DataFrame:
    return baskets.select(*DELIVERY_KEY).distinct()


def _compute_count_deltas(baskets: DataFrame, sign: int) -> DataFrame:
    """Return signed line and reorder counts per group and product, and signed order counts per group.

    Order counts are additive only because the input contains complete baskets.
    """
    product_counts = baskets.groupBy(*GROUP_ID_COLUMNS).agg(
        (sign * F.count("*")).alias("line_count"),
        (sign * F.sum("reordered")).alias("reorder_count"),
    )
    order_groups = apply_per_order(
        baskets.select("order_id", *GROUP_ID_COLUMNS), _get_order_groups
    )
    return union_all(
        explode_levels(product_counts, "mart").select(
            *GROUP_KEY, "product_id", "line_count", "reorder_count"
        ),
        order_groups.groupBy(*GROUP_KEY).agg(
            (sign * F.count("*")).alias("order_count")
        ),
    )


def _get_order_groups(lines: DataFrame) -> DataFrame:
    return explode_levels(lines, "mart").select("order_id", *GROUP_KEY).distinct()


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    totals = partial_counts.groupBy(*GROUP_KEY, "product_id").agg(
        *(sum_or_zero(name).alias(name) for name in COUNT_COLUMNS)
    )
    return totals.filter((F.col("line_count") > 0) | (F.col("order_count") > 0))


def _aggregate_marts(partial_counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return partial_counts.groupBy(*GROUP_KEY).agg(
        *sums, F.count("product_id").alias("unique_products")
    )
