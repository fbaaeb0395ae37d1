"""Persistent order and basket histories. Unlike a snapshot, they retain earlier loads and deduplicate redeliveries.

Merges are idempotent, and the result does not depend on how the rows are split into loads or on the order of the
loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.deliveries import latest_baskets
from tillroll.plans.audience import get_batch_summary_table, upsert_batch_summaries
from tillroll.plans.history_marts import HistoryMarts
from tillroll.schemas import INT, LONG, TEXT, UTC_TIME, columns
from tillroll.sources.landing import Pending
from tillroll.sources.merged import MergedTable

ORDER_HISTORY_SCHEMA = columns(
    order_id=LONG,
    user_id=LONG,
    order_hour_of_day=INT,
    product_count=INT,
    first_batch_id=TEXT,
    last_batch_id=TEXT,
    landed_at=UTC_TIME,
)
BASKET_HISTORY_SCHEMA = columns(
    order_id=LONG,
    product_id=LONG,
    add_to_cart_order=INT,
    reordered=INT,
    batch_id=TEXT,
    landed_at=UTC_TIME,
)


class HistoryStore:
    """All tables that persist across loads, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.orders = order_history(spark, f"{folder}/orders")
        self.baskets = basket_history(spark, f"{folder}/baskets")
        self.batches = get_batch_summary_table(spark, f"{folder}/batches")
        self.marts = HistoryMarts(spark, f"{folder}/marts")

    def remember(self, pending: Pending) -> None:
        """Merge the pending rows into every history table before the next refresh consumes them."""
        merge_orders(self.orders, pending.orders)
        merge_baskets(self.baskets, pending.lines)
        upsert_batch_summaries(self.batches, pending.orders)
        self.marts.apply(pending.lines)

    def dead_parts(self) -> list[str]:
        """Return the orphaned folders from earlier runs that no history table references."""
        return [
            part
            for table in (self.orders, self.baskets, self.batches, self.marts)
            for part in table.dead_parts()
        ]


def order_history(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table with one row per order: its latest delivery and its first and last batch IDs."""
    return MergedTable(
        spark, folder, ORDER_HISTORY_SCHEMA, ["order_id"], _merge_order_versions
    )


def basket_history(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of distinct lines from each order's latest delivery."""
    return MergedTable(
        spark, folder, BASKET_HISTORY_SCHEMA, ["order_id"], latest_baskets
    )


def merge_orders(history: MergedTable, orders: DataFrame) -> None:
    """Upsert orders into the history. A late-arriving older delivery can only change `first_batch_id`."""
    with_batch_range = orders.withColumns(
        {"first_batch_id": F.col("batch_id"), "last_batch_id": F.col("batch_id")}
    )
    history.merge(with_batch_range.filter(F.col("order_id").isNotNull()))


def merge_baskets(history: MergedTable, lines: DataFrame) -> None:
    """Upsert baskets, fully replacing superseded ones. Orders absent from the load are unchanged."""
    history.merge(lines.filter(F.col("order_id").isNotNull()))


def _merge_order_versions(versions: DataFrame) -> DataFrame:
    version_struct = F.struct(
        "last_batch_id", "landed_at", "product_count", "order_hour_of_day", "user_id"
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.min("first_batch_id").alias("first_batch_id"),
            F.max(version_struct).alias("newest"),
        )
        .select("order_id", "first_batch_id", "newest.*")
    )
