"""Publish the cards of the three dashboards from a single warehouse snapshot."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.dashboards import executive, insights, patterns
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import union_with_source
from tillroll.session import run_concurrently, small_tasks
from tillroll.sources.warehouse import Warehouse

Card = Callable[..., DataFrame]

DASHBOARDS: dict[str, tuple[Card, ...]] = {
    "executive": (
        executive.executive_kpis,
        executive.top_departments,
        executive.department_share_with_others,
        executive.best_selling_products,
        executive.kpi_mean_product_reorder_rate,
    ),
    "patterns": (
        patterns.orders_by_time_period,
        patterns.weekday_vs_weekend,
        patterns.orders_by_day_of_week,
        patterns.orders_by_hour,
        patterns.top_aisles,
        patterns.top_aisles_in_department,
        patterns.basket_size_distribution,
        patterns.peak_vs_off_peak,
    ),
    "insights": (
        insights.department_reorder_ranking,
        insights.top_reordered_products,
        insights.loyalty_distribution,
        insights.department_volume_vs_reorder,
        insights.product_leaderboard,
        insights.bottom_products,
        insights.product_volume_vs_reorder,
        insights.reorder_vs_new,
        insights.top_departments_vs_reorder,
        insights.graded_product_leaderboard,
        insights.loyalty_profile,
    ),
}

# Cards published only on request, each with the output-to-source column mapping used by `get_optional_card_rows`.
OPTIONAL_CARDS = {
    "kpi_mean_product_reorder_rate": {"figure": "avg_reorder_rate"},
    "top_departments_vs_reorder": {
        "label": "department",
        "volume": "total_products",
        "figure": "reorder_rate_pct",
    },
    "graded_product_leaderboard": {
        "label": "product",
        "volume": "total_orders",
        "figure": "reorder_rate_pct",
        "grade": "reorder_category",
    },
    "loyalty_profile": {
        "label": "loyalty_level",
        "volume": "product_count",
        "figure": "avg_order_count",
    },
}
ALL_CARDS = tuple(card.__name__ for cards in DASHBOARDS.values() for card in cards)
STANDARD_CARDS = tuple(name for name in ALL_CARDS if name not in OPTIONAL_CARDS)

# Candidate volume columns in priority order; the first one present in a card is used.
VOLUME_COLUMNS = (
    "total_orders",
    "total_products",
    "total_products_ordered",
    "total",
    "order_count",
    "product_count",
    "count",
)


@dataclass(frozen=True)
class PublishedCard:
    """A card's rows as read back from its published files."""

    dashboard: str
    rows: DataFrame


def compute_card(card: Card, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a card, passing it the warehouse tables that match its parameter names."""
    return card(
        **{
            name: tables[name]
            for name in inspect.signature(card).parameters
            if name in tables
        }
    )


def publish(
    warehouse: Warehouse, folder: str, cards: Collection[str] = STANDARD_CARDS
) -> dict[str, PublishedCard]:
    """Overwrite `<folder>/<dashboard>/<card>` for each of `cards` and return the published cards.

    An unfinished load raises `InconsistentSnapshot` before any card is written. A load that starts during publishing
    also causes a failure, but leaves the cards partially overwritten; publish again once that load has finished.
    """
    if unknown_cards := sorted(set(cards).difference(ALL_CARDS)):
        raise ValueError(f"no such cards: {unknown_cards}")
    with warehouse.snapshot() as tables, small_tasks(warehouse.spark):
        write_tasks = {
            card.__name__: partial(_publish_card, card, tables, dashboard, folder)
            for dashboard, dashboard_cards in DASHBOARDS.items()
            for card in dashboard_cards
            if card.__name__ in cards
        }
        return run_concurrently(warehouse.spark, write_tasks)


def summarize_published_cards(published: Mapping[str, PublishedCard]) -> DataFrame:
    """Return each card's dashboard, `row_count` and volume column `total`, to help detect broken cards."""

    def summarize_card(card: PublishedCard) -> DataFrame:
        volume_col = next(
            (F.col(name) for name in VOLUME_COLUMNS if name in card.rows.columns),
            F.lit(0),
        )
        return card.rows.agg(
            F.lit(card.dashboard).alias("dashboard"),
            F.count("*").alias("row_count"),
            sum_or_zero(volume_col).alias("total"),
        )

    summary_df = union_with_source(
        {name: summarize_card(card) for name, card in published.items()}, "card"
    )
    return summary_df.select("dashboard", "card", "row_count", "total")


def get_optional_card_rows(published: Mapping[str, PublishedCard]) -> DataFrame:
    """Union the four published optional cards into a common schema, with each row's `position` within its card."""
    # These cards hold at most the 30 rows of the product mart.
    position = F.row_number().over(
        Window.partitionBy("card").orderBy("file_name", "row_index")
    )

    def select_card_columns(card: str) -> DataFrame:
        aliased_cols = (
            F.col(column).alias(name) for name, column in OPTIONAL_CARDS[card].items()
        )
        return published[card].rows.select(
            "_metadata.file_name", "_metadata.row_index", *aliased_cols
        )

    cards_df = union_with_source(
        {card: select_card_columns(card) for card in OPTIONAL_CARDS}, "card"
    )
    return cards_df.select(
        "card", position.alias("position"), "label", "volume", "figure", "grade"
    )


def _publish_card(
    card: Card, tables: Mapping[str, DataFrame], dashboard: str, folder: str
) -> PublishedCard:
    card_df = compute_card(card, tables)
    path = f"{folder}/{dashboard}/{card.__name__}"
    card_df.write.mode("overwrite").parquet(path)
    return PublishedCard(
        dashboard, card_df.sparkSession.read.schema(card_df.schema).parquet(path)
    )
