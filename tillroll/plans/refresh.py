"""Run a full refresh of the warehouse, replacing its snapshot with one built from landed orders and lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.conform import clean_non_finite, get_valid_rows
from tillroll.operators.frames import union_with_source
from tillroll.operators.marts import build_all_marts
from tillroll.plans.quarantine import quarantine_bad_rows, with_repaired_lines
from tillroll.schemas import (
    MART_TABLES,
    ORDER_PRODUCTS,
    ORDERS,
    WAREHOUSE_TABLES,
    Table,
)
from tillroll.session import run_concurrently
from tillroll.sources.landing import LandingZone, Retirement
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The column summed to reconcile each table with the fact tables. For a mart, it counts the fact rows in each group.
CONTROL_COLUMNS = {
    "orders": "product_count",
    "order_products": "reordered",
    "top_products": "order_count",
    "department_stats": "total_products_ordered",
    "aisle_stats": "total_products_ordered",
    "hourly_distribution": "order_count",
    "dow_distribution": "order_count",
}


@dataclass(frozen=True)
class LoadReport:
    """Row counts by table name for one load, and the number of processed files still in the landing zone."""

    load_id: str
    read: dict[str, int]
    quarantined: dict[str, int]
    loaded: dict[str, int]
    files_left: int = 0


def refresh(
    orders: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    strict: bool = False,
) -> LoadReport:
    """Validate the input, then rebuild all seven tables from the valid rows.

    An invalid row is quarantined without affecting the other rows of its order. With `strict`, it raises
    `SchemaViolation` instead. Both inputs are always validated before any table is written, so unreadable or
    rejected input leaves the old snapshot in place. A retry must use the same `load_id`, even if its input has grown.
    """
    valid_facts = get_valid_facts(orders, lines, strict)
    quarantined = quarantine_bad_rows(orders, lines, warehouse, load_id)
    loaded = write_snapshot(*valid_facts, warehouse, load_id)
    report = LoadReport(
        load_id,
        {name: loaded[name] + n for name, n in quarantined.items()},
        quarantined,
        loaded,
    )
    log.info("refreshed %s: %s", warehouse.database, report)
    return report


def refresh_from_landing(
    zone: LandingZone,
    warehouse: Warehouse,
    retirement: Retirement = Retirement.DELETE,
    strict: bool = False,
) -> LoadReport:
    """Refresh from all pending landing zone files, and clean them up once all seven tables are overwritten.

    Lines repaired since the last load are included. On failure, all input stays pending, and the next call
    loads it together with any newly landed files.
    """
    retirement = Retirement(retirement)
    pending = zone.pending()
    load_id = zone.next_load_id()
    report = refresh(
        pending.orders,
        with_repaired_lines(pending.lines, warehouse, load_id),
        warehouse,
        load_id,
        strict,
    )
    return replace(report, files_left=zone.retire(pending, retirement))


def get_valid_facts(
    orders: DataFrame, lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the orders and order lines that pass schema validation."""
    return get_valid_rows(clean_non_finite(orders), ORDERS, strict), get_valid_rows(
        lines, ORDER_PRODUCTS, strict
    )


def write_snapshot(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse, load_id: str
) -> dict[str, int]:
    """Overwrite all seven tables without validation, and return the row count written to each.

    The marts are built from the stored fact tables, so each benefits from column pruning, nothing needs caching,
    and the marts are guaranteed to be consistent with the facts.
    """
    warehouse.create()
    with warehouse.loading(load_id):
        fact_counts = _overwrite_tables(
            warehouse, {ORDERS: orders, ORDER_PRODUCTS: lines}
        )
        marts = build_all_marts(warehouse.read(ORDERS), warehouse.read(ORDER_PRODUCTS))
        return fact_counts | _overwrite_tables(
            warehouse, {table: marts[table.name] for table in MART_TABLES}
        )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's `row_count` and control column `total`, for cross-table reconciliation."""
    totals = {
        table.name: warehouse.read(table).agg(
            F.count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[table.name]).alias("total"),
        )
        for table in WAREHOUSE_TABLES
    }
    return union_with_source(totals, "table_name")


def _overwrite_tables(
    warehouse: Warehouse, dfs_by_table: dict[Table, DataFrame]
) -> dict[str, int]:
    write_tasks = {
        table.name: partial(warehouse.replace, table, df)
        for table, df in dfs_by_table.items()
    }
    return run_concurrently(warehouse.spark, write_tasks)
