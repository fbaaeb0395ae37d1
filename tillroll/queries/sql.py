"""SQL fragments shared by the DuckDB equivalents of the queries."""

from __future__ import annotations

from tillroll.schemas import INTEGER_LIMITS, NULLABLE_COLUMNS, Table


def round_half_up(expr: str) -> str:
    """Build an expression that rounds a double's string representation half up to two decimals, matching Spark."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def total(expr: str) -> str:
    """Build an integer sum expression that returns 0 instead of null when there are no values."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def is_missing(column: str) -> str:
    return "false" if column in NULLABLE_COLUMNS else f"{column} IS NULL"


def is_out_of_range(column: str) -> str:
    return (
        f"{column} < 0 OR {column} > {INTEGER_LIMITS[column]}"
        if column in INTEGER_LIMITS
        else "false"
    )


def is_valid_row(table: Table) -> str:
    """Build a predicate that checks a row against the warehouse table's not-null and range constraints."""
    return " AND ".join(
        f"NOT ({is_missing(name)} OR {is_out_of_range(name)})"
        for name in table.schema.names
    )


def latest_deliveries(*tiebreakers: str, source: str = "raw_orders") -> str:
    """Build a subquery that deduplicates orders, keeping the latest row per `order_id`."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("batch_id", "landed_at", *tiebreakers)
    )
    return f"""(
    SELECT * FROM {source} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {order_by}) = 1)"""


def expand_by_level(lines_table: str) -> str:
    """Build a subquery that explodes each line into a row per `level` (product, aisle, department) with its ID."""
    return f"""(
    SELECT *, unnest(['product', 'aisle', 'department']) AS level,
           unnest([product_id, aisle_id, department_id]) AS group_id
    FROM {lines_table})"""


FINITE_GAP = (
    "CASE WHEN isfinite(days_since_prior_order) THEN days_since_prior_order END"
)

BATCH_TIME = r"""
CASE WHEN regexp_full_match(batch_id, '\d{8}_\d{6}') THEN try_strptime(batch_id, '%Y%m%d_%H%M%S') END"""

BASKET_ITEMS = """(
    SELECT DISTINCT order_id, product_id FROM raw_products WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""
