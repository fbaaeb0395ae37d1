"""Explicit schemas for all datasets the library reads or writes. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
UTC_TIME = TimestampNTZType()


def columns(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from `base_fields` followed by one nullable column per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Its files are sorted by `sort_key`, which need not be unique."""

    name: str
    schema: StructType
    sort_key: tuple[str, ...]


ORDERS = Table(
    "orders",
    columns(
        order_id=LONG,
        user_id=LONG,
        order_number=INT,
        order_dow=INT,
        order_hour_of_day=INT,
        days_since_prior_order=DOUBLE,
        eval_set=TEXT,
        product_count=INT,
    ),
    sort_key=("order_id",),
)
ORDER_PRODUCTS = Table(
    "order_products",
    columns(
        order_id=LONG,
        product_id=LONG,
        product_name=TEXT,
        aisle_id=LONG,
        aisle=TEXT,
        department_id=LONG,
        department=TEXT,
        add_to_cart_order=INT,
        reordered=INT,
    ),
    sort_key=("order_id", "product_id"),
)
TOP_PRODUCTS = Table(
    "top_products",
    columns(
        product_id=LONG,
        product_name=TEXT,
        order_count=LONG,
        reorder_count=LONG,
        reorder_rate=DOUBLE,
    ),
    sort_key=("order_count",),
)
DEPARTMENT_STATS = Table(
    "department_stats",
    columns(
        department_id=LONG,
        department=TEXT,
        total_products_ordered=LONG,
        unique_products=LONG,
        reorder_count=LONG,
        order_count=LONG,
        reorder_rate=DOUBLE,
    ),
    sort_key=("total_products_ordered",),
)
AISLE_STATS = Table(
    "aisle_stats",
    columns(
        aisle_id=LONG,
        aisle=TEXT,
        department=TEXT,
        total_products_ordered=LONG,
        unique_products=LONG,
    ),
    sort_key=("total_products_ordered",),
)
HOURLY_DISTRIBUTION = Table(
    "hourly_distribution",
    columns(order_hour_of_day=INT, order_count=LONG),
    sort_key=("order_hour_of_day",),
)
DOW_DISTRIBUTION = Table(
    "dow_distribution",
    columns(order_dow=INT, order_count=LONG),
    sort_key=("order_dow",),
)

FACT_TABLES = (ORDERS, ORDER_PRODUCTS)
MART_TABLES = (
    TOP_PRODUCTS,
    DEPARTMENT_STATS,
    AISLE_STATS,
    HOURLY_DISTRIBUTION,
    DOW_DISTRIBUTION,
)
WAREHOUSE_TABLES = FACT_TABLES + MART_TABLES

# Maximum values of the unsigned 8-, 16- and 32-bit types that the warehouse uses for integer fact columns.
UINT8, UINT16, UINT32 = 255, 65_535, 4_294_967_295
INTEGER_LIMITS = {
    "order_id": UINT32,
    "user_id": UINT32,
    "order_number": UINT16,
    "order_dow": UINT8,
    "order_hour_of_day": UINT8,
    "product_count": UINT16,
    "product_id": UINT32,
    "aisle_id": UINT16,
    "department_id": UINT16,
    "add_to_cart_order": UINT16,
    "reordered": UINT8,
}
# A user's first order has no prior order; all other fact columns must be non-null.
NULLABLE_COLUMNS = ("days_since_prior_order",)

RESPONSES = columns(
    fetch_id=LONG,
    url=TEXT,
    attempt=INT,
    fetched_at=UTC_TIME,
    http_status=INT,
    body=TEXT,
)
RAW_ORDERS = columns(*ORDERS.schema, batch_id=TEXT, landed_at=UTC_TIME)
RAW_LINES = columns(*ORDER_PRODUCTS.schema, batch_id=TEXT, landed_at=UTC_TIME)
CATALOG = columns(
    product_id=LONG,
    product_name=TEXT,
    aisle_id=LONG,
    aisle=TEXT,
    department_id=LONG,
    department=TEXT,
)
SHARED_ACCOUNTS = columns(user_id=LONG, kind=TEXT)
LOAD_RUNS = columns(
    run_id=LONG,
    batch_id=TEXT,
    attempt=INT,
    started_at=UTC_TIME,
    ended_at=UTC_TIME,
    outcome=TEXT,
)

LANDED_ORDERS = columns(*RAW_ORDERS, fetch_id=LONG, part=TEXT)
LANDED_LINES = columns(*RAW_LINES, fetch_id=LONG, part=TEXT)
REJECTED_RESPONSES = columns(*RESPONSES, reason=TEXT, batch_id=TEXT, part=TEXT)
