"""Test data builders for a small shop. All data is synthetic, and invalid values are intentional."""

from __future__ import annotations

import json
import math
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.tables import SCHEMAS

# Start of the DST gap in America/New_York: 02:00-02:59 does not exist on this date.
START = datetime(2025, 3, 9, 2, 0)
BATCH = "20250309_020000"


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_batch_id(cycle: int) -> str:
    return timestamp_at(30 * cycle).strftime("%Y%m%d_%H%M%S")


def product(product_id: int | None = 101, **changes) -> dict:
    """Build a basket item in the order service's payload format."""
    category = {
        "aisle_id": 1,
        "aisle": "fruit",
        "department_id": 1,
        "department": "produce",
    }
    item = {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "add_to_cart_order": 1,
        "reordered": 0,
    }
    return item | category | changes


def sent_order(order_id: int | None = 1, **changes) -> dict:
    """Build an order in the order service's payload format, with only the required keys by default."""
    return {
        "order_id": order_id,
        "user_id": 10,
        "order_number": 1,
        "order_dow": 0,
        "order_hour_of_day": 9,
    } | changes


def make_envelope(*orders: dict, **extra_fields) -> str:
    return json.dumps({"orders": orders} | extra_fields)


def make_response(fetch_id: int, body: str | None, **changes) -> dict:
    metadata = {
        "url": f"https://shop.invalid/{fetch_id}",
        "attempt": 1,
        "fetched_at": START,
        "http_status": 200,
    }
    return {"fetch_id": fetch_id, "body": body} | metadata | changes


def order(order_id: int | None = 1, **changes) -> dict:
    """Build an order row for the raw_orders table."""
    defaults = {"days_since_prior_order": 7.0, "eval_set": "prior", "product_count": 1}
    return (
        sent_order(order_id)
        | defaults
        | {"batch_id": BATCH, "landed_at": START}
        | changes
    )


def line(order_id: int | None = 1, product_id: int | None = 101, **changes) -> dict:
    """Build an order line row for the raw_products table."""
    return (
        product(product_id)
        | {"order_id": order_id, "batch_id": BATCH, "landed_at": START}
        | changes
    )


def make_basket_lines(baskets: Iterable[Iterable[int]]) -> list[dict]:
    """Build order lines in add-to-cart order, treating each basket as one order."""
    return [
        line(order_id, product_id, add_to_cart_order=position)
        for order_id, basket in enumerate(baskets)
        for position, product_id in enumerate(basket, start=1)
    ]


def create_orders_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, "raw_orders", rows)


def create_lines_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, "raw_products", rows)


def create_responses_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, "order_payloads", rows)


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all source tables to data_dir and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties, duplicates, extreme values, and unusual strings and batch IDs."""
    rng = random.Random(seed)

    def maybe_edge_case(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.06 else value

    def generate_product_attributes(product_id: int) -> dict:
        aisle_id = product_id % 37
        department_id = product_id % 37 % 8
        return {
            "product_name": maybe_edge_case(
                f"Product {product_id % 40}", "", "Café", "Café", "～", "\U0001f34e"
            ),
            "aisle_id": maybe_edge_case(aisle_id, 65_536),
            "aisle": maybe_edge_case(f"aisle {aisle_id}"),
            "department_id": maybe_edge_case(department_id),
            "department": maybe_edge_case(
                "produce" if department_id < 3 else f"dept {department_id}",
                "Produce",
                "Others",
            ),
        }

    def generate_basket() -> list[dict]:
        product_ids = rng.choices(
            range(1, 61), [1 / rank for rank in range(1, 61)], k=rng.randrange(9)
        )
        return [
            product(
                maybe_edge_case(product_id, -1, 2**40),
                add_to_cart_order=maybe_edge_case(position, 0, 25, 2**31 - 1),
                reordered=maybe_edge_case(
                    int(rng.random() < product_id % 10 / 9), -1, 2
                ),
                **generate_product_attributes(product_id),
            )
            for position, product_id in enumerate(product_ids, start=1)
        ]

    def generate_order_header() -> dict:
        return sent_order(
            maybe_edge_case(rng.randrange(120), -5, 2**32),
            user_id=maybe_edge_case(rng.choice([7, rng.randrange(12)]), 2**32 - 1),
            order_number=maybe_edge_case(rng.randrange(1, 6), 70_000),
            order_dow=maybe_edge_case(rng.randrange(7), -1, 7),
            order_hour_of_day=maybe_edge_case(rng.randrange(24), -1, 24, 256),
            days_since_prior_order=maybe_edge_case(
                float(rng.randrange(31)),
                math.nan,
                math.inf,
                -math.inf,
                -1.0,
                2.5,
                1e300,
            ),
            eval_set=maybe_edge_case(
                rng.choice(["prior"] * 4 + ["train", "test"]), "", "Prior "
            ),
        )

    edge_case_batch_ids = [
        "",
        "007",
        "a/b=c%20*",
        "20250309_020000 ",
        "20250230_120000",
        "20250309_021560",
        "été",
    ]
    orders, lines = [], []
    for _ in range(200):
        cycle, items, order_header = (
            rng.randrange(5),
            generate_basket(),
            generate_order_header(),
        )
        batch_id = (
            rng.choice([*edge_case_batch_ids, "20250309_021507"])
            if rng.random() < 0.1
            else make_batch_id(cycle)
        )
        landed_at = timestamp_at(30 * cycle + rng.choice([0, 0, 1, 30, 200]))
        num_copies = rng.choice([0, 1, 1, 1, 1, 2])
        orders += [
            order_header
            | {
                "product_count": len(items),
                "batch_id": batch_id,
                "landed_at": landed_at,
            }
        ] * num_copies
        line_metadata = {
            "batch_id": batch_id,
            "landed_at": landed_at + timedelta(minutes=rng.choice([0, 0, -30, 30, 31])),
        }
        lines += [
            item | line_metadata | {"order_id": order_header["order_id"]}
            for item in items
        ] * rng.choice([0, 1, 1, 1, 2])

    def fill_most_nulls(record: dict, defaults: dict) -> dict:
        return record | {
            key: value
            for key, value in defaults.items()
            if record[key] is None and rng.random() < 0.97
        }

    def generate_body() -> str | None:
        order_payloads = (
            fill_most_nulls(generate_order_header(), sent_order())
            | {
                "products": maybe_edge_case(
                    [fill_most_nulls(item, product()) for item in generate_basket()]
                )
            }
            for _ in range(rng.randrange(4))
        )
        body = make_envelope(*order_payloads, total_orders=maybe_edge_case(99))
        return (
            body
            if rng.random() < 0.8
            else rng.choice([None, "", "{}", "[]", "<html>", body[:-3]])
        )

    responses = [
        make_response(
            fetch_id,
            generate_body(),
            url=f"https://shop.invalid/{rng.randrange(15)}",
            attempt=rng.randrange(1, 4),
            fetched_at=timestamp_at(rng.choice([0, 29.99, 30, 95])),
            http_status=rng.choice([200] * 6 + [399, 400, None]),
        )
        for fetch_id in range(60)
    ]
    catalog = [
        {"product_id": product_id} | generate_product_attributes(product_id)
        for product_id in range(5, 160)
    ]
    runs = [
        (5, 0, "success"),
        (2, 1, "failed"),
        (4, 31, "success"),
        (3, 31, "success"),
        (1, 45, "Success"),
    ]
    runs += [(6, 32, "success"), (7, 210, "success")]
    load_runs = [
        {
            "run_id": run_id,
            "batch_id": BATCH,
            "attempt": 1,
            "started_at": timestamp_at(minute),
            "outcome": outcome,
        }
        for run_id, minute, outcome in runs
    ]
    return {
        "order_payloads": responses,
        "raw_orders": orders,
        "raw_products": lines,
        "product_catalog": catalog,
        "load_runs": load_runs,
        "shared_accounts": [
            {"user_id": 3, "kind": None},
            {"user_id": 999, "kind": "trade"},
        ],
    }


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
