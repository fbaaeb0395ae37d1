from __future__ import annotations

import math

import pytest

from tests.compare import collect_rows
from tests.shop import order, create_orders_df
from tillroll.operators.conform import (
    SchemaViolation,
    clean_non_finite,
    get_invalid_rows,
    get_valid_rows,
)
from tillroll.schemas import ORDERS

VALID_ORDERS = [
    order(0, days_since_prior_order=None),
    order(2**32 - 1, order_hour_of_day=255, eval_set=""),
]
INVALID_ORDERS = [order(2**32), order(3, user_id=None, order_dow=-1)]


def test_nulls_non_finite_values_and_ignores_non_float_or_missing_columns(spark):
    values = [math.nan, math.inf, -math.inf, None, -1.0, 2.5, 1e308]
    orders_df = create_orders_df(
        spark, [order(days_since_prior_order=value) for value in values]
    )
    cleaned_df = clean_non_finite(
        orders_df, ["days_since_prior_order", "eval_set", "absent"]
    )
    assert [row.days_since_prior_order for row in cleaned_df.collect()] == [
        None
    ] * 4 + values[4:]
    assert cleaned_df.dtypes == orders_df.dtypes


def test_valid_rows_match_schema_column_order_and_types(spark):
    orders_df = create_orders_df(spark, VALID_ORDERS + INVALID_ORDERS)
    reordered_df = orders_df.select(*reversed(orders_df.columns)).withColumn(
        "order_dow", orders_df.order_dow.cast("long")
    )
    valid_df = get_valid_rows(reordered_df, ORDERS)
    assert valid_df.schema.simpleString() == ORDERS.schema.simpleString()
    assert [row.order_id for row in valid_df.collect()] == [0, 2**32 - 1]


def test_invalid_rows_list_all_violations(spark):
    assert collect_rows(
        get_invalid_rows(
            create_orders_df(spark, VALID_ORDERS + INVALID_ORDERS), ORDERS
        ).select("order_id", "violations")
    ) == [
        (2**32, ["order_id is out of range"]),
        (3, ["user_id is null", "order_dow is out of range"]),
    ]


def test_strict_validation_error_includes_table_and_column(spark):
    assert (
        get_valid_rows(
            create_orders_df(spark, VALID_ORDERS), ORDERS, strict=True
        ).count()
        == 2
    )
    with pytest.raises(
        SchemaViolation,
        match=r"orders\.order_id: 0 null, 1 out of range; orders\.user_id: 1 null",
    ):
        get_valid_rows(create_orders_df(spark, INVALID_ORDERS), ORDERS, strict=True)
