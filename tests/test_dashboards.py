"""Test marts and dashboard cards with hand-computed examples and property-based checks on totals."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.shop import (
    make_envelope,
    line,
    create_lines_df,
    order,
    create_orders_df,
    product,
    make_response,
    create_responses_df,
    sent_order,
)
from tillroll.dashboards import executive, insights, patterns
from tillroll.operators import marts
from tillroll.operators.envelopes import decode_responses, flatten_lines, flatten_orders
from tillroll.plans.publish import compute_card
from tillroll.schemas import MART_TABLES, TOP_PRODUCTS

MILK = {
    "product_name": "Milk",
    "aisle_id": 2,
    "aisle": "milk",
    "department_id": 2,
    "department": "dairy",
}


@pytest.fixture(scope="module")
def tables(spark):
    """Build tables from four orders, covering a wrong total, two product IDs with one name, and a missing basket."""
    apple, reordered_apple = (
        product(101, product_name="Apple", reordered=flag) for flag in (0, 1)
    )
    second_basket = [
        reordered_apple,
        product(102, product_name="Apple"),
        product(201, reordered=1, **MILK),
    ]
    body = make_envelope(
        sent_order(1, order_hour_of_day=5, products=[apple, product(201, **MILK)]),
        sent_order(2, order_dow=6, order_hour_of_day=10, products=second_basket),
        sent_order(
            3, user_id=20, order_dow=1, order_hour_of_day=12, products=[reordered_apple]
        ),
        sent_order(4, user_id=30, order_dow=1, order_hour_of_day=18),
        total_orders=99,
    )
    decoded_df = decode_responses(create_responses_df(spark, [make_response(1, body)]))
    orders_df = flatten_orders(decoded_df).checkpoint()
    lines_df = flatten_lines(decoded_df).checkpoint()
    return {"orders": orders_df, "order_products": lines_df} | marts.build_all_marts(
        orders_df, lines_df
    )


def test_marts_match_hand_computed_values(tables):
    assert {table.name: collect_rows(tables[table.name]) for table in MART_TABLES} == {
        "top_products": [
            (101, "Apple", 3, 2, 66.67),
            (201, "Milk", 2, 1, 50.0),
            (102, "Apple", 1, 0, 0.0),
        ],
        "department_stats": [
            (1, "produce", 4, 2, 2, 3, 50.0),
            (2, "dairy", 2, 1, 1, 2, 50.0),
        ],
        "aisle_stats": [(1, "fruit", "produce", 4, 2), (2, "milk", "dairy", 2, 1)],
        "hourly_distribution": [(5, 1), (10, 1), (12, 1), (18, 1)],
        "dow_distribution": [(0, 1), (1, 2), (6, 1)],
    }


@pytest.mark.parametrize(
    ("card", "expected"),
    [
        (executive.executive_kpis, [(4, 6, 3, 1.5, 50.0, 2, 2, 2)]),
        (executive.kpi_mean_product_reorder_rate, [(38.89,)]),
        (executive.department_share_with_others, [("produce", 4), ("dairy", 2)]),
        (patterns.weekday_vs_weekend, [("Weekday", 2), ("Weekend", 2)]),
        (patterns.peak_vs_off_peak, [("Off-Peak Hours", 3), ("Peak Hours", 1)]),
        (
            patterns.orders_by_day_of_week,
            [("Sunday", 1, 0), ("Monday", 2, 1), ("Saturday", 1, 6)],
        ),
        (patterns.basket_size_distribution, [(0, 1), (1, 1), (2, 1), (3, 1)]),
        (insights.reorder_vs_new, [("New Order", 3), ("Reorder", 3)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_cards_match_hand_computed_values(tables, card, expected):
    assert collect_rows(compute_card(card, tables)) == expected


def test_marts_match_declared_schemas(tables):
    for table in MART_TABLES:
        assert tables[table.name].schema.simpleString() == table.schema.simpleString()


def test_mart_and_kpi_round_reorder_rate_differently(spark):
    lines_df = create_lines_df(spark, [line(reordered=int(n < 23)) for n in range(160)])
    assert marts.top_products(lines_df).first().reorder_rate == 14.37
    assert collect_rows(executive.kpi_reorder_rate(lines_df)) == [(14.38,)]


def test_cards_use_top_30_mart_rows_unless_limit_is_disabled(spark):
    rows = [
        line(1, n, aisle_id=n, department="produce" if n == 5 else "other")
        for n in range(1, 36)
        for _ in range(n)
    ]
    lines_df = create_lines_df(spark, rows)
    bottom_products_df = insights.bottom_products(marts.top_products(lines_df))
    assert [row.total_orders for row in bottom_products_df.collect()] == list(
        range(6, 16)
    )
    assert collect_rows(executive.kpi_total_aisles(marts.aisle_stats(lines_df))) == [
        (30,)
    ]
    assert (
        collect_rows(patterns.top_aisles_in_department(marts.aisle_stats(lines_df)))
        == []
    )
    assert collect_rows(
        patterns.top_aisles_in_department(marts.aisle_stats(lines_df, n=None))
    ) == [("fruit", 5)]


def test_top_products_breaks_ties_by_ascending_id_nulls_last(spark):
    lines_df = create_lines_df(spark, [line(1, None), line(1, 9), line(1, 3)])
    assert [row.product_id for row in marts.top_products(lines_df, n=2).collect()] == [
        3,
        9,
    ]


def test_rate_at_threshold_falls_in_lower_tier(spark):
    rates = [70.01, 70.0, 60.01, 60.0, 50.0, 40.01, 40.0, 30.01, 30.0, None]
    mart_df = spark.createDataFrame(
        [(n, "p", 10, 0, rate) for n, rate in enumerate(rates)], TOP_PRODUCTS.schema
    )
    grades = [
        row.reorder_category
        for row in insights.graded_product_leaderboard(mart_df).collect()
    ]
    assert grades == ["Excellent", *["Good"] * 3, *["Average"] * 4, "Low", "Low"]
    assert collect_rows(insights.loyalty_distribution(mart_df)) == [
        ("Medium Loyalty (30-60%)", 5),
        ("High Loyalty (>60%)", 3),
        ("Low Loyalty (<30%)", 2),
    ]
    assert collect_rows(insights.loyalty_profile(mart_df)) == [
        ("High Loyalty", 3, 10.0),
        ("Low Loyalty", 4, 10.0),
        ("Medium Loyalty", 3, 10.0),
    ]


def test_unknown_hours_have_null_period_and_are_off_peak(spark):
    hourly_df = marts.hourly_distribution(
        create_orders_df(
            spark, [order(order_hour_of_day=n) for n in [*range(25), None]]
        )
    )
    assert dict(collect_rows(patterns.orders_by_time_period(hourly_df))) == {
        "Late Night (00-05)": 6,
        "Morning (06-11)": 6,
        "Afternoon (12-17)": 6,
        "Evening (18-23)": 6,
        None: 2,
    }
    assert collect_rows(patterns.peak_vs_off_peak(hourly_df)) == [
        ("Off-Peak Hours", 20),
        ("Peak Hours", 6),
    ]


CODE_STRATEGY = st.none() | st.integers(-1, 25)
ORDERS_STRATEGY = st.lists(
    st.builds(order, order_dow=CODE_STRATEGY, order_hour_of_day=CODE_STRATEGY),
    min_size=8,
    max_size=40,
)
LINES_STRATEGY = st.lists(
    st.builds(line, department_id=CODE_STRATEGY, reordered=CODE_STRATEGY),
    min_size=8,
    max_size=40,
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(ORDERS_STRATEGY, LINES_STRATEGY, st.integers(1, 4))
def test_breakdown_card_totals_match_fact_row_counts(
    spark, order_rows, line_rows, num_partitions
):
    orders_df = create_orders_df(spark, order_rows).repartition(num_partitions)
    lines_df = create_lines_df(spark, line_rows).repartition(num_partitions)
    tables = {"orders": orders_df, "order_products": lines_df} | marts.build_all_marts(
        orders_df, lines_df
    )
    expected_totals = {
        patterns.orders_by_time_period: len(order_rows),
        patterns.weekday_vs_weekend: len(order_rows),
        patterns.peak_vs_off_peak: len(order_rows),
        executive.department_share_with_others: len(line_rows),
        insights.reorder_vs_new: len(line_rows),
    }
    for card, expected in expected_totals.items():
        assert (
            sum(count for _, count in compute_card(card, tables).collect()) == expected
        )
