"""Test audits and planning reports on small inline datasets with hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from tests.compare import sort_nulls_last, collect_rows
from tests.shop import (
    timestamp_at,
    make_basket_lines,
    make_batch_id,
    make_envelope,
    line,
    create_lines_df,
    order,
    product,
    make_response,
    write_tables,
)
from tillroll.dashboards.insights import graded_product_leaderboard
from tillroll.operators.marts import top_products
from tillroll.queries.registry import QUERIES


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a helper that queries the given tables and returns sorted rows, with doubles rounded to four places."""

    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        rows = collect_rows(QUERIES[query_name](spark, write_tables(tmp_path, tables)))
        return sort_nulls_last(
            [
                tuple(
                    round(value, 4) if type(value) is float else value for value in row
                )
                for row in rows
            ]
        )

    return run_query


def make_run(run_id: int, minute: int, outcome: str = "success") -> dict:
    return {"run_id": run_id, "started_at": timestamp_at(minute), "outcome": outcome}


def test_department_with_lowest_reorder_rate_can_be_outside_top_ten(ask):
    def make_department_lines(
        n: int, line_count: int, reorder_count: int, name: str | None = None
    ) -> list[dict]:
        department_fields = {"department_id": n, "department": name or f"d{n}"}
        return [
            line(1, n, reordered=int(k < reorder_count), **department_fields)
            for k in range(line_count)
        ]

    top_ten_lines = [
        row for n in range(10) for row in make_department_lines(n, 9, 3 + n % 5)
    ]
    lines = [
        *top_ten_lines,
        *make_department_lines(4, 2, 0, "D4"),
        *make_department_lines(10, 5, 1),
        *[line(1, 11, department_id=None)] * 3,
    ]
    orders = [
        order(order_hour_of_day=hour, order_dow=day)
        for hour, day in ((10, 0), (12, 6), (18, 0), (9, 1))
    ]
    actual = ask("dashboard_takeaways", raw_orders=orders, raw_products=lines)
    assert [row for row in actual if row[0] != "weak products"] == [
        ("promotion", "Weekend", 75.0),
        ("retention", "d0", 33.33),
        ("retention", "d10", 20.0),
        ("staffing", "Peak Hours", 25.0),
        ("stock", "d0", 9.0),
        ("stock", "d4", 11.0),
    ]
    expected_weak_products = {f"Product {n}": 9.0 for n in (0, 1, 2, 3, 5, 6, 7, 8)} | {
        "Product 10": 5.0,
        "Product 11": 3.0,
    }
    assert {
        subject: pct for topic, subject, pct in actual if topic == "weak products"
    } == expected_weak_products


def test_leaderboard_ranks_all_rows_when_mart_has_no_limit(spark):
    lines_df = create_lines_df(spark, [line(1, n) for n in (*range(100), 99)])
    leaderboard_df = graded_product_leaderboard(top_products(lines_df, n=None)).select(
        "ranking", "product"
    )
    assert collect_rows(leaderboard_df) == [
        (rank, f"Product {n}") for rank, n in enumerate((99, *range(99)), 1)
    ]


def test_endpoint_reliability(ask):
    attempts = [
        ("a/1", None, None),
        ("a/1", "{}", 200),
        ("a/2", "<html>", 200),
        ("a/2", "{}", 400),
        ("a/3", "{}", 399),
    ]
    attempts.append(("b/1", make_envelope({}), 200))
    rows = [
        make_response(n, body, url=f"https://{url}", http_status=status)
        for n, (url, body, status) in enumerate(attempts)
    ]
    assert ask("endpoint_reliability", order_payloads=rows) == [
        ("a", 3, 1, 1, 5, 1, 1, 1, 0),
        ("b", 1, 0, 1, 1, 0, 0, 0, 1),
    ]


def test_load_freshness(ask):
    orders = [order(landed_at=timestamp_at(minute)) for minute in (0, 30, 60, 61, 500)]
    runs = [
        make_run(1, 10, "failed"),
        make_run(3, 60),
        make_run(2, 60),
        make_run(4, 90),
    ]
    assert ask("load_freshness", raw_orders=orders, load_runs=runs) == [
        (2, 3, 1, 30.0, 60.0),
        (4, 1, 0, 29.0, 29.0),
    ]


def test_snapshot_history(ask):
    orders = [
        order(1),
        order(
            2,
            user_id=None,
            product_count=4,
            batch_id=make_batch_id(1),
            landed_at=timestamp_at(60),
        ),
    ]
    lines = [
        line(reordered=1),
        line(reordered=None),
        line(landed_at=timestamp_at(61)),
        line(landed_at=timestamp_at(91)),
    ]
    runs = [make_run(1, 10, "failed"), make_run(2, 60), make_run(3, 90)]
    assert ask(
        "snapshot_history", raw_orders=orders, raw_products=lines, load_runs=runs
    ) == [
        (2, 2, 2, 1, 2.5, 2, 50.0),
        (3, 0, 0, 0, None, 1, 0.0),
    ]


def test_reorder_flag_audit(ask):
    orders = [
        order(1, order_number=1),
        order(2, order_number=2),
        order(3, order_number=5, user_id=11),
    ]
    lines = [
        line(1, 10, reordered=1),
        line(1, 20),
        line(2, 20),
        line(2, 20),
        line(2, 30),
        line(3, 40, reordered=1),
    ]
    assert ask("reorder_flag_audit", raw_orders=orders, raw_products=lines) == [
        (10, 1, 0, 1),
        (20, 3, 2, 0),
    ]


def test_association_rules(ask):
    baskets = [[1, 2]] * 10 + [[2]] * 10 + [[3, 4]] * 9 + [[5]] * 11
    assert ask("association_rules", raw_products=make_basket_lines(baskets)) == [
        ("1", 2, 10, 1.0, 2.0),
        ("2", 1, 10, 0.5, 2.0),
    ]


def test_reconcile_orders_and_lines(ask):
    orders = [
        order(1),
        order(2),
        order(2),
        order(3),
        order(4, product_count=0),
        order(None),
    ]
    lines = [line(1), line(2), line(3, batch_id=make_batch_id(1)), line(None)]
    assert ask("reconcile_orders_and_lines", raw_orders=orders, raw_products=lines) == [
        (make_batch_id(0), 2, 2, 2, 1, "count_differs"),
        (make_batch_id(0), 3, 1, 1, 0, "no_lines"),
        (make_batch_id(1), 3, 0, 0, 1, "no_order"),
    ]


def test_batch_delivery_report(ask):
    first_batch = [
        order(1),
        order(1, landed_at=timestamp_at(30)),
        order(None, landed_at=timestamp_at(29.99)),
    ]
    second_batch = [
        order(n, batch_id=make_batch_id(1), landed_at=timestamp_at(30)) for n in (1, 2)
    ]
    assert ask("batch_delivery_report", raw_orders=first_batch + second_batch) == [
        (make_batch_id(0), 3, 1, 1, 0, 1, 1),
        (make_batch_id(1), 2, 0, 1, 1, 0, 0),
    ]


def test_catalog_drift_audit(ask):
    lines = [
        line(1, 1),
        line(1, 1, product_name="product 1"),
        line(1, 1, aisle=None),
        line(1, 2, aisle=None),
    ]
    lines += [line(1, 3), line(1, None)]
    actual = ask(
        "catalog_drift_audit",
        raw_products=lines,
        product_catalog=[product(1), product(2, aisle=None)],
    )
    assert actual == [(1, True, 3, 1, 1), (3, False, 1, 0, 0)]


def test_product_label_history(ask):
    names_by_batch = ["B", "BBA", "BA", "A", "B"]
    lines = [
        line(1, 7, product_name=name, batch_id=make_batch_id(n))
        for n, names in enumerate(names_by_batch)
        for name in names
    ]
    assert ask("product_label_history", raw_products=lines) == [
        (7, 1, "B", 1, make_batch_id(0), make_batch_id(2)),
        (7, 2, "A", 1, make_batch_id(2), make_batch_id(4)),
        (7, 3, "B", 1, make_batch_id(4), None),
    ]


def test_customer_loyalty_tiers(ask):
    orders = [
        *(order(n, user_id=n) for n in (3, 6, 7, 9)),
        order(7, user_id=8, batch_id="0"),
    ]
    lines = [
        line(n, reordered=int(k < n), department="ba"[k % 2])
        for n in (3, 6, 7)
        for k in range(10)
    ]
    assert ask("customer_loyalty_tiers", raw_orders=orders, raw_products=lines) == [
        (3, 1, 10, 3, "Low", "a"),
        (6, 1, 10, 6, "Medium", "a"),
        (7, 1, 10, 7, "High", "a"),
        (9, 1, 0, 0, "Low", None),
    ]


def test_assortment_rollup(ask):
    lines = [
        line(1, 1, reordered=1),
        line(2, 1),
        line(2, 2, aisle=None),
        line(None, None, department=None),
    ]
    assert ask("assortment_rollup", raw_products=lines) == [
        ("aisle", "produce", "fruit", 2, 2, 1, 1, 50.0),
        ("aisle", "produce", None, 1, 1, 1, 0, 25.0),
        ("aisle", None, "fruit", 1, 0, 0, 0, 25.0),
        ("all", None, None, 4, 2, 2, 1, 100.0),
        ("department", "produce", None, 3, 2, 2, 1, 75.0),
        ("department", None, None, 1, 0, 0, 0, 25.0),
    ]


def test_top_products_per_department(ask):
    lines = [line(1, n) for n in (*range(19), 18, None)] + [line(1, 5, department=None)]
    tied_rows = [("produce", n + 2, n, 1, 5.0) for n in range(9)]
    actual = ask("top_products_per_department", raw_products=lines)
    assert actual == [("produce", 1, 18, 2, 10.0), *tied_rows, (None, 1, 5, 1, 100.0)]


def test_slow_moving_products(ask):
    lines = [line(1, 0), line(1, 0), line(1, 1, batch_id=make_batch_id(1)), line(1, 99)]
    actual = ask(
        "slow_moving_products",
        raw_products=lines,
        product_catalog=[product(n) for n in range(11)],
    )
    unsold_rows = [("produce", n - 1, n, f"Product {n}", 0, None) for n in range(2, 11)]
    assert actual == [
        *unsold_rows,
        ("produce", 10, 1, "Product 1", 1, make_batch_id(1)),
    ]


def test_product_abc_classes(ask):
    lines = [line(1, n) for n in [9] * 16 + [8] * 2 + [2, 1, None]]
    assert ask("product_abc_classes", raw_products=lines) == [
        (1, 3, 1, 95.0, "B"),
        (2, 4, 1, 100.0, "C"),
        (8, 2, 2, 90.0, "B"),
        (9, 1, 16, 80.0, "A"),
    ]


def test_weekly_staffing_grid(ask):
    orders = [order()] * 3 + [
        order(order_hour_of_day=23, product_count=5),
        order(order_hour_of_day=24),
    ]
    grid = {
        row[:2]: row[2:]
        for row in ask("weekly_staffing_grid", raw_orders=[*orders, order(order_dow=7)])
    }
    assert len(grid) == 168
    assert [grid[slot] for slot in ((0, 23), (0, 9), (0, 0), (1, 0))] == [
        (1, 5, 25.0, 1),
        (3, 3, 75.0, 2),
        (0, 0, 0.0, 3),
        (0, 0, None, 1),
    ]


def test_department_time_mix(ask):
    orders = [
        order(1, order_hour_of_day=5),
        order(2, order_dow=None, order_hour_of_day=24),
        order(2, batch_id="0"),
    ]
    lines = [line(1), line(2), line(2), line(2, department=None), line(3)]
    assert ask("department_time_mix", raw_orders=orders, raw_products=lines) == [
        ("produce", "Weekday", None, 2, 0.8889),
        ("produce", "Weekend", "Late Night", 1, 1.3333),
        (None, "Weekday", None, 1, 1.3333),
    ]


def test_reorder_rate_by_gap(ask):
    orders = [
        order(n, days_since_prior_order=gap)
        for n, gap in enumerate([2.9, 2.0, 45.0, math.nan, -1.0])
    ]
    lines = [line(0, reordered=1), line(0, reordered=2), line(3)]
    assert ask("reorder_rate_by_gap", raw_orders=orders, raw_products=lines) == [
        (2, 2, 2, 1, 50.0),
        (30, 1, 0, 0, None),
        (None, 2, 1, 0, 0.0),
    ]


def test_reorder_rate_by_cart_position(ask):
    lines = [
        line(add_to_cart_order=pos, reordered=flag)
        for pos, flag in ((1, 1), (20, 1), (21, 3), (99, 0))
    ]
    lines += [line(add_to_cart_order=0), line(add_to_cart_order=None)]
    assert ask("reorder_rate_by_cart_position", raw_products=lines) == [
        ("produce", 1, 1, 1, 100.0, 25.0),
        ("produce", 20, 3, 1, 33.3333, 100.0),
    ]


def test_reorder_rate_margins(ask):
    lines = [
        line(1, 1, reordered=1),
        line(1, 1, reordered=1, batch_id=make_batch_id(1)),
        line(1, 2),
        line(2, 2),
        line(2, None),
    ]
    assert ask("reorder_rate_margins", raw_products=[*lines, line(None)]) == [
        ("aisle", 1, 2, 4, 25.0, 49.0),
        ("department", 1, 2, 4, 25.0, 49.0),
        ("product", 1, 1, 1, 100.0, None),
        ("product", 2, 2, 2, 0.0, 0.0),
        ("product", None, 1, 1, 0.0, None),
    ]


def test_weak_product_review(ask):
    baskets = [(1, [1, 3]), (1, [1, 2]), (2, [1, 1, 4]), (99, [1, 3])]
    actual = ask(
        "weak_product_review",
        raw_orders=[
            order(n, user_id=user_id) for n, (user_id, _) in enumerate(baskets)
        ],
        raw_products=make_basket_lines(basket for _, basket in baskets),
        product_catalog=[
            product(1),
            product(2),
            product(3),
            product(4, aisle_id=None),
            product(5),
        ],
        shared_accounts=[{"user_id": 99}],
    )
    assert actual == [
        (1, 5, True, 2, 1, 1, 2, 1),
        (2, 1, True, 1, 0, 0, 1, 1),
        (3, 2, True, 1, 0, 0, 1, 1),
        (4, 1, True, 1, 0, 1, None, 0),
        (5, 0, False, 0, 0, 0, None, 0),
    ]


def test_product_repurchase_cycles(ask):
    # Order 4 lacks the product, order 6 is missing, and the gap before order 9 is too long to be reliable.
    gaps = {1: None, 2: 1.5, 3: 2.5, 4: 4.0, 5: 30.0, 7: 1.0, 8: 0.0, 9: 31.0}
    orders = [
        order(
            100 * user_id + n,
            user_id=user_id,
            order_number=n,
            days_since_prior_order=gap,
        )
        for n, gap in gaps.items()
        for user_id in (1, 99)
    ]
    lines = [line(row["order_id"], 7) for row in orders * 2 if row["order_number"] != 4]
    actual = ask(
        "product_repurchase_cycles",
        raw_orders=orders,
        raw_products=lines,
        shared_accounts=[{"user_id": 99}],
    )
    assert actual == [(7, 4, 1, 9.5, 2.0)]
