"""Test response decoding and flattening. Bodies are synthetic, and many are intentionally corrupted."""

from __future__ import annotations

import json
import math
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import sort_nulls_last, collect_sorted_rows
from tests.shop import (
    make_envelope,
    product,
    make_response,
    create_responses_df,
    sent_order,
)
from tillroll.operators import envelopes
from tillroll.operators.envelopes import (
    decode_responses,
    flatten_lines,
    flatten_orders,
    summarize_responses,
)
from tillroll.schemas import LONG
from tillroll.sources.tables import read_json_responses

VALID_BODY = make_envelope(sent_order(products=[product()]))
QUOTED_NAN = make_envelope(sent_order(days_since_prior_order="NaN"))


def without_key(record: dict, key: str) -> dict:
    return {name: value for name, value in record.items() if name != key}


def make_envelope_with_product(**changes) -> str:
    return make_envelope(sent_order(products=[product(), product(**changes)]))


BODIES = {
    "ok": {
        "plain": VALID_BODY,
        "no keys": "{}",
        "null lists": '{"total_orders": null, "orders": null}',
        "white space": f"\n {json.dumps(json.loads(VALID_BODY), indent=2)}\r\n",
        "unknown keys": make_envelope(
            sent_order(note={"order_id": "x", "aisle": 5}), paging=[1, {"orders": 2}]
        ),
        "optional nulls": make_envelope(
            sent_order(eval_set=None, products=None, days_since_prior_order=None)
        ),
        "bare NaN": make_envelope(sent_order(days_since_prior_order=math.nan)),
        "whole gap": make_envelope(sent_order(days_since_prior_order=3)),
        "out of range": make_envelope(sent_order(-1, order_dow=999)),
        "text that reads NaN": make_envelope_with_product(product_name="NaN"),
        "text that reads like other values": make_envelope_with_product(
            product_name="1664", aisle="[new]", department="true"
        ),
        "known key names inside unknown keys": make_envelope(
            sent_order(days_since_prior_order=math.nan, eval_set="7"),
            meta={"days_since_prior_order": "n/a", "aisle": math.nan},
        ),
        "a key named like the end marker": '{"_end_of_body": "x"}',
        "escaped key": VALID_BODY.replace('"aisle"', '"\\u0061isle"'),
    },
    "malformed": {
        "no body": None,
        "empty": "",
        "blank": " ",
        "html": "<html>closed</html>",
        "cut off": VALID_BODY[:-2],
        "null": "null",
        "number": "5",
        "bare list": f"[{VALID_BODY}]",
        "trailing text": f"{VALID_BODY} bye",
        "trailing brackets": f"{VALID_BODY}]}}",
        "forged end marker": VALID_BODY + ',{"_end_of_body":1}]} bye',
        "quoted infinity": make_envelope(
            sent_order(days_since_prior_order="-Infinity")
        ),
        "two objects": VALID_BODY + VALID_BODY,
        "two objects with a comma": f"{VALID_BODY},{VALID_BODY}",
        "single quotes": VALID_BODY.replace('"', "'"),
        "trailing comma": '{"orders": [],}',
        "object for list": '{"orders": {}}',
        "number for order": '{"orders": [1]}',
        "null for order": '{"orders": [null]}',
        "text for total": make_envelope(total_orders="3"),
        "text for id": make_envelope(sent_order("1")),
        "fraction for id": make_envelope(sent_order(1.0)),
        "too wide for its type": make_envelope(sent_order(order_number=2**31)),
        "quoted NaN": QUOTED_NAN,
        "quoted NaN under an escaped key": QUOTED_NAN.replace("days_", "\\u0064ays_"),
        "escaped quoted NaN": QUOTED_NAN.replace("NaN", "\\u004EaN"),
        "number for eval set": make_envelope(sent_order(eval_set=1)),
        "number for name": make_envelope_with_product(product_name=5),
        "exponent for name": VALID_BODY.replace('"Product 101"', "-1.5E+300"),
        "boolean for department": make_envelope_with_product(department=False),
        "object for aisle": make_envelope_with_product(aisle={}),
        "object with a repeated key for name": VALID_BODY.replace(
            '"Product 101"', '{"a": 1, "a": 2}'
        ),
        "wrong type under a repeated key": '{"orders": 1, "orders": []}',
        "bare NaN for name": make_envelope_with_product(product_name=math.nan),
        "list for aisle": make_envelope_with_product(aisle=["fruit"]),
        "boolean for flag": make_envelope_with_product(reordered=True),
        "wrong type and missing key": make_envelope(
            without_key(sent_order(), "user_id"), sent_order("x")
        ),
    },
    "missing_key": {
        **{
            f"no {key}": make_envelope(sent_order(), without_key(sent_order(), key))
            for key in sent_order()
        },
        **{
            f"null {key}": make_envelope_with_product(**{key: None})
            for key in product()
        },
        "empty order": '{"orders": [{}]}',
    },
}
CASES = [
    (status, name, body)
    for status, bodies in BODIES.items()
    for name, body in bodies.items()
]


@pytest.fixture(scope="module")
def decoded(spark):
    return decode_responses(
        create_responses_df(
            spark, (make_response(n, body) for n, (_, _, body) in enumerate(CASES))
        )
    )


def test_assigns_expected_status_to_each_body(decoded):
    actual = {CASES[row.fetch_id][1]: row.status for row in decoded.collect()}
    assert actual == {name: status for status, name, _ in CASES}


def test_flattening_excludes_rejected_responses(decoded):
    for flattened_df in (flatten_orders(decoded), flatten_lines(decoded)):
        assert {CASES[row.fetch_id][0] for row in flattened_df.collect()} == {"ok"}


def test_http_status_is_checked_before_body(spark):
    responses = [
        make_response(n, VALID_BODY, http_status=status)
        for n, status in enumerate([None, 400, 399])
    ]
    assert collect_sorted_rows(
        summarize_responses(decode_responses(create_responses_df(spark, responses)))
    ) == [
        (0, "no_answer", None, None, None),
        (1, "http_error", None, None, None),
        (2, "ok", 0, 1, 1),
    ]


def test_reads_json_directory_as_responses(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps(json.loads(VALID_BODY), indent=2))
    (tmp_path / "b 100%.json").write_text("{")
    (tmp_path / "empty 100%.json").touch()
    summary_df = summarize_responses(
        decode_responses(read_json_responses(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(summary_df.select("status", "line_count")) == [
        ("malformed", None),
        ("malformed", None),
        ("ok", 1),
    ]


def reference_status(body: str) -> str:
    """Return the expected status using Python's JSON parser and a reference implementation of the validation rules."""
    type_checks = {
        "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
        "double": lambda value: type(value) in (int, float),
        "string": lambda value: type(value) is str,
    }

    def validate_record(record: object, fields: dict) -> dict:
        if type(record) is not dict:
            raise ValueError
        if not all(
            record.get(key) is None or type_checks[dtype.simpleString()](record[key])
            for key, dtype in fields.items()
        ):
            raise ValueError
        return record

    def validate_array(parent: dict, key: str, fields: dict) -> list[dict]:
        if parent.get(key) is not None and type(parent[key]) is not list:
            raise ValueError
        return [validate_record(record, fields) for record in parent.get(key) or []]

    try:
        orders = validate_array(
            validate_record(json.loads(body), {"total_orders": LONG}),
            "orders",
            envelopes.ORDER_FIELDS,
        )
        products = [
            item
            for order in orders
            for item in validate_array(order, "products", envelopes.PRODUCT_FIELDS)
        ]
    except ValueError:
        return "malformed"
    required_values = [order.get(key) for order in orders for key in sent_order()]
    required_values += [item.get(key) for item in products for key in product()]
    return "missing_key" if None in required_values else "ok"


def generate_corrupted_bodies(count: int) -> list[str]:
    rng = random.Random(4)
    valid_body = make_envelope(
        sent_order(days_since_prior_order=2.5, eval_set="prior", products=[product()]),
        total_orders=1,
    )
    tokens = re.findall(r'"[^"]*"|[\d.]+|\S', valid_body)
    # Avoid generating duplicate keys, since JSON leaves their behavior undefined.
    non_key_tokens = [
        token for token, next_token in pairwise(tokens) if next_token != ":"
    ]
    fuzz_tokens = [
        *'{}[],:"\\\n\t-0',
        "",
        "null",
        "true",
        "[]",
        "{}",
        "1e3",
        "NaN",
        "-Infinity",
        '"NaN"',
        '""',
        "9" * 19,
    ]

    def corrupt_body() -> str:
        mutated_tokens = list(tokens)
        for index in rng.sample(range(len(mutated_tokens)), rng.choice([1, 1, 2])):
            mutated_tokens[index] = rng.choice(
                ["", "", mutated_tokens[index]]
            ) + rng.choice(rng.choice([fuzz_tokens, non_key_tokens]))
        return "".join(mutated_tokens)

    return [corrupt_body() for _ in range(count)]


def test_fuzzed_body_statuses_match_reference(spark):
    responses_df = create_responses_df(
        spark,
        (
            make_response(n, body)
            for n, body in enumerate(generate_corrupted_bodies(5_000))
        ),
    )
    for row in decode_responses(responses_df).select("body", "status").collect():
        assert row.status == reference_status(row.body), row.body


LONGS = st.integers(-(2**63), 2**63 - 1)
INTS = st.integers(-(2**31), 2**31 - 1)
PRODUCT_STRATEGY = st.builds(
    product,
    LONGS,
    product_name=st.text(),
    aisle=st.text(),
    add_to_cart_order=INTS,
    reordered=INTS,
)
ORDERS = st.builds(
    sent_order,
    LONGS,
    order_number=INTS,
    days_since_prior_order=st.none() | st.floats(),
    eval_set=st.none() | st.text(),
    products=st.none() | st.lists(PRODUCT_STRATEGY, max_size=4),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ORDERS, min_size=5, max_size=20), st.booleans())
def test_flattening_preserves_all_orders_and_lines(spark, orders, ensure_ascii):
    body = json.dumps({"orders": orders}, ensure_ascii=ensure_ascii)
    decoded_df = decode_responses(create_responses_df(spark, [make_response(1, body)]))

    def to_order_row(order: dict) -> tuple:
        days_since_prior = order["days_since_prior_order"]
        eval_set = order["eval_set"]
        return (
            *(order[key] for key in envelopes.REQUIRED_ORDER_KEYS),
            (
                days_since_prior
                if days_since_prior is not None and math.isfinite(days_since_prior)
                else None
            ),
            "unknown" if eval_set is None else eval_set,
            len(order["products"] or []),
        )

    expected_lines = [
        (order["order_id"], *(item[key] for key in envelopes.PRODUCT_FIELDS))
        for order in orders
        for item in order["products"] or []
    ]
    assert collect_sorted_rows(flatten_orders(decoded_df, carry=())) == sort_nulls_last(
        [to_order_row(order) for order in orders]
    )
    assert collect_sorted_rows(flatten_lines(decoded_df, carry=())) == sort_nulls_last(
        expected_lines
    )
