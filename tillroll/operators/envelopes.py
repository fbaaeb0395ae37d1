"""Parse the order service's JSON envelopes and flatten them into orders and order lines.

An envelope is one JSON object. Keys marked `?` may be absent or null, and unknown keys are ignored:

    {total_orders?, orders?: [{order_id, user_id, order_number, order_dow, order_hour_of_day,
                               days_since_prior_order?, eval_set?, products?: [{<the eight product columns>}]}]}
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from tillroll.functions.numbers import finite_or_null
from tillroll.operators.frames import with_column_computed_once
from tillroll.schemas import DOUBLE, LONG, ORDER_PRODUCTS, ORDERS, TEXT, columns

OK = "ok"
FAILURES = NO_ANSWER, HTTP_ERROR, MALFORMED, MISSING_KEY = (
    "no_answer",
    "http_error",
    "malformed",
    "missing_key",
)
FIRST_ERROR_STATUS = 400
DEFAULT_EVAL_SET = "unknown"

ORDER_FIELDS = {
    field.name: field.dataType
    for field in ORDERS.schema
    if field.name != "product_count"
}
PRODUCT_FIELDS = {
    field.name: field.dataType
    for field in ORDER_PRODUCTS.schema
    if field.name != "order_id"
}
REQUIRED_ORDER_KEYS = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
)
ORDER_GAP_COLUMN = "days_since_prior_order"
PRODUCT_STRING_KEYS = tuple(
    name for name, data_type in PRODUCT_FIELDS.items() if data_type == TEXT
)

# Matches a JSON number, boolean, array or object that was parsed as a string.
NON_STRING_JSON_PATTERN = (
    r'\A(?:[\[{]|(?:-?\d[\d.eE+-]*|true|false|"?(?:NaN|-?Infinity)"?)\z)'
)
# Matches any JSON string that could represent NaN or infinity, with or without Unicode escapes.
QUOTED_NON_FINITE_PATTERN = r'"(?:[-+NaIFnfity]|\\u00[2-7]\p{XDigit}){3,9}"'

Test = Callable[[Column], Column]


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response, adding `status`, `total_orders` and `orders` columns.

    The status is the first match among 'no_answer', 'http_error', 'malformed' (not exactly one JSON object, or
    a type mismatch), 'missing_key' and 'ok'. A single invalid entry rejects the whole response. The other two
    columns are null unless the status is 'ok'.
    """
    http_status = F.col("http_status")
    body = F.col("body")
    success_body = F.when(http_status < FIRST_ERROR_STATUS, body)
    parsed = with_column_computed_once(
        responses, "parsed", _parse_body(success_body, _build_orders_type())
    )
    total_orders, orders = (
        _get_envelope(F.col("parsed"))[key] for key in ("total_orders", "orders")
    )
    status = (
        F.when(http_status.isNull(), NO_ANSWER)
        .when(http_status >= FIRST_ERROR_STATUS, HTTP_ERROR)
        .when(~_is_single_json_object(F.col("parsed"), body), MALFORMED)
        .when(
            _has_invalid_string_field(orders, body)
            | _has_string_order_gap(orders, body),
            MALFORMED,
        )
        .when(~_lacks_required_key(orders), OK)
        .when(_has_null_entry(orders), MALFORMED)
        .otherwise(MISSING_KEY)
    )
    is_ok = F.col("status") == OK
    return with_column_computed_once(parsed, "status", status).select(
        *responses.columns,
        "status",
        F.when(is_ok, F.coalesce(total_orders, F.lit(0))).alias("total_orders"),
        F.when(is_ok, F.coalesce(orders, F.array())).alias("orders"),
    )


def summarize_responses(decoded: DataFrame) -> DataFrame:
    """Return each response's status, declared order count, and actual order and line counts."""
    line_count = F.aggregate(
        "orders",
        F.lit(0).cast(LONG),
        lambda acc, order: acc + _basket_size(order["products"]),
    )
    return decoded.select(
        "fetch_id",
        "status",
        F.col("total_orders").alias("declared_orders"),
        F.array_size("orders").cast(LONG).alias("order_count"),
        line_count.alias("line_count"),
    )


def endpoint_reliability(decoded: DataFrame) -> DataFrame:
    """Count calls by failure type, along with recovered and lost requests, for each order service host.

    A request with a failed call is recovered if it also received a valid response, and lost otherwise.
    """
    count_cols = ("calls", *FAILURES)
    requests = decoded.groupBy("url").agg(
        F.count("*").alias("calls"),
        *(F.count_if(F.col("status") == name).alias(name) for name in (OK, *FAILURES)),
    )
    ok_count = F.col(OK)
    return requests.groupBy(F.try_parse_url("url", F.lit("HOST")).alias("host")).agg(
        F.count("*").alias("requests"),
        F.count_if((ok_count > 0) & (ok_count < F.col("calls"))).alias(
            "recovered_requests"
        ),
        F.count_if(ok_count == 0).alias("lost_requests"),
        *(F.sum(name).alias(name) for name in count_cols),
    )


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the rejected responses with their raw body and rejection `reason`."""
    return (
        decoded.filter(F.col("status") != OK)
        .drop("total_orders", "orders")
        .withColumnRenamed("status", "reason")
    )


def flatten_orders(
    decoded: DataFrame, carry: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Explode valid responses into one row per order, starting with the pass-through columns in `carry`."""
    return decoded.select(*carry, F.inline("orders")).select(
        *carry,
        *REQUIRED_ORDER_KEYS,
        finite_or_null(F.col(ORDER_GAP_COLUMN)).alias(ORDER_GAP_COLUMN),
        F.coalesce("eval_set", F.lit(DEFAULT_EVAL_SET)).alias("eval_set"),
        _basket_size(F.col("products")).alias("product_count"),
    )


def flatten_lines(
    decoded: DataFrame, carry: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Explode valid responses into one row per order line, starting with the `carry` columns and `order_id`."""
    return decoded.select(*carry, F.inline("orders")).select(
        *carry, "order_id", F.inline("products")
    )


def _basket_size(products: Column) -> Column:
    return F.coalesce(F.array_size(products), F.lit(0))


def _build_orders_type(text: DataType = TEXT, gap: DataType = DOUBLE) -> ArrayType:
    """Build the schema of the `orders` array, optionally overriding the string and order gap field types."""

    def override_types(fields: dict[str, DataType]) -> dict[str, DataType]:
        return {
            name: {TEXT: text, DOUBLE: gap}.get(data_type, data_type)
            for name, data_type in fields.items()
        }

    return ArrayType(
        columns(
            **override_types(ORDER_FIELDS),
            products=ArrayType(columns(**override_types(PRODUCT_FIELDS))),
        )
    )


def _parse_body(body: Column, orders_type: ArrayType) -> Column:
    """Parse the body inside an array with an end marker, since `from_json` ignores content after the first object.

    The marker is the second element only if the body is one complete object. It contains the body's hash, so a body
    cannot spoof it. It is parsed as a string, which accepts any value, so a body may have a key of the same name.
    """
    document_schema = columns(total_orders=LONG, orders=orders_type, _end_of_body=TEXT)
    return F.from_json(
        F.concat(
            F.lit('{"documents":['),
            body,
            F.lit(',{"_end_of_body":"'),
            _end_marker(body),
            F.lit('"}]}'),
        ),
        columns(documents=ArrayType(document_schema), _corrupt=TEXT),
        {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"},
    )


def _end_marker(body: Column) -> Column:
    return F.xxhash64(body).cast(TEXT)


def _get_envelope(parsed: Column) -> Column:
    return F.get(parsed["documents"], 0)


def _is_single_json_object(parsed: Column, body: Column) -> Column:
    end_marker = F.get(parsed["documents"], 1)["_end_of_body"]
    return (
        parsed["_corrupt"].isNull()
        & _get_envelope(parsed).isNotNull()
        & end_marker.eqNullSafe(_end_marker(body))
    )


def _has_invalid_string_field(orders: Column, body: Column) -> Column:
    """Detect non-string values that the parser coerced to strings. Only the rare ambiguous bodies are reparsed."""
    is_ambiguous = _any_string_matches(
        orders, lambda text: text.rlike(NON_STRING_JSON_PATTERN)
    )
    raw_orders = _get_envelope(
        _parse_body(body, _build_orders_type(text=VariantType()))
    )["orders"]
    has_non_string = _any_string_matches(
        raw_orders, lambda value: ~F.schema_of_variant(value).isin("STRING", "VOID")
    )
    # An unquoted NaN is a string even as VARIANT, but its value differs between the two parses.
    return is_ambiguous & (
        has_non_string | ~raw_orders.cast(_build_orders_type()).eqNullSafe(orders)
    )


def _has_string_order_gap(orders: Column, body: Column) -> Column:
    """Detect order gaps sent as strings such as "NaN", which the parser accepts as numbers.

    When reparsed as a string, a quoted "NaN" loses its quotes, while an unquoted NaN gains them.
    """

    def has_non_finite_gap(order: Column) -> Column:
        return (
            order[ORDER_GAP_COLUMN].isNotNull()
            & finite_or_null(order[ORDER_GAP_COLUMN]).isNull()
        )

    is_ambiguous = _any_entry_matches(orders, has_non_finite_gap) & body.rlike(
        QUOTED_NON_FINITE_PATTERN
    )
    raw_orders = _get_envelope(_parse_body(body, _build_orders_type(gap=TEXT)))[
        "orders"
    ]
    return is_ambiguous & _any_entry_matches(
        raw_orders, lambda order: order[ORDER_GAP_COLUMN].rlike(r"\A[-+]?[NI]")
    )


def _lacks_required_key(orders: Column) -> Column:
    return _any_value_matches(orders, REQUIRED_ORDER_KEYS, PRODUCT_FIELDS, F.isnull)


def _has_null_entry(orders: Column) -> Column:
    return _any_entry_matches(
        orders,
        lambda order: order.isNull() | _any_entry_matches(order["products"], F.isnull),
    )


def _any_string_matches(orders: Column, predicate: Test) -> Column:
    return _any_value_matches(orders, ["eval_set"], PRODUCT_STRING_KEYS, predicate)


def _any_value_matches(
    orders: Column,
    order_keys: Iterable[str],
    product_keys: Iterable[str],
    predicate: Test,
) -> Column:
    """Check whether any of the given order or product fields satisfies `predicate`."""

    def product_matches(product: Column) -> Column:
        return reduce(operator.or_, (predicate(product[key]) for key in product_keys))

    def order_matches(order: Column) -> Column:
        return reduce(
            operator.or_,
            (predicate(order[key]) for key in order_keys),
            _any_entry_matches(order["products"], product_matches),
        )

    return _any_entry_matches(orders, order_matches)


def _any_entry_matches(entries: Column, predicate: Test) -> Column:
    return F.coalesce(F.exists(entries, predicate), F.lit(False))
