"""Decode and flatten the fetched API responses, and write them to the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import envelopes
from tillroll.plans.ingest import ingest, build_ingest_report
from tillroll.queries.sql import FINITE_GAP, total
from tillroll.scratch import scratch_dir
from tillroll.sources.landing import LandingZone
from tillroll.sources.tables import read_responses

# Shared CTEs: `checked` adds a status to each response; `sent_orders` and `sent_lines` flatten the valid ones.
# DuckDB coerces JSON types where it can, so this only detects type mismatches that cannot be coerced.
DECODED = """
WITH documents AS (
    SELECT fetch_id, fetched_at, http_status, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM order_payloads),
order_entries AS (SELECT fetch_id, unnest(json_extract(document, '$.orders[*]')) AS entry FROM documents),
line_entries AS (
    SELECT fetch_id, entry->>'order_id' AS order_id, unnest(json_extract(entry, '$.products[*]')) AS entry
    FROM order_entries),
required AS (
    SELECT fetch_id, true AS is_number,
           unnest(entry->>['order_id', 'user_id', 'order_number', 'order_dow', 'order_hour_of_day']) AS value
    FROM order_entries
    UNION ALL
    SELECT fetch_id, true, unnest(entry->>['product_id', 'aisle_id', 'department_id', 'add_to_cart_order', 'reordered'])
    FROM line_entries
    UNION ALL
    SELECT fetch_id, false, unnest(entry->>['product_name', 'aisle', 'department']) FROM line_entries),
faults AS (
    SELECT fetch_id, bool_or(is_number AND NOT regexp_full_match(value, '-?[0-9]+')) AS mistyped,
           bool_or(value IS NULL) AS incomplete
    FROM required GROUP BY fetch_id),
checked AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR mistyped THEN 'malformed'
                   WHEN incomplete THEN 'missing_key'
                   ELSE 'ok' END AS status
    FROM documents LEFT JOIN faults USING (fetch_id)),
accepted AS (SELECT fetch_id FROM checked WHERE status = 'ok'),
sent_orders AS (
    SELECT fetch_id,
           unnest(from_json(entry, '{"order_id": "BIGINT", "user_id": "BIGINT", "order_number": "INT",
               "order_dow": "INT", "order_hour_of_day": "INT", "days_since_prior_order": "DOUBLE"}')),
           coalesce(entry->>'eval_set', 'unknown') AS eval_set,
           coalesce(json_array_length(entry, '$.products'), 0)::INT AS product_count
    FROM order_entries JOIN accepted USING (fetch_id)),
sent_lines AS (
    SELECT fetch_id, try_cast(order_id AS BIGINT) AS order_id,
           unnest(from_json(entry, '{"product_id": "BIGINT", "product_name": "VARCHAR", "aisle_id": "BIGINT",
               "aisle": "VARCHAR", "department_id": "BIGINT", "department": "VARCHAR", "add_to_cart_order": "INT",
               "reordered": "INT"}'))
    FROM line_entries JOIN accepted USING (fetch_id))"""


def scan_order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's status (ok or the failure reason), with order and line counts for valid responses."""
    return envelopes.summarize_responses(
        envelopes.decode_responses(read_responses(spark, data_dir))
    )


SCAN_ORDER_PAYLOADS_SQL = f"""{DECODED}
SELECT fetch_id, status,
       if(status = 'ok', coalesce(try_cast(document->>'total_orders' AS BIGINT), 0), NULL) AS declared_orders,
       if(status = 'ok', (SELECT count(*) FROM sent_orders o WHERE o.fetch_id = c.fetch_id), NULL) AS order_count,
       if(status = 'ok', (SELECT count(*) FROM sent_lines l WHERE l.fetch_id = c.fetch_id), NULL) AS line_count
FROM checked c"""


def endpoint_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order service host's failed calls by type, and its requests recovered by retries or lost."""
    return envelopes.endpoint_reliability(
        envelopes.decode_responses(read_responses(spark, data_dir))
    )


ENDPOINT_RELIABILITY_SQL = f"""
WITH calls AS (
    SELECT url, status, bool_or(status = 'ok') OVER (PARTITION BY url) AS answered
    FROM ({SCAN_ORDER_PAYLOADS_SQL}) JOIN order_payloads USING (fetch_id))
SELECT nullif(regexp_extract(url, '://([^/:?]+)', 1), '') AS host, count(DISTINCT url) AS requests,
       count(DISTINCT url) FILTER (answered AND status <> 'ok') AS recovered_requests,
       count(DISTINCT url) FILTER (NOT answered) AS lost_requests, count(*) AS calls,
       count(*) FILTER (status = 'no_answer') AS no_answer, count(*) FILTER (status = 'http_error') AS http_error,
       count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'missing_key') AS missing_key
FROM calls GROUP BY 1"""


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses to one row per order, filling in defaults and adding the basket size."""
    return envelopes.flatten_orders(
        envelopes.decode_responses(read_responses(spark, data_dir))
    )


FLATTEN_ORDERS_SQL = f"{DECODED} SELECT * REPLACE ({FINITE_GAP} AS days_since_prior_order) FROM sent_orders"


def flatten_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses to one row per order line, including its `order_id`."""
    return envelopes.flatten_lines(
        envelopes.decode_responses(read_responses(spark, data_dir))
    )


FLATTEN_ORDER_PRODUCTS_SQL = f"{DECODED} SELECT * FROM sent_lines"


def ingest_order_batches(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Write orders and lines to the landing zone in 30-minute batches, and report response and row counts per batch."""
    responses = read_responses(spark, data_dir)
    zone = LandingZone(spark, landing_dir or scratch_dir(spark, "landing"))
    ingest(responses, zone)
    return build_ingest_report(responses, zone)


INGEST_ORDER_BATCHES_SQL = f"""
SELECT strftime(time_bucket(INTERVAL 30 MINUTE, fetched_at), '%Y%m%d_%H%M%S') AS batch_id,
       count(*) AS responses, count(*) FILTER (status <> 'ok') AS rejected,
       {total("order_count")} AS order_rows, {total("line_count")} AS line_rows
FROM ({SCAN_ORDER_PAYLOADS_SQL}) JOIN order_payloads USING (fetch_id) GROUP BY 1"""
