"""Queries that run a streaming job over all available source data and return the contents of its sink.

Given the `folder` of a previous run, a job resumes from its checkpoint and reads only new files.
Otherwise it starts from the beginning in a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.ingest import DECODED
from tillroll.queries.sql import BATCH_TIME, total
from tillroll.scratch import scratch_dir
from tillroll.sources.landing import LandingZone
from tillroll.sources.tables import stream_table
from tillroll.streaming import lines, matching, orders, responses


def stream_ingest_payloads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land orders and lines from the response stream exactly once, and count the landed rows per response."""
    folder = folder or scratch_dir(spark, "landing")
    responses.land_responses(
        stream_table(spark, data_dir, "order_payloads"), folder
    ).awaitTermination()
    return responses.count_landed_rows_per_response(LandingZone(spark, folder))


STREAM_INGEST_PAYLOADS_SQL = f"""{DECODED}
SELECT fetch_id, count(user_id) AS order_rows, count(product_id) AS line_rows, {total("reordered")} AS reorder_count
FROM (FROM sent_orders UNION ALL BY NAME FROM sent_lines) GROUP BY 1"""


def stream_product_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running line and reorder counts per product as order lines arrive."""
    folder = folder or scratch_dir(spark, "product-totals")
    lines.track_product_totals(
        stream_table(spark, data_dir, "raw_products"), folder
    ).awaitTermination()
    return lines.PRODUCT_TOTALS_SINK.read(spark, folder)


STREAM_PRODUCT_TOTALS_SQL = f"""
SELECT product_id, count(*) AS order_count, {total("reordered")} AS reorder_count,
       reorder_count / order_count * 100 AS reorder_rate, max(batch_id) AS last_batch_id
FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1"""


def stream_department_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count lines and reorders per department over sliding two-hour event-time windows, including late data."""
    folder = folder or scratch_dir(spark, "department-windows")
    lines.track_department_windows(
        stream_table(spark, data_dir, "raw_products"), folder
    ).awaitTermination()
    return lines.read_department_windows(spark, folder)


STREAM_DEPARTMENT_WINDOWS_SQL = f"""
WITH placed AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, {BATCH_TIME}) - to_minutes(unnest([0, 30, 60, 90])) AS opens,
           department, reordered
    FROM raw_products)
SELECT strftime(opens, '%Y%m%d_%H%M%S') AS window_start, department, count(*) AS line_count,
       count(*) FILTER (reordered = 1) AS reorder_count
FROM placed WHERE opens IS NOT NULL GROUP BY 1, 2"""


def stream_distinct_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the order stream, keeping one row per order version."""
    folder = folder or scratch_dir(spark, "order-versions")
    orders.pass_on_new_versions(
        stream_table(spark, data_dir, "raw_orders"), folder
    ).awaitTermination()
    return orders.read_order_versions(spark, folder)


STREAM_DISTINCT_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day, product_count
FROM raw_orders WHERE order_id IS NOT NULL"""


def stream_shopper_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a profile per shopper from the order stream, handling duplicate and out-of-order records."""
    folder = folder or scratch_dir(spark, "shopper-profiles")
    orders.track_shopper_profiles(
        stream_table(spark, data_dir, "raw_orders"), folder
    ).awaitTermination()
    return orders.SHOPPER_PROFILES_SINK.read(spark, folder)


STREAM_SHOPPER_PROFILES_SQL = """
SELECT user_id, count(*) OVER shopper AS deliveries, count(DISTINCT order_id) OVER shopper AS order_count,
       max(product_count) OVER shopper AS largest_basket, order_id AS latest_order_id,
       order_number AS latest_order_number, product_count AS latest_basket_size
FROM raw_orders WHERE user_id IS NOT NULL AND order_id IS NOT NULL
WINDOW shopper AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY order_number DESC NULLS LAST, order_id DESC, batch_id DESC, product_count DESC) = 1"""


def stream_order_line_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join the order and line streams to find the shopper for each order line."""
    folder = folder or scratch_dir(spark, "line-matches")
    streams = (
        stream_table(spark, data_dir, name) for name in ("raw_orders", "raw_products")
    )
    matching.match_orders_and_lines(*streams, folder).awaitTermination()
    return matching.get_matches_table(spark, folder).read()


STREAM_ORDER_LINE_MATCH_SQL = """
SELECT DISTINCT batch_id, order_id, user_id, product_id FROM raw_orders o JOIN raw_products l USING (batch_id, order_id)
WHERE abs(epoch_us(o.landed_at) - epoch_us(l.landed_at)) <= 30 * 60 * 1000000"""
