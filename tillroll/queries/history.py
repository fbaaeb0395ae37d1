"""Persistent history tables, and audits of batch deliveries and load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, deliveries, loads
from tillroll.plans import history
from tillroll.plans.history_marts import HistoryMarts
from tillroll.queries.sql import BATCH_TIME, expand_by_level, latest_deliveries, total
from tillroll.scratch import scratch_dir
from tillroll.sources.tables import (
    read_catalog,
    read_lines,
    read_load_runs,
    read_orders,
)


def merge_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog and then the latest batch into an order history table, deduplicating redelivered orders."""
    table = history.order_history(spark, scratch_dir(spark, "order-history"))
    for updates_df in _split_backlog_and_latest_batch(read_orders(spark, data_dir)):
        history.merge_orders(table, updates_df)
    return table.read().drop("landed_at")


MERGE_ORDER_HISTORY_SQL = f"""
SELECT order_id, user_id, order_hour_of_day, product_count, first_batch_id, batch_id AS last_batch_id
FROM {latest_deliveries("product_count", "order_hour_of_day", "user_id")}
JOIN (SELECT order_id, min(batch_id) AS first_batch_id FROM raw_orders GROUP BY 1) USING (order_id)"""


def merge_basket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog and then the latest batch into a basket history table, keeping each order's latest delivery."""
    table = history.basket_history(spark, scratch_dir(spark, "basket-history"))
    for updates_df in _split_backlog_and_latest_batch(read_lines(spark, data_dir)):
        history.merge_baskets(table, updates_df)
    return table.read().drop("landed_at")


MERGE_BASKET_HISTORY_SQL = """
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, batch_id
FROM raw_products WHERE order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY batch_id DESC, landed_at DESC) = 1"""


def maintain_history_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all-time product, aisle and department marts in three increments: first, middle and last batches."""
    lines = read_lines(spark, data_dir)
    marts = HistoryMarts(spark, scratch_dir(spark, "history-marts"))
    first_batch, last_batch = deliveries.get_batch_range(lines)
    load_index_col = (
        F.when(F.col("batch_id") == first_batch, 0)
        .when(F.col("batch_id") == last_batch, 2)
        .otherwise(1)
    )
    for load_index in range(3):
        marts.apply(lines.filter(load_index_col == load_index))
    return marts.read()


MAINTAIN_HISTORY_MARTS_SQL = f"""
WITH current_lines AS (
    SELECT DISTINCT * FROM raw_products WHERE order_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY batch_id DESC, landed_at DESC) = 1)
SELECT level AS mart, group_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS unique_products, {total("reordered")} AS reorder_count
FROM {expand_by_level("current_lines")} GROUP BY 1, 2"""


def reconcile_orders_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in each batch whose landed line count doesn't match the declared basket size."""
    return deliveries.reconcile_orders_and_lines(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


RECONCILE_ORDERS_AND_LINES_SQL = f"""
WITH stated AS (
    SELECT batch_id, order_id, count(*) AS copies, {total("product_count")} AS size FROM raw_orders GROUP BY 1, 2),
landed AS (SELECT batch_id, order_id, count(*) AS lines FROM raw_products GROUP BY 1, 2)
SELECT batch_id, order_id, coalesce(copies, 0) AS order_rows, coalesce(size, 0) AS expected_lines,
       coalesce(lines, 0) AS actual_lines,
       CASE WHEN copies IS NULL THEN 'no_order' WHEN lines IS NULL THEN 'no_lines' ELSE 'count_differs' END AS problem
FROM stated FULL JOIN landed USING (batch_id, order_id)
WHERE order_id IS NOT NULL AND expected_lines <> actual_lines"""


def batch_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, redelivered and late-arriving orders in each batch."""
    return deliveries.batch_delivery_report(read_orders(spark, data_dir))


BATCH_DELIVERY_REPORT_SQL = f"""
SELECT batch_id, count(*) AS order_rows, count(*) - count(order_id) AS no_id_rows,
       count(DISTINCT order_id) FILTER (batch_id = first_batch) AS new_orders,
       count(DISTINCT order_id) FILTER (batch_id > first_batch) AS known_orders,
       count(order_id) - count(DISTINCT order_id) AS repeat_rows,
       count(*) FILTER (landed_at >= {BATCH_TIME} + INTERVAL 30 MINUTE) AS late_rows
FROM (SELECT *, min(batch_id) OVER (PARTITION BY order_id) AS first_batch FROM raw_orders) GROUP BY batch_id"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the KPIs of every past snapshot, since each reload overwrites the previous one."""
    return loads.snapshot_history(
        read_load_runs(spark, data_dir),
        read_orders(spark, data_dir),
        read_lines(spark, data_dir),
    )


SNAPSHOT_HISTORY_SQL = """
WITH successes AS (SELECT run_id, started_at FROM load_runs WHERE outcome = 'success'),
starts AS (SELECT started_at, min(run_id) AS run_id FROM successes GROUP BY 1),
of_orders AS (
    SELECT run_id, count(DISTINCT batch_id) AS batches, count(*) AS orders, count(DISTINCT user_id) AS users,
           avg(product_count) AS avg_basket_size
    FROM raw_orders ASOF JOIN starts ON landed_at <= started_at GROUP BY 1),
of_lines AS (
    SELECT run_id, count(*) AS lines, sum(reordered)::DOUBLE * 100 / count(*) AS reorder_rate_pct
    FROM raw_products ASOF JOIN starts ON landed_at <= started_at GROUP BY 1)
SELECT run_id, coalesce(batches, 0) AS batches, coalesce(orders, 0) AS total_orders, coalesce(users, 0) AS unique_users,
       avg_basket_size, coalesce(lines, 0) AS total_products_ordered, reorder_rate_pct
FROM successes LEFT JOIN of_orders USING (run_id) LEFT JOIN of_lines USING (run_id)"""


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful load's landing-to-load latency and count of orders delayed by more than one cycle."""
    return loads.load_freshness(
        read_load_runs(spark, data_dir), read_orders(spark, data_dir)
    )


LOAD_FRESHNESS_SQL = """
WITH starts AS (SELECT started_at, min(run_id) AS run_id FROM load_runs WHERE outcome = 'success' GROUP BY 1),
waits AS (
    SELECT run_id, epoch(started_at - landed_at) / 60 AS wait
    FROM raw_orders ASOF JOIN starts ON landed_at <= started_at)
SELECT run_id, count(*) AS order_rows, count(*) FILTER (wait > 30) AS overdue_rows, avg(wait) AS mean_wait_minutes,
       max(wait) AS max_wait_minutes
FROM waits GROUP BY 1"""


def catalog_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose landed lines don't match the catalog."""
    return catalog.catalog_drift_audit(
        read_lines(spark, data_dir), read_catalog(spark, data_dir)
    )


CATALOG_DRIFT_AUDIT_SQL = """
SELECT l.product_id, c.product_id IS NOT NULL AS listed, count(*) AS line_count,
       count(c.product_id) FILTER (l.product_name IS DISTINCT FROM c.product_name) AS name_differs,
       count(c.product_id) FILTER (
           l.aisle_id IS DISTINCT FROM c.aisle_id OR l.aisle IS DISTINCT FROM c.aisle
           OR l.department_id IS DISTINCT FROM c.department_id OR l.department IS DISTINCT FROM c.department
       ) AS shelf_differs
FROM raw_products l LEFT JOIN product_catalog c ON l.product_id = c.product_id
WHERE l.product_id IS NOT NULL GROUP BY 1, 2 HAVING NOT listed OR name_differs > 0 OR shelf_differs > 0"""


def product_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name and aisle, with a validity range per version."""
    return catalog.product_label_history(read_lines(spark, data_dir))


PRODUCT_LABEL_HISTORY_SQL = """
WITH labels AS (
    SELECT product_id, batch_id, product_name, aisle_id FROM raw_products WHERE product_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY product_id, batch_id ORDER BY count(*) DESC, product_name, aisle_id) = 1),
changes AS (
    SELECT * FROM labels WINDOW timeline AS (PARTITION BY product_id ORDER BY batch_id)
    QUALIFY row_number() OVER timeline = 1 OR product_name IS DISTINCT FROM lag(product_name) OVER timeline
            OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER timeline)
SELECT product_id, (row_number() OVER versions)::INT AS version, product_name, aisle_id, batch_id AS valid_from,
       lead(batch_id) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY product_id ORDER BY batch_id)"""


def _split_backlog_and_latest_batch(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_latest_batch = F.col("batch_id") == deliveries.get_batch_range(rows).last
    return rows.filter(~is_latest_batch), rows.filter(is_latest_batch)
