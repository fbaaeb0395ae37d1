"""Queries that validate, land and load the flattened fact tables. All writes go to new scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators import conform
from tillroll.operators.deliveries import get_batch_range, count_rows_per_batch
from tillroll.operators.frames import union_with_source, union_all
from tillroll.plans.cycle import run_cycle
from tillroll.plans.publish import (
    ALL_CARDS,
    get_optional_card_rows,
    summarize_published_cards,
    publish,
)
from tillroll.plans.quarantine import quarantined_lines, repair_lines
from tillroll.plans.refresh import (
    compute_control_totals,
    refresh,
    refresh_from_landing,
    write_snapshot,
)
from tillroll.queries import executive, insights, marts, patterns
from tillroll.queries.ingest import DECODED
from tillroll.queries.sql import (
    FINITE_GAP,
    is_missing,
    is_out_of_range,
    is_valid_row,
    total,
)
from tillroll.schemas import DEPARTMENT_STATS, FACT_TABLES, ORDER_PRODUCTS, ORDERS
from tillroll.scratch import materialize, scratch_dir
from tillroll.session import small_tasks
from tillroll.sources import landing
from tillroll.sources.jdbc import embedded_warehouse
from tillroll.sources.landing import LandingZone
from tillroll.sources.tables import (
    read_catalog,
    read_lines,
    read_orders,
    read_responses,
)
from tillroll.sources.warehouse import scratch_warehouse

LOAD_ID = "all_landed_rows"

BOTH_TABLES = """(
    SELECT 'orders' AS table_name, batch_id, order_id FROM raw_orders
    UNION ALL SELECT 'order_products', batch_id, order_id FROM raw_products)"""


def clean_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite `days_since_prior_order` with null in the landed orders, ignoring missing columns."""
    cleaned_df = conform.clean_non_finite(
        read_orders(spark, data_dir), ["days_since_prior_order", "no_such_column"]
    )
    return cleaned_df.select(
        "order_id", "user_id", "days_since_prior_order", "batch_id"
    )


CLEAN_NON_FINITE_SQL = f"SELECT order_id, user_id, {FINITE_GAP} AS days_since_prior_order, batch_id FROM raw_orders"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that violate the warehouse's not-null or range constraints, per fact column."""
    return union_all(
        conform.build_violation_report(read_orders(spark, data_dir), ORDERS),
        conform.build_violation_report(read_lines(spark, data_dir), ORDER_PRODUCTS),
    )


CONFORM_SCHEMA_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) FILTER ({is_missing(name)}) AS null_rows,
               count(*) FILTER ({is_out_of_range(name)}) AS out_of_range_rows
        FROM {source}"""
    for table, source in ((ORDERS, "raw_orders"), (ORDER_PRODUCTS, "raw_products"))
    for name in table.schema.names
)


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows and the valid rows a load would write, per fact table."""
    facts = {
        ORDERS: read_orders(spark, data_dir),
        ORDER_PRODUCTS: read_lines(spark, data_dir),
    }
    return union_with_source(
        {
            table.name: conform.count_total_and_valid_rows(df, table)
            for table, df in facts.items()
        },
        "table_name",
    )


BATCH_ROW_COUNTS_SQL = f"""
SELECT 'orders' AS table_name, count(*) AS row_count, count(*) FILTER ({is_valid_row(ORDERS)}) AS passing_rows
FROM raw_orders
UNION ALL SELECT 'order_products', count(*), count(*) FILTER ({is_valid_row(ORDER_PRODUCTS)}) FROM raw_products"""


def sink_lake_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all batches, land the latest one again to simulate a retry, and count the stored rows per batch."""
    orders = read_orders(spark, data_dir)
    lines = read_lines(spark, data_dir)
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    zone.land(orders, lines)
    is_latest_batch = F.col("batch_id") == get_batch_range(orders).last
    zone.land(orders.filter(is_latest_batch), lines.filter(is_latest_batch))
    counts = count_rows_per_batch(zone.read(landing.ORDERS), zone.read(landing.LINES))
    with small_tasks(spark):
        return materialize(counts, "landed-counts").frame


SINK_LAKE_BATCH_SQL = f"""
SELECT table_name, batch_id, count(*) AS row_count, count(DISTINCT order_id) AS order_ids
FROM {BOTH_TABLES} GROUP BY 1, 2"""


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all rows and return the row count and batch range pending for the next load, per table."""
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    zone.land(read_orders(spark, data_dir), read_lines(spark, data_dir))
    pending = zone.pending()
    return (
        count_rows_per_batch(pending.orders, pending.lines)
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


SCAN_LAKE_SQL = f"""
SELECT table_name, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM {BOTH_TABLES} GROUP BY 1"""


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two fact tables, create the missing tables without data loss, and return row counts for all seven."""
    warehouse = scratch_warehouse(spark)
    warehouse.create(FACT_TABLES)
    warehouse.replace(ORDERS, read_orders(spark, data_dir))
    warehouse.replace(ORDER_PRODUCTS, read_lines(spark, data_dir))
    warehouse.create()
    return compute_control_totals(warehouse).drop("total")


CREATE_WAREHOUSE_SQL = """
SELECT 'orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'order_products', count(*) FROM raw_products
UNION ALL
SELECT unnest(['top_products', 'department_stats', 'aisle_stats', 'hourly_distribution', 'dow_distribution']), 0"""


def sink_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the order lines table with all rows, no rows, then the latest batch, reporting counts after each."""
    lines = read_lines(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    snapshots = (
        lines,
        lines.filter(F.lit(False)),
        lines.filter(F.col("batch_id") == get_batch_range(lines).last),
    )
    reports = []
    for load_number, snapshot_df in enumerate(snapshots, start=1):
        warehouse.create([ORDER_PRODUCTS])
        warehouse.replace(ORDER_PRODUCTS, snapshot_df)
        report = warehouse.read(ORDER_PRODUCTS).agg(
            F.lit(load_number).alias("load_number"),
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_ids"),
            sum_or_zero("reordered").alias("reorder_count"),
        )
        reports.append(materialize(report, "load-report").frame)
    return union_all(*reports)


SINK_SNAPSHOT_SQL = f"""
SELECT 1 AS load_number, count(*) AS row_count, count(DISTINCT order_id) AS order_ids,
       {total("reordered")} AS reorder_count
FROM raw_products
UNION ALL SELECT 2, 0, 0, 0
UNION ALL SELECT 3, count(*), count(DISTINCT order_id), {total("reordered")}
FROM raw_products WHERE batch_id = (SELECT max(batch_id) FROM raw_products)"""


def sink_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest order batch to an embedded JDBC database, overwrite it with all orders, and read them back."""
    orders = read_orders(spark, data_dir)
    with embedded_warehouse(spark) as database:
        database.replace(
            ORDERS, orders.filter(F.col("batch_id") == get_batch_range(orders).first)
        )
        database.replace(ORDERS, orders)
        lower_bound, upper_bound = orders.agg(
            F.percentile_approx("order_id", [0.01, 0.99], 1_000)
        ).first()[0] or (0, 0)
        return materialize(
            database.read(spark, ORDERS, (lower_bound, upper_bound)), "exported-orders"
        ).frame


SINK_JDBC_SQL = f"""
SELECT * EXCLUDE (batch_id, landed_at) REPLACE ({FINITE_GAP} AS days_since_prior_order) FROM raw_orders"""


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed rows into the two fact tables and five marts, and return each table's control totals."""
    warehouse = scratch_warehouse(spark)
    refresh(
        read_orders(spark, data_dir), read_lines(spark, data_dir), warehouse, LOAD_ID
    )
    return compute_control_totals(warehouse)


REFRESH_WAREHOUSE_SQL = f"""
WITH loaded_orders AS (SELECT * FROM raw_orders WHERE {is_valid_row(ORDERS)}),
     loaded_lines AS (SELECT * FROM raw_products WHERE {is_valid_row(ORDER_PRODUCTS)})
SELECT 'orders' AS table_name, count(*) AS row_count, {total("product_count")} AS total FROM loaded_orders
UNION ALL SELECT 'order_products', count(*), {total("reordered")} FROM loaded_lines
UNION ALL SELECT 'top_products', count(*), {total("n")}
    FROM (SELECT count(*) AS n FROM loaded_lines GROUP BY product_id, product_name ORDER BY n DESC LIMIT 30)
UNION ALL SELECT 'department_stats', count(*), {total("n")}
    FROM (SELECT count(*) AS n FROM loaded_lines GROUP BY department_id, department)
UNION ALL SELECT 'aisle_stats', count(*), {total("n")}
    FROM (SELECT count(*) AS n FROM loaded_lines GROUP BY aisle_id, aisle, department ORDER BY n DESC LIMIT 30)
UNION ALL SELECT 'hourly_distribution', count(*), {total("n")}
    FROM (SELECT count(*) AS n FROM loaded_orders GROUP BY order_hour_of_day)
UNION ALL SELECT 'dow_distribution', count(*), {total("n")}
    FROM (SELECT count(*) AS n FROM loaded_orders GROUP BY order_dow)"""


def run_order_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into the warehouse via the landing zone, and return the stored department mart."""
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    warehouse = scratch_warehouse(spark)
    run_cycle(read_responses(spark, data_dir), zone, warehouse, pause_seconds=0)
    return warehouse.read(DEPARTMENT_STATS)


RUN_ORDER_CYCLE_SQL = f"""{DECODED},
raw_products AS (SELECT * FROM sent_lines WHERE {is_valid_row(ORDER_PRODUCTS)})
{marts.DEPARTMENT_STATS_SQL}"""


def publish_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed rows as one snapshot, publish the 20 dashboard cards from it, and summarize each card."""
    warehouse = scratch_warehouse(spark)
    write_snapshot(
        read_orders(spark, data_dir), read_lines(spark, data_dir), warehouse, LOAD_ID
    )
    return summarize_published_cards(
        publish(warehouse, scratch_dir(spark, "dashboards"))
    )


PUBLISH_DASHBOARDS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{dashboard}' AS dashboard, '{card}' AS card, count(*) AS row_count, {total(volume_expr)} AS total
        FROM ({card_sql})"""
    for dashboard, card, volume_expr, card_sql in (
        ("executive", "executive_kpis", "total_orders", executive.EXECUTIVE_KPIS_SQL),
        (
            "executive",
            "top_departments",
            "total_products_ordered",
            executive.TOP_DEPARTMENTS_SQL,
        ),
        (
            "executive",
            "department_share_with_others",
            "total",
            executive.DEPARTMENT_SHARE_WITH_OTHERS_SQL,
        ),
        (
            "executive",
            "best_selling_products",
            "total_orders",
            executive.BEST_SELLING_PRODUCTS_SQL,
        ),
        (
            "patterns",
            "orders_by_time_period",
            "total_orders",
            patterns.ORDERS_BY_TIME_PERIOD_SQL,
        ),
        (
            "patterns",
            "weekday_vs_weekend",
            "total_orders",
            patterns.WEEKDAY_VS_WEEKEND_SQL,
        ),
        (
            "patterns",
            "orders_by_day_of_week",
            "total_orders",
            patterns.ORDERS_BY_DAY_OF_WEEK_SQL,
        ),
        ("patterns", "orders_by_hour", "total_orders", patterns.ORDERS_BY_HOUR_SQL),
        ("patterns", "top_aisles", "total_products", patterns.TOP_AISLES_SQL),
        (
            "patterns",
            "top_aisles_in_department",
            "total_products",
            patterns.TOP_AISLES_IN_DEPARTMENT_SQL,
        ),
        (
            "patterns",
            "basket_size_distribution",
            "order_count",
            patterns.BASKET_SIZE_DISTRIBUTION_SQL,
        ),
        ("patterns", "peak_vs_off_peak", "total_orders", patterns.PEAK_VS_OFF_PEAK_SQL),
        (
            "insights",
            "department_reorder_ranking",
            "0",
            insights.DEPARTMENT_REORDER_RANKING_SQL,
        ),
        (
            "insights",
            "top_reordered_products",
            "total_orders",
            insights.TOP_REORDERED_PRODUCTS_SQL,
        ),
        (
            "insights",
            "loyalty_distribution",
            "product_count",
            insights.LOYALTY_DISTRIBUTION_SQL,
        ),
        (
            "insights",
            "department_volume_vs_reorder",
            "total_products",
            insights.DEPARTMENT_VOLUME_VS_REORDER_SQL,
        ),
        (
            "insights",
            "product_leaderboard",
            "total_orders",
            insights.PRODUCT_LEADERBOARD_SQL,
        ),
        ("insights", "bottom_products", "total_orders", insights.BOTTOM_PRODUCTS_SQL),
        (
            "insights",
            "product_volume_vs_reorder",
            "total_orders",
            insights.PRODUCT_VOLUME_VS_REORDER_SQL,
        ),
        ("insights", "reorder_vs_new", "count", insights.REORDER_VS_NEW_SQL),
    )
)


def responses_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the responses end to end, publish all 24 cards, and return the rows of the four optional cards."""
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    warehouse = scratch_warehouse(spark)
    responses = read_responses(spark, data_dir)
    output_dir = scratch_dir(spark, "dashboards")
    report = run_cycle(
        responses,
        zone,
        warehouse,
        publish_to=output_dir,
        cards=ALL_CARDS,
        pause_seconds=0,
    )
    return get_optional_card_rows(report.published)


RESPONSES_TO_DASHBOARDS_SQL = f"""{DECODED},
raw_products AS (SELECT * FROM sent_lines WHERE {is_valid_row(ORDER_PRODUCTS)})
SELECT 'graded_product_leaderboard' AS card, ranking::INT AS position, product AS label, total_orders AS volume,
       reorder_rate_pct AS figure, reorder_category AS grade
FROM ({insights.GRADED_PRODUCT_LEADERBOARD_SQL})
UNION ALL
SELECT 'kpi_mean_product_reorder_rate', 1, NULL, NULL, avg_reorder_rate, NULL
FROM ({executive.KPI_MEAN_PRODUCT_REORDER_RATE_SQL})
UNION ALL
SELECT 'top_departments_vs_reorder',
       (row_number() OVER (ORDER BY total_products_ordered DESC, department_id, department))::INT AS place,
       department, total_products_ordered, reorder_rate, NULL
FROM ({marts.DEPARTMENT_STATS_SQL}) QUALIFY place <= 10
UNION ALL
SELECT 'loyalty_profile', (row_number() OVER (ORDER BY loyalty_level))::INT, loyalty_level, product_count,
       avg_order_count, NULL
FROM ({insights.LOYALTY_PROFILE_SQL})"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, repair its quarantined lines, and replay them with the latest batch.

    Return each order line tagged with its final location: warehouse or quarantine.
    """
    orders = read_orders(spark, data_dir)
    lines = read_lines(spark, data_dir)
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    warehouse = scratch_warehouse(spark)
    is_latest_batch = F.col("batch_id").eqNullSafe(get_batch_range(lines).last)
    zone.land(orders.filter(~is_latest_batch), lines.filter(~is_latest_batch))
    refresh_from_landing(zone, warehouse)
    repair_lines(warehouse, read_catalog(spark, data_dir), zone.next_load_id())
    zone.land(orders.filter(is_latest_batch), lines.filter(is_latest_batch))
    refresh_from_landing(zone, warehouse)
    lines_by_location = {
        "warehouse": warehouse.read(ORDER_PRODUCTS),
        "quarantine": quarantined_lines(warehouse),
    }
    return union_with_source(lines_by_location, "place").select(
        "place", *ORDER_PRODUCTS.schema.names
    )


REPLAY_QUARANTINE_SQL = f"""
WITH judged AS (
    SELECT * EXCLUDE (batch_id, landed_at), row_number() OVER () AS line, {is_valid_row(ORDER_PRODUCTS)} AS passes,
           batch_id = max(batch_id) OVER () AS is_newest
    FROM raw_products),
mended AS (
    SELECT line, order_id, l.product_id, coalesce(l.product_name, c.product_name) AS product_name,
           if(shelved, l.aisle_id, c.aisle_id) AS aisle_id, if(shelved, l.aisle, c.aisle) AS aisle,
           if(shelved, l.department_id, c.department_id) AS department_id,
           if(shelved, l.department, c.department) AS department, add_to_cart_order, reordered
    FROM (SELECT *, aisle_id || aisle || department_id || department IS NOT NULL AS shelved FROM judged) l
    JOIN product_catalog c ON c.product_id = l.product_id WHERE NOT passes AND NOT is_newest),
repaired AS (SELECT * FROM mended WHERE {is_valid_row(ORDER_PRODUCTS)})
SELECT if(passes, 'warehouse', 'quarantine') AS place, * EXCLUDE (line, passes, is_newest)
FROM judged ANTI JOIN repaired USING (line) WHERE is_newest OR NOT passes
UNION ALL SELECT 'warehouse', * EXCLUDE (line) FROM repaired"""
