"""Executive dashboard cards, computed from all landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.dashboards import executive
from tillroll.queries import marts
from tillroll.queries.sql import round_half_up
from tillroll.sources.tables import read_lines, read_orders


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of order rows."""
    return executive.kpi_total_orders(read_orders(spark, data_dir))


KPI_TOTAL_ORDERS_SQL = "SELECT count(*) AS total_orders FROM raw_orders"


def kpi_total_products_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of order lines."""
    return executive.kpi_total_products_ordered(read_lines(spark, data_dir))


KPI_TOTAL_PRODUCTS_ORDERED_SQL = (
    "SELECT count(*) AS total_products_ordered FROM raw_products"
)


def kpi_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct shoppers."""
    return executive.kpi_unique_users(read_orders(spark, data_dir))


KPI_UNIQUE_USERS_SQL = "SELECT count(DISTINCT user_id) AS unique_users FROM raw_orders"


def kpi_avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean basket size."""
    return executive.kpi_avg_basket_size(read_orders(spark, data_dir))


KPI_AVG_BASKET_SIZE_SQL = (
    f"SELECT {round_half_up('avg(product_count)')} AS avg_basket_size FROM raw_orders"
)


def kpi_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of order lines that are reorders."""
    return executive.kpi_reorder_rate(read_lines(spark, data_dir))


KPI_REORDER_RATE_SQL = f"""
SELECT {round_half_up("sum(reordered)::DOUBLE * 100 / count(*)")} AS reorder_rate_pct FROM raw_products"""


def kpi_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct product names."""
    return executive.kpi_unique_products(read_lines(spark, data_dir))


KPI_UNIQUE_PRODUCTS_SQL = (
    "SELECT count(DISTINCT product_name) AS unique_products FROM raw_products"
)


def kpi_total_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct department names."""
    return executive.kpi_total_departments(marts.department_stats(spark, data_dir))


KPI_TOTAL_DEPARTMENTS_SQL = (
    "SELECT count(DISTINCT department) AS total_departments FROM raw_products"
)


def kpi_total_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of aisles in the aisle mart, which is capped at 30."""
    return executive.kpi_total_aisles(marts.aisle_stats(spark, data_dir))


KPI_TOTAL_AISLES_SQL = f"SELECT count(*) AS total_aisles FROM ({marts.AISLE_STATS_SQL})"


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight executive KPIs in a single row."""
    return executive.executive_kpis_without_marts(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


EXECUTIVE_KPIS_SQL = f"""
SELECT ({KPI_TOTAL_ORDERS_SQL}) AS total_orders, ({KPI_TOTAL_PRODUCTS_ORDERED_SQL}) AS total_products_ordered,
       ({KPI_UNIQUE_USERS_SQL}) AS unique_users, ({KPI_AVG_BASKET_SIZE_SQL}) AS avg_basket_size,
       ({KPI_REORDER_RATE_SQL}) AS reorder_rate_pct, ({KPI_UNIQUE_PRODUCTS_SQL}) AS unique_products,
       ({KPI_TOTAL_DEPARTMENTS_SQL}) AS total_departments, ({KPI_TOTAL_AISLES_SQL}) AS total_aisles"""


def kpi_mean_product_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean reorder rate of the 30 best-selling products."""
    return executive.kpi_mean_product_reorder_rate(marts.top_products(spark, data_dir))


KPI_MEAN_PRODUCT_REORDER_RATE_SQL = f"""
SELECT round(sum(round(reorder_rate * 100)) / count(reorder_rate)) / 100 AS avg_reorder_rate
FROM ({marts.TOP_PRODUCTS_SQL})"""


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departments by order line count."""
    return executive.top_departments(marts.department_stats(spark, data_dir))


TOP_DEPARTMENTS_SQL = f"""
SELECT department, total_products_ordered FROM ({marts.DEPARTMENT_STATS_SQL})
ORDER BY total_products_ordered DESC, department_id, department LIMIT 10"""


def department_share_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line counts for the top five departments, with the rest grouped as 'Others'."""
    return executive.department_share_with_others(
        marts.department_stats(spark, data_dir)
    )


DEPARTMENT_SHARE_WITH_OTHERS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_products_ordered DESC, department_id, department) AS place
    FROM ({marts.DEPARTMENT_STATS_SQL}))
SELECT if(place <= 5, department, 'Others') AS category, sum(total_products_ordered)::BIGINT AS total
FROM ranked GROUP BY 1 ORDER BY 2 DESC, 1"""


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products."""
    return executive.best_selling_products(marts.top_products(spark, data_dir))


BEST_SELLING_PRODUCTS_SQL = """
SELECT product_name AS product, count(*) AS total_orders FROM raw_products
GROUP BY product_id, product_name ORDER BY total_orders DESC, product_id, product_name LIMIT 10"""


def best_sellers_with_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products with their reorder rates."""
    return executive.best_sellers_with_reorder_rate(marts.top_products(spark, data_dir))


BEST_SELLERS_WITH_REORDER_RATE_SQL = f"""
SELECT product_name, count(*) AS order_count, {marts.REORDER_RATE} AS reorder_rate FROM raw_products
GROUP BY product_id, product_name ORDER BY order_count DESC, product_id, product_name LIMIT 10"""
