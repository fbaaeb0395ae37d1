"""Queries for the five data marts, computed from all landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import marts
from tillroll.queries.sql import round_half_up
from tillroll.sources.tables import read_lines, read_orders

REORDER_RATE = round_half_up("sum(reordered)::DOUBLE / count(*) * 100")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most ordered products with their reorder counts and rates."""
    return marts.top_products(read_lines(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, count(*) AS order_count, sum(reordered)::BIGINT AS reorder_count,
       {REORDER_RATE} AS reorder_rate
FROM raw_products GROUP BY product_id, product_name
ORDER BY order_count DESC, product_id, product_name LIMIT 30"""


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, distinct product and order counts, and reorder rate per department."""
    return marts.department_stats(read_lines(spark, data_dir))


DEPARTMENT_STATS_SQL = f"""
SELECT department_id, department, count(*) AS total_products_ordered, count(DISTINCT product_id) AS unique_products,
       sum(reordered)::BIGINT AS reorder_count, count(DISTINCT order_id) AS order_count,
       {REORDER_RATE} AS reorder_rate
FROM raw_products GROUP BY department_id, department
ORDER BY total_products_ordered DESC, department_id, department"""


def aisle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 aisles by line count, with their distinct product counts."""
    return marts.aisle_stats(read_lines(spark, data_dir))


AISLE_STATS_SQL = """
SELECT aisle_id, aisle, department, count(*) AS total_products_ordered, count(DISTINCT product_id) AS unique_products
FROM raw_products GROUP BY aisle_id, aisle, department
ORDER BY total_products_ordered DESC, aisle_id, aisle, department LIMIT 30"""


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of day."""
    return marts.hourly_distribution(read_orders(spark, data_dir))


HOURLY_DISTRIBUTION_SQL = "SELECT order_hour_of_day, count(*) AS order_count FROM raw_orders GROUP BY 1 ORDER BY 1"


def dow_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of week."""
    return marts.dow_distribution(read_orders(spark, data_dir))


DOW_DISTRIBUTION_SQL = (
    "SELECT order_dow, count(*) AS order_count FROM raw_orders GROUP BY 1 ORDER BY 1"
)
