"""Queries for the patterns dashboard cards, computed from all landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.dashboards import patterns
from tillroll.queries import marts
from tillroll.sources.tables import read_orders


def orders_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in each six-hour period of the day."""
    return patterns.orders_by_time_period(marts.hourly_distribution(spark, data_dir))


ORDERS_BY_TIME_PERIOD_SQL = """
WITH quarters(first_hour, period) AS (
    VALUES (0, 'Late Night (00-05)'), (6, 'Morning (06-11)'), (12, 'Afternoon (12-17)'), (18, 'Evening (18-23)'))
SELECT period, count(*) AS total_orders
FROM raw_orders LEFT JOIN quarters ON order_hour_of_day >= first_hour AND order_hour_of_day < first_hour + 6
GROUP BY 1 ORDER BY 2 DESC, 1"""


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday versus weekend orders."""
    return patterns.weekday_vs_weekend(marts.dow_distribution(spark, data_dir))


WEEKDAY_VS_WEEKEND_SQL = """
SELECT if(order_dow IN (0, 6), 'Weekend', 'Weekday') AS day_type, count(*) AS total_orders
FROM raw_orders GROUP BY 1 ORDER BY 2 DESC, 1"""


def peak_vs_off_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in peak versus off-peak hours."""
    return patterns.peak_vs_off_peak(marts.hourly_distribution(spark, data_dir))


PEAK_VS_OFF_PEAK_SQL = """
SELECT if(order_hour_of_day IN (10, 11, 14, 15, 16, 17), 'Peak Hours', 'Off-Peak Hours') AS category,
       count(*) AS total_orders
FROM raw_orders GROUP BY 1 ORDER BY 2 DESC, 1"""


def orders_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of week, labeled with the day name."""
    return patterns.orders_by_day_of_week(marts.dow_distribution(spark, data_dir))


ORDERS_BY_DAY_OF_WEEK_SQL = """
WITH week AS (
    SELECT dayofweek(d) AS number, dayname(d) AS day
    FROM range(DATE '2000-01-01', DATE '2000-01-08', INTERVAL 1 DAY) AS any_week(d))
SELECT day, count(*) AS total_orders, order_dow
FROM raw_orders LEFT JOIN week ON number = order_dow GROUP BY day, order_dow ORDER BY order_dow"""


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of day."""
    return patterns.orders_by_hour(marts.hourly_distribution(spark, data_dir))


ORDERS_BY_HOUR_SQL = "SELECT order_hour_of_day AS hour, count(*) AS total_orders FROM raw_orders GROUP BY 1 ORDER BY 1"


def top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 aisles by line count, with their departments."""
    return patterns.top_aisles(marts.aisle_stats(spark, data_dir))


TOP_AISLES_SQL = """
SELECT aisle AS aisle_name, department, count(*) AS total_products FROM raw_products
GROUP BY aisle_id, aisle, department ORDER BY total_products DESC, aisle_id, aisle, department LIMIT 15"""


def top_aisles_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 produce aisles by line count among the top 30 aisles overall."""
    return patterns.top_aisles_in_department(marts.aisle_stats(spark, data_dir))


TOP_AISLES_IN_DEPARTMENT_SQL = f"""
SELECT aisle AS aisle_name, total_products_ordered AS total_products FROM ({marts.AISLE_STATS_SQL})
WHERE department = 'produce' ORDER BY 2 DESC, aisle_id, aisle LIMIT 10"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per basket size."""
    return patterns.basket_size_distribution(read_orders(spark, data_dir))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT product_count AS basket_size, count(*) AS order_count FROM raw_orders GROUP BY 1 ORDER BY 1"""
