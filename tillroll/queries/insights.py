"""Queries for the reorder and loyalty dashboard cards, computed from all landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.dashboards import insights, takeaways
from tillroll.operators.marts import MART_ROW_LIMIT
from tillroll.queries import marts
from tillroll.queries.sql import round_half_up
from tillroll.sources.tables import read_lines, read_orders

TOP_SELLERS = f"""(
    SELECT product_id, product_name AS product, order_count AS total_orders, reorder_rate AS reorder_rate_pct,
           row_number() OVER (ORDER BY order_count DESC, product_id, product_name) AS ranking
    FROM ({marts.TOP_PRODUCTS_SQL}))"""


def department_reorder_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all departments by reorder rate."""
    return insights.department_reorder_ranking(marts.department_stats(spark, data_dir))


DEPARTMENT_REORDER_RANKING_SQL = f"""
SELECT department, {marts.REORDER_RATE} AS reorder_rate_pct FROM raw_products
GROUP BY department_id, department ORDER BY 2 DESC, department_id, department"""


def department_volume_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales volume and reorder rate of each department."""
    return insights.department_volume_vs_reorder(
        marts.department_stats(spark, data_dir)
    )


DEPARTMENT_VOLUME_VS_REORDER_SQL = f"""
SELECT department, count(*) AS total_products, {marts.REORDER_RATE} AS reorder_rate_pct FROM raw_products
GROUP BY department_id, department ORDER BY 2 DESC, department_id, department"""


def top_departments_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 departments by sales volume, with their reorder rates."""
    return insights.top_departments_vs_reorder(marts.department_stats(spark, data_dir))


TOP_DEPARTMENTS_VS_REORDER_SQL = f"{DEPARTMENT_VOLUME_VS_REORDER_SQL} LIMIT 10"


def product_volume_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales volume and reorder rate of each of the 30 top sellers."""
    return insights.product_volume_vs_reorder(marts.top_products(spark, data_dir))


PRODUCT_VOLUME_VS_REORDER_SQL = f"SELECT product, total_orders, reorder_rate_pct FROM {TOP_SELLERS} ORDER BY ranking"


def top_reordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the highest reorder rates among the 30 top sellers."""
    return insights.top_reordered_products(marts.top_products(spark, data_dir))


TOP_REORDERED_PRODUCTS_SQL = f"""
SELECT product, total_orders, reorder_rate_pct FROM {TOP_SELLERS} ORDER BY 3 DESC, product_id, product LIMIT 20"""


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 least ordered products among the 30 top sellers."""
    return insights.bottom_products(marts.top_products(spark, data_dir))


BOTTOM_PRODUCTS_SQL = f"SELECT product, total_orders FROM {TOP_SELLERS} ORDER BY 2, product_id, product LIMIT 10"


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 top sellers with their rank, sales volume and reorder rate."""
    return insights.product_leaderboard(
        marts.top_products(spark, data_dir), n=MART_ROW_LIMIT
    )


PRODUCT_LEADERBOARD_SQL = f"SELECT ranking, product, total_orders, reorder_rate_pct FROM {TOP_SELLERS} ORDER BY 1"


def graded_product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product leaderboard with each product graded by reorder rate."""
    return insights.graded_product_leaderboard(
        marts.top_products(spark, data_dir), n=MART_ROW_LIMIT
    )


GRADED_PRODUCT_LEADERBOARD_SQL = f"""
WITH grades(cut, grade) AS (VALUES (70, 'Excellent'), (50, 'Good'), (30, 'Average'))
SELECT ranking, product, total_orders, reorder_rate_pct, coalesce(grade, 'Low') AS reorder_category
FROM {TOP_SELLERS} ASOF LEFT JOIN grades ON reorder_rate_pct > cut ORDER BY 1"""


def loyalty_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the 30 top sellers fall in each loyalty tier."""
    return insights.loyalty_distribution(marts.top_products(spark, data_dir))


LOYALTY_DISTRIBUTION_SQL = f"""
WITH tiers(cut, name) AS (VALUES (60, 'High Loyalty (>60%)'), (30, 'Medium Loyalty (30-60%)'))
SELECT coalesce(name, 'Low Loyalty (<30%)') AS loyalty_level, count(*) AS product_count
FROM {TOP_SELLERS} ASOF LEFT JOIN tiers ON reorder_rate_pct > cut GROUP BY 1 ORDER BY 2 DESC, 1"""


def loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean volume of top sellers per loyalty tier (reorder rate thresholds: 60% and 40%)."""
    return insights.loyalty_profile(marts.top_products(spark, data_dir))


LOYALTY_PROFILE_SQL = f"""
WITH tiers(cut, name) AS (VALUES (60, 'High Loyalty'), (40, 'Medium Loyalty'))
SELECT coalesce(name, 'Low Loyalty') AS loyalty_level, count(*) AS product_count,
       {round_half_up("avg(total_orders)")} AS avg_order_count
FROM {TOP_SELLERS} ASOF LEFT JOIN tiers ON reorder_rate_pct > cut GROUP BY 1 ORDER BY 1"""


def reorder_vs_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reordered versus first-time order lines."""
    return insights.reorder_vs_new(read_lines(spark, data_dir))


REORDER_VS_NEW_SQL = """
WITH flags(reordered, order_type) AS (VALUES (1, 'Reorder'), (0, 'New Order'))
SELECT order_type, count(*) AS count FROM raw_products LEFT JOIN flags USING (reordered)
GROUP BY reordered, order_type ORDER BY 2 DESC, 1"""


def dashboard_takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures behind the advice on stock, retention, weak products, staffing and weekend promotions."""
    return takeaways.dashboard_takeaways(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


DASHBOARD_TAKEAWAYS_SQL = f"""
WITH departments AS (
    SELECT department_id, count(*) AS lines, {marts.REORDER_RATE} AS rate,
           (SELECT department FROM raw_products s WHERE s.department_id = l.department_id AND department IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS name
    FROM raw_products l WHERE department_id IS NOT NULL GROUP BY 1),
all_lines AS (SELECT count(*) FROM raw_products),
takeaways(place, topic, subject, figure) AS (
    SELECT row_number() OVER (ORDER BY lines DESC, department_id) AS place,
           'stock', name, lines::DOUBLE * 100 / (FROM all_lines)
    FROM departments QUALIFY place <= 2
    UNION ALL
    SELECT row_number() OVER (ORDER BY rate, department_id) AS place, 'retention', name, rate
    FROM departments QUALIFY place <= 2
    UNION ALL
    SELECT row_number() OVER (ORDER BY total_orders, product_id, product) AS place,
           'weak products', product, total_orders::DOUBLE * 100 / (FROM all_lines)
    FROM {TOP_SELLERS} QUALIFY place <= 10
    UNION ALL
    SELECT 1, 'staffing', 'Peak Hours', avg(if(order_hour_of_day IN (10, 11, 14, 15, 16, 17), 100, 0)) FROM raw_orders
    UNION ALL
    SELECT 1, 'promotion', 'Weekend', avg(if(order_dow IN (0, 6), 100, 0)) FROM raw_orders)
SELECT topic, subject, {round_half_up("figure")} AS pct FROM takeaways
ORDER BY list_position(['stock', 'retention', 'weak products', 'staffing', 'promotion'], topic), place"""
