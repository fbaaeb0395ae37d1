"""Reports for inventory, staffing and promotion planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment, habits, marts, repurchases
from tillroll.queries.marts import TOP_PRODUCTS_SQL
from tillroll.queries.sql import (
    BASKET_ITEMS,
    FINITE_GAP,
    expand_by_level,
    latest_deliveries,
    total,
)
from tillroll.sources.tables import (
    read_catalog,
    read_lines,
    read_orders,
    read_shared_accounts,
)


def assortment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line, order, product and reorder counts by aisle and department, with a grand total."""
    return assortment.assortment_rollup(read_lines(spark, data_dir))


ASSORTMENT_ROLLUP_SQL = f"""
SELECT CASE grouping(department, aisle) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'all' END AS level,
       department, aisle, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS unique_products, {total("reordered")} AS reorder_count,
       count(*)::DOUBLE * 100 / nullif((SELECT count(*) FROM raw_products), 0) AS share_pct
FROM raw_products GROUP BY ROLLUP (department, aisle)"""


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 best-selling products in each department."""
    return assortment.top_products_per_department(read_lines(spark, data_dir))


TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
SELECT department, (row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, product_id))::INT AS ranking,
       product_id, count(*) AS line_count,
       count(*)::DOUBLE * 100 / sum(count(*)) OVER (PARTITION BY department) AS share_pct
FROM raw_products WHERE product_id IS NOT NULL GROUP BY department, product_id QUALIFY ranking <= 10"""


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 least ordered catalog products in each department, including those with no orders."""
    return assortment.slow_moving_products(
        read_lines(spark, data_dir), read_catalog(spark, data_dir)
    )


SLOW_MOVING_PRODUCTS_SQL = """
SELECT c.department,
       (row_number() OVER (PARTITION BY c.department ORDER BY count(l.batch_id), c.product_id))::INT AS ranking,
       c.product_id, c.product_name, count(l.batch_id) AS line_count, max(l.batch_id) AS last_batch_id
FROM product_catalog c LEFT JOIN raw_products l ON l.product_id = c.product_id
GROUP BY c.department, c.product_id, c.product_name QUALIFY ranking <= 10"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ordered products and assign ABC classes by cumulative share of order lines."""
    return assortment.product_abc_classes(read_lines(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = """
WITH ranked AS (
    SELECT product_id, row_number() OVER best_first AS ranking, count(*) AS line_count,
           sum(count(*)) OVER best_first AS so_far, sum(count(*)) OVER () AS everything
    FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
    WINDOW best_first AS (ORDER BY count(*) DESC, product_id))
SELECT product_id, ranking, line_count, so_far::DOUBLE * 100 / everything AS cumulative_pct,
       CASE WHEN (so_far - line_count) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - line_count) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS stock_class
FROM ranked"""


def weekly_staffing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and items to pick per hour of the week, and rank each day's hours by item count."""
    return habits.weekly_staffing_grid(read_orders(spark, data_dir))


WEEKLY_STAFFING_GRID_SQL = f"""
WITH week AS (SELECT (slot // 24)::INT AS order_dow, (slot % 24)::INT AS order_hour_of_day FROM range(168) AS t(slot)),
demand AS (
    SELECT order_dow, order_hour_of_day, count(batch_id) AS order_count, {total("product_count")} AS item_count
    FROM week LEFT JOIN raw_orders USING (order_dow, order_hour_of_day) GROUP BY 1, 2)
SELECT *, order_count::DOUBLE * 100 / nullif(sum(order_count) OVER (PARTITION BY order_dow), 0) AS day_share_pct,
       (row_number() OVER (PARTITION BY order_dow ORDER BY item_count DESC, order_hour_of_day))::INT AS busy_rank
FROM demand"""


def department_time_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's sales lift by day type (weekday or weekend) and time of day."""
    return habits.department_time_mix(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


DEPARTMENT_TIME_MIX_SQL = f"""
WITH cells AS (
    SELECT department, if(order_dow IN (0, 6), 'Weekend', 'Weekday') AS day_type,
           if(order_hour_of_day >= 0, ['Late Night', 'Morning', 'Afternoon', 'Evening'][order_hour_of_day // 6 + 1],
              NULL) AS period,
           count(*) AS line_count
    FROM {latest_deliveries("order_dow", "order_hour_of_day")} JOIN raw_products USING (order_id) GROUP BY 1, 2, 3)
SELECT *, (line_count / sum(line_count) OVER (PARTITION BY department))
          / (sum(line_count) OVER (PARTITION BY day_type, period) / sum(line_count) OVER ()) AS lift
FROM cells"""


def reorder_rate_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate by days since the shopper's previous order."""
    return habits.reorder_rate_by_gap(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


REORDER_RATE_BY_GAP_SQL = f"""
WITH gaps AS (SELECT *, if(days_since_prior_order >= 0, {FINITE_GAP}, NULL) AS gap FROM raw_orders)
SELECT floor(if(gap > 30, 30, gap))::INT AS gap_days, count(DISTINCT o.order_id) AS order_count,
       count(l.order_id) AS line_count, count(*) FILTER (reordered = 1) AS reorder_count,
       reorder_count::DOUBLE * 100 / nullif(line_count, 0) AS reorder_rate_pct
FROM {latest_deliveries("gap", source="gaps")} o LEFT JOIN raw_products l ON l.order_id = o.order_id GROUP BY 1"""


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate by department and add-to-cart position."""
    return habits.reorder_rate_by_cart_position(read_lines(spark, data_dir))


REORDER_RATE_BY_CART_POSITION_SQL = """
WITH places AS (
    SELECT department, least(add_to_cart_order, 20) AS cart_position, count(*) AS line_count,
           count(*) FILTER (reordered = 1) AS reorder_count
    FROM raw_products WHERE add_to_cart_order >= 1 GROUP BY 1, 2)
SELECT *, reorder_count::DOUBLE * 100 / line_count AS reorder_rate_pct,
       (sum(line_count) OVER (PARTITION BY department ORDER BY cart_position))::DOUBLE * 100
           / sum(line_count) OVER (PARTITION BY department) AS cumulative_pct
FROM places"""


def reorder_rate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate and its 95% margin of error for each product, aisle and department."""
    return assortment.reorder_rate_margins(read_lines(spark, data_dir))


REORDER_RATE_MARGINS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT order_id, product_id, aisle_id, department_id, add_to_cart_order, reordered
    FROM raw_products WHERE order_id IS NOT NULL),
sampled AS (
    SELECT level, group_id, count(*) AS size, count(*) FILTER (reordered = 1) AS reorders,
           (reorders * sum(size) OVER whole - size * sum(reorders) OVER whole) / sum(size) OVER whole AS d
    FROM {expand_by_level("lines")} GROUP BY level, group_id, order_id WINDOW whole AS (PARTITION BY level, group_id))
SELECT level, group_id, count(*) AS order_count, {total("size")} AS line_count,
       100 * sum(reorders) / line_count AS reorder_rate_pct,
       196 * sqrt(order_count / nullif(order_count - 1, 0) * fsum(d * d)) / line_count AS margin_pct
FROM sampled GROUP BY 1, 2"""


def weak_product_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's repeat buyers and buyers with no alternative, and find its most likely substitute."""
    orders = read_orders(spark, data_dir)
    lines = read_lines(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    shared_accounts = read_shared_accounts(spark, data_dir)
    bottom_products = marts.least_ordered_products(marts.top_products(lines))
    return repurchases.weak_product_review(
        orders, lines, catalog, shared_accounts, bottom_products
    )


WEAK_PRODUCT_REVIEW_SQL = f"""
WITH bought AS (
    SELECT user_id, c.product_id, c.aisle_id, count(DISTINCT order_id) AS orders
    FROM raw_orders JOIN raw_products l USING (order_id) JOIN product_catalog c ON c.product_id = l.product_id
    WHERE user_id NOT IN (SELECT user_id FROM shared_accounts) AND user_id IS NOT NULL GROUP BY 1, 2, 3),
others AS (
    SELECT a.user_id, a.product_id, b.product_id AS other FROM bought a JOIN bought b USING (user_id, aisle_id)
    WHERE a.product_id <> b.product_id),
substitutes AS (
    SELECT product_id, other, count(*) AS shared FROM others GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, other) = 1),
weakest AS (SELECT product_id FROM ({TOP_PRODUCTS_SQL}) ORDER BY order_count, product_id, product_name LIMIT 10)
SELECT c.product_id, (SELECT count(*) FROM raw_products l WHERE l.product_id = c.product_id) AS line_count,
       EXISTS (FROM weakest w WHERE w.product_id = c.product_id) AS bottom_ten,
       count(user_id) AS buyers, count(*) FILTER (orders > 1) AS repeat_buyers,
       buyers - (SELECT count(DISTINCT o.user_id) FROM others o WHERE o.product_id = c.product_id) AS stranded_buyers,
       other AS substitute_id, coalesce(shared, 0) AS substitute_buyers
FROM product_catalog c LEFT JOIN bought b ON b.product_id = c.product_id
LEFT JOIN substitutes s ON s.product_id = c.product_id GROUP BY c.product_id, other, shared"""


def product_repurchase_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median repurchase interval in days for each product."""
    return repurchases.product_repurchase_cycles(
        read_orders(spark, data_dir),
        read_lines(spark, data_dir),
        read_shared_accounts(spark, data_dir),
    )


PRODUCT_REPURCHASE_CYCLES_SQL = f"""
WITH gaps AS (
    SELECT *, if(days_since_prior_order BETWEEN 0 AND 30, days_since_prior_order, NULL) AS gap FROM raw_orders),
steps AS (
    SELECT *, coalesce(order_number::BIGINT - lag(order_number) OVER history = 1 AND gap >= 0, false) AS continues
    FROM {latest_deliveries("user_id", "order_number", "gap", source="gaps")}
    WHERE order_number IS NOT NULL AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shared_accounts)
    WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id)),
timeline AS (
    SELECT order_id, user_id, count_if(NOT continues) OVER history AS run,
           sum(if(continues, gap, 0)) OVER history AS day
    FROM steps WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id)),
waits AS (
    SELECT product_id, user_id, day - lag(day) OVER (PARTITION BY user_id, run, product_id ORDER BY day) AS days
    FROM timeline JOIN {BASKET_ITEMS} USING (order_id))
SELECT product_id, count(*) AS intervals, count(DISTINCT user_id) AS shoppers, avg(days) AS mean_days,
       median(days) AS median_days
FROM waits WHERE days IS NOT NULL GROUP BY 1"""
