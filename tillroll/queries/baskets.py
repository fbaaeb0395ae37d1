"""Market basket analysis: co-purchases, add-to-cart sequences and reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import affinity, cart_flow, itemsets, shoppers
from tillroll.queries.sql import BASKET_ITEMS, latest_deliveries
from tillroll.sources.tables import read_lines, read_orders

PAIRS = f"""
items AS {BASKET_ITEMS},
popularity AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (
    SELECT product_a, product_b, pair_orders, a.baskets AS orders_a, b.baskets AS orders_b
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING pair_orders >= 3)
    JOIN popularity a ON a.product_id = product_a JOIN popularity b ON b.product_id = product_b)"""


def customer_loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's loyalty tier, purchase volume and top department."""
    return shoppers.customer_loyalty_tiers(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


CUSTOMER_LOYALTY_TIERS_SQL = f"""
WITH bought AS (
    SELECT user_id, o.order_id, l.order_id AS line_of, reordered, department
    FROM {latest_deliveries("user_id")} o LEFT JOIN raw_products l ON l.order_id = o.order_id
    WHERE user_id IS NOT NULL),
favourites AS (
    SELECT user_id, department AS top_department FROM bought WHERE department IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, department) = 1)
SELECT user_id, count(DISTINCT order_id) AS order_count, count(line_of) AS line_count,
       count(*) FILTER (reordered = 1) AS reorder_count,
       CASE WHEN reorder_count * 10 > line_count * 6 THEN 'High'
            WHEN reorder_count * 10 > line_count * 3 THEN 'Medium' ELSE 'Low' END AS loyalty_level,
       top_department
FROM bought LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_department"""


def basket_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products kept, added and dropped in each order relative to the shopper's previous order."""
    return shoppers.basket_carryover(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


BASKET_CARRYOVER_SQL = f"""
WITH baskets AS (SELECT order_id, list(product_id) AS products FROM {BASKET_ITEMS} GROUP BY 1),
steps AS (
    SELECT order_id, user_id, coalesce(products, []) AS now, lag(order_id) OVER history AS previous_order_id,
           coalesce(lag(products) OVER history, []) AS before
    FROM {latest_deliveries("user_id", "order_number")} LEFT JOIN baskets USING (order_id)
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id))
SELECT order_id, user_id, previous_order_id, len(list_intersect(now, before)) AS kept, len(now) - kept AS added,
       len(before) - kept AS dropped
FROM steps WHERE previous_order_id IS NOT NULL"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count, confidence and lift of each product pair that meets the minimum support."""
    return affinity.product_pair_affinity(read_lines(spark, data_dir))


PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH {PAIRS}, everything AS (SELECT count(DISTINCT order_id) FROM items)
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (FROM everything) / (orders_a * orders_b) AS lift
FROM pairs WHERE pair_orders * 2000 >= (FROM everything)"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: the connected components of the graph of strong co-purchase links."""
    return affinity.product_families(read_lines(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {PAIRS},
links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM pairs WHERE pair_orders * 10 >= orders_a + orders_b - pair_orders),
reached(origin, product_id) AS (
    SELECT product_id, product_id FROM popularity
    UNION SELECT origin, partner FROM reached JOIN links USING (product_id) WHERE partner > origin),
members AS (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY 1)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = members.product_id) AS links
FROM members"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets, of any size, that meet the minimum support."""
    return itemsets.frequent_itemsets(read_lines(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE bought AS MATERIALIZED {BASKET_ITEMS},
everything AS MATERIALIZED (SELECT count(DISTINCT order_id) AS baskets FROM bought),
occurrences(items, order_id) AS (
    SELECT DISTINCT []::BIGINT[], order_id FROM bought
    UNION ALL
    SELECT list_append(items, product_id), order_id FROM occurrences JOIN bought USING (order_id)
    WHERE len(items) = 0 OR product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= greatest(10, (FROM everything) / 500))
SELECT array_to_string(o.items, ',') AS items, len(o.items)::INT AS item_count, count(*) AS order_count,
       count(*) / (FROM everything) AS support
FROM occurrences o WHERE len(o.items) > 0 GROUP BY o.items"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules that suggest one more product for a cart, with confidence and lift."""
    return itemsets.association_rules(read_lines(spark, data_dir))


ASSOCIATION_RULES_SQL = f"""
WITH sets AS MATERIALIZED (SELECT string_split(items, ',') AS members, order_count FROM ({FREQUENT_ITEMSETS_SQL})),
choices AS (SELECT members, order_count, unnest(members) AS chosen FROM sets),
splits AS (SELECT *, [member FOR member IN members IF member <> chosen] AS others FROM choices)
SELECT array_to_string(others, ',') AS antecedent, chosen::BIGINT AS consequent, splits.order_count,
       splits.order_count / given.order_count AS confidence,
       splits.order_count * (SELECT count(DISTINCT order_id) FROM {BASKET_ITEMS})
           / (given.order_count * alone.order_count) AS lift
FROM splits JOIN sets given ON given.members = others JOIN sets alone ON alone.members = [chosen] WHERE lift >= 2"""


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose reorder flags are inconsistent with the shoppers' order histories."""
    return shoppers.reorder_flag_audit(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


REORDER_FLAG_AUDIT_SQL = f"""
WITH bought AS (
    SELECT product_id, reordered, order_number, min(order_number) OVER (PARTITION BY user_id, product_id) AS first_seen
    FROM {latest_deliveries("user_id", "order_number")} JOIN raw_products USING (order_id)
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, count(*) AS line_count,
       count(*) FILTER (reordered = 0 AND order_number > first_seen) AS missed_reorders,
       count(*) FILTER (reordered = 1 AND order_number = 1) AS impossible_reorders
FROM bought GROUP BY 1 HAVING missed_reorders + impossible_reorders > 0"""


def cart_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the graph of add-to-cart transitions."""
    return cart_flow.cart_flow_rank(read_lines(spark, data_dir))
