"""Metrics for the dashboards' written recommendations, so that the text can stay current after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.dashboards.patterns import peak_vs_off_peak, weekday_vs_weekend
from tillroll.functions.numbers import percent, reorder_rate, sum_or_zero
from tillroll.operators import marts
from tillroll.operators.frames import union_with_source
from tillroll.operators.ranking import ascending_nulls_last, desc_with_tiebreakers
from tillroll.scratch import materialize


def dashboard_takeaways(
    orders: DataFrame, order_products: DataFrame, n: int = 2
) -> DataFrame:
    """Return one row per recommendation `topic` and `subject`, with its metric in `pct`. Scans the order lines once.

    - 'stock': the top `n` departments by volume, and their share of order lines.
    - 'retention': the `n` departments with the lowest reorder rate, and that rate.
    - 'weak products': the ten least ordered of the top products, and their share of order lines.
    - 'staffing' and 'promotion': the share of orders placed in peak hours and on weekends, respectively.

    Departments are grouped by ID and labeled with their most frequent name.
    """
    agg_exprs = F.count("*").alias("order_count"), F.sum("reordered").alias(
        "reorder_count"
    )
    line_counts = order_products.groupBy(*marts.PRODUCT_KEY, *marts.DEPARTMENT_KEY).agg(
        *agg_exprs
    )
    sales = materialize(line_counts, "sales", lines=sum_or_zero("order_count"))
    departments = _aggregate_departments(sales.frame)
    products = sales.frame.groupBy(*marts.PRODUCT_KEY).agg(
        F.sum("order_count").alias("order_count")
    )
    bottom_products = marts.least_ordered_products(
        marts.products_by_volume(products, marts.MART_ROW_LIMIT)
    )
    top_departments = departments.orderBy(
        desc_with_tiebreakers("order_count", "department_id")
    ).limit(n)
    low_reorder_departments = departments.orderBy(
        ascending_nulls_last("reorder_rate", "department_id")
    ).limit(n)

    share_of_lines = percent(F.col("order_count"), F.lit(sales.metrics["lines"]))
    topic_dfs = {
        "stock": top_departments.select("department", share_of_lines),
        "retention": low_reorder_departments.select("department", "reorder_rate"),
        "weak products": bottom_products.select("product_name", share_of_lines),
        "staffing": _share_of_orders(
            peak_vs_off_peak(marts.hourly_distribution(orders)),
            "category",
            "Peak Hours",
        ),
        "promotion": _share_of_orders(
            weekday_vs_weekend(marts.dow_distribution(orders)), "day_type", "Weekend"
        ),
    }
    takeaways = union_with_source(
        {topic: df.toDF("subject", "pct") for topic, df in topic_dfs.items()}, "topic"
    )
    return takeaways.withColumn("pct", F.round("pct", 2))


def _aggregate_departments(sales: DataFrame) -> DataFrame:
    agg_exprs = F.sum("order_count").alias("order_count"), F.sum("reorder_count").alias(
        "reorder_count"
    )
    name_variants = (
        sales.filter(F.col("department_id").isNotNull())
        .groupBy(*marts.DEPARTMENT_KEY)
        .agg(*agg_exprs)
    )
    most_frequent_name = F.min(
        F.struct(F.isnull("department"), -F.col("order_count"), "department")
    )["department"]
    totals = name_variants.groupBy("department_id").agg(
        most_frequent_name.alias("department"), *agg_exprs
    )
    return totals.withColumn(
        "reorder_rate", reorder_rate(F.col("reorder_count"), F.col("order_count"))
    )


def _share_of_orders(card_df: DataFrame, label_col: str, subject: str) -> DataFrame:
    matching_orders = sum_or_zero(
        F.when(F.col(label_col) == subject, F.col("total_orders"))
    )
    return card_df.agg(F.lit(subject), percent(matching_orders, F.sum("total_orders")))
