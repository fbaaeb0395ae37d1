"""Sketch-based estimates and ML predictions. These have no reference SQL and are tested against error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import order_gap, recommendations, reorders, segments
from tillroll.operators import estimates
from tillroll.plans import audience
from tillroll.scratch import scratch_dir
from tillroll.sources.tables import read_lines, read_orders


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each batch's shoppers, then estimate per-batch and cumulative distinct counts from them."""
    summary_table = audience.get_batch_summary_table(
        spark, scratch_dir(spark, "batch-summaries")
    )
    audience.upsert_batch_summaries(summary_table, read_orders(spark, data_dir))
    return audience.estimate_unique_users(summary_table)


def approx_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cheaper department mart using approximate distinct counts of products and orders."""
    return estimates.approx_department_stats(read_lines(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of basket size and days between orders, by day of week."""
    return estimates.approx_basket_quantiles(read_orders(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best sellers (heavy hitters) and estimate their volumes without counting every product."""
    return estimates.approx_heavy_products(read_lines(spark, data_dir))


def predict_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously purchased product is in the shopper's next order."""
    return reorders.predict_reorders(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each shopper has not yet bought, based on similar shoppers' purchases."""
    return recommendations.recommend_products(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into six segments by the distribution of their purchases across departments."""
    return segments.shopper_segments(
        read_orders(spark, data_dir), read_lines(spark, data_dir)
    )


def predict_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual number of days until a shopper's next order."""
    return order_gap.predict_order_gap(read_orders(spark, data_dir))
