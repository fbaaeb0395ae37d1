"""Warehouse load history, reconstructed from the load run log.

Each row is attributed to the first successful run that started at or after it landed, so the backlog from failed
runs counts towards the next successful run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.batches import CYCLE_MINUTES, to_timestamp_ltz
from tillroll.functions.numbers import percent
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import AssociativeAggregate, add_prefix_aggregates
from tillroll.scratch import MaterializedTable, materialize

SUCCESS = "success"
SECONDS_PER_MINUTE, SECONDS_PER_HOUR = 60, 3600
# Range join bins are one hour wide. Gaps between runs longer than this, even centuries, use bins of this width.
WIDE_BIN_HOURS = 4096


def snapshot_history(
    load_runs: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconstruct the summary metrics of each past snapshot from row landing times and successful load runs."""
    successful_runs = load_runs.filter(F.col("outcome") == SUCCESS)
    intervals = _build_load_intervals(successful_runs)
    order_metrics = (
        _join_load_runs(
            orders.select("landed_at", "batch_id", "user_id", "product_count"),
            intervals,
        )
        .groupBy("run_id")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.count("*").alias("total_orders"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg("product_count").alias("avg_basket_size"),
        )
    )
    line_counts = lines.groupBy("landed_at").agg(
        F.count("*").alias("lines"), F.sum("reordered").alias("reorders")
    )
    line_metrics = (
        _join_load_runs(line_counts, intervals)
        .groupBy("run_id")
        .agg(
            F.sum("lines").alias("total_products_ordered"),
            percent(F.sum("reorders"), F.sum("lines")).alias("reorder_rate_pct"),
        )
    )
    history = (
        successful_runs.select("run_id")
        .join(order_metrics, "run_id", "left")
        .join(line_metrics, "run_id", "left")
    )
    return history.fillna(
        0, ["batches", "total_orders", "unique_users", "total_products_ordered"]
    )


def load_freshness(load_runs: DataFrame, orders: DataFrame) -> DataFrame:
    """Measure dashboard freshness as the lag in minutes from landing to run start, for each run that loaded orders."""
    intervals = _build_load_intervals(load_runs.filter(F.col("outcome") == SUCCESS))
    lag_minutes = (F.col("started_at") - F.col("landed_at")).cast("decimal(18,6)").cast(
        "double"
    ) / SECONDS_PER_MINUTE
    return (
        _join_load_runs(orders.select("landed_at"), intervals)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(lag_minutes > CYCLE_MINUTES).alias("overdue_rows"),
            F.avg(lag_minutes).alias("mean_wait_minutes"),
            F.max(lag_minutes).alias("max_wait_minutes"),
        )
    )


def _build_load_intervals(successful_runs: DataFrame) -> MaterializedTable:
    """Explode each run's landing time interval into the bins it overlaps, turning a range join into an equi-join."""
    run_starts = successful_runs.groupBy("started_at").agg(
        F.min("run_id").alias("run_id")
    )
    intervals = add_prefix_aggregates(
        run_starts,
        [F.col("started_at")],
        previous_start=AssociativeAggregate.greatest(F.col("started_at")),
    )
    start_hour = _epoch_hour(F.coalesce("previous_start", "started_at"))
    end_hour = _epoch_hour(F.col("started_at"))
    width = F.when(end_hour - start_hour > WIDE_BIN_HOURS, WIDE_BIN_HOURS).otherwise(1)
    hours = F.sequence(start_hour - F.pmod(start_hour, width), end_hour, width)
    binned = intervals.withColumn("hour", F.explode(hours)).select(
        *intervals.columns, _time_bin(F.col("hour"), width)
    )
    return materialize(binned, "intake-spans", first_hour=F.min(end_hour))


def _join_load_runs(df: DataFrame, intervals: MaterializedTable) -> DataFrame:
    """Add the `run_id` and `started_at` of the run that loaded each row, dropping rows that were not loaded."""
    landed_at = F.col("landed_at")
    # Clamp to the first run's hour, since that run loaded all earlier rows regardless of age.
    hour = F.greatest(_epoch_hour(landed_at), F.lit(intervals.metrics["first_hour"]))
    bins = F.array(*(_time_bin(hour, F.lit(width)) for width in (1, WIDE_BIN_HOURS)))
    candidates = join_lookup(
        df.withColumn("slot", F.explode(bins)), intervals.frame, "slot", intervals.rows
    )
    is_after_previous_run = F.col("previous_start").isNull() | (
        landed_at > F.col("previous_start")
    )
    return candidates.filter(is_after_previous_run & (landed_at <= F.col("started_at")))


def _time_bin(hour: Column, width: Column) -> Column:
    return F.struct(width.alias("width"), F.floor(hour / width).alias("number")).alias(
        "slot"
    )


def _epoch_hour(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(to_timestamp_ltz(timestamp)) / SECONDS_PER_HOUR)
