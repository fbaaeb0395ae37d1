"""Predict the number of days until a user's next order, for scheduling reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.splits import PRIOR, TEST, TRAIN, is_in_eval_sets
from tillroll.operators.habits import MAX_GAP_DAYS
from tillroll.operators.joins import join_skewed
from tillroll.scratch import MaterializedTable, materialize

# Assume weekly orders when there is no history at all.
DEFAULT_GAP_DAYS = 7.0
# Cap the prior's weight at this many gaps, so a long history always dominates, however similar most users are.
MAX_PRIOR_WEIGHT = 5.0


def predict_order_gap(orders: DataFrame) -> DataFrame:
    """Return `actual_days` and `predicted_days` since the user's previous order for each 'test' order with a valid gap.

    Uses a credibility (random-effects) model fitted on 'prior' and 'train' orders. Each user's mean gap is shrunk
    towards the population mean, more so for short histories, with the shrinkage strength estimated from the data.
    """
    gaps = (
        orders.filter(
            is_in_eval_sets(PRIOR, TRAIN, TEST)
            & F.col("days_since_prior_order").between(0, MAX_GAP_DAYS)
        )
        .select(
            "order_id",
            "user_id",
            "eval_set",
            F.col("days_since_prior_order").alias("days"),
        )
        .distinct()
    )
    gap_stats = _compute_gap_stats(gaps.filter(is_in_eval_sets(PRIOR, TRAIN)))
    prior_mean, prior_weight = _estimate_population_prior(gap_stats)

    credibility = F.col("gaps") / (F.col("gaps") + prior_weight)
    predicted_gap = F.coalesce(
        credibility * F.col("rhythm") + (1 - credibility) * prior_mean,
        F.lit(prior_mean),
    )
    test_orders = (
        gaps.filter(is_in_eval_sets(TEST))
        .groupBy("order_id", "user_id")
        .agg(F.max("days").alias("actual_days"))
    )
    return join_skewed(test_orders, gap_stats.frame, "user_id", "left").select(
        "order_id",
        "user_id",
        "actual_days",
        F.round(predicted_gap, 3).alias("predicted_days"),
    )


def _compute_gap_stats(gaps: DataFrame) -> MaterializedTable:
    """Materialize each user's gap count, mean and variance, recording their moments across all users as metrics."""
    user_stats = gaps.groupBy("user_id").agg(
        F.count("*").alias("gaps"),
        F.avg("days").alias("rhythm"),
        F.var_samp("days").alias("variance"),
    )
    return materialize(
        user_stats,
        "rhythms",
        typical=F.avg("rhythm"),
        within=F.avg("variance"),
        spread=F.var_samp("rhythm"),
        inverse_gaps=F.avg(1 / F.col("gaps")),
    )


def _estimate_population_prior(gap_stats: MaterializedTable) -> tuple[float, float]:
    """Return the prior mean gap and its weight, expressed as an equivalent number of observed gaps."""
    if gap_stats.rows == 0:
        return DEFAULT_GAP_DAYS, 0.0
    moments = {name: value or 0.0 for name, value in gap_stats.metrics.items()}
    # Subtract the part of the between-user variance that is only sampling noise from short histories.
    between_var = moments["spread"] - moments["within"] * moments["inverse_gaps"]
    return moments["typical"], (
        min(moments["within"] / between_var, MAX_PRIOR_WEIGHT)
        if between_var > 0
        else MAX_PRIOR_WEIGHT
    )
