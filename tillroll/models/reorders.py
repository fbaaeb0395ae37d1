"""Predict which previously purchased products will be in a shopper's next order."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.splits import PRIOR, TEST, TRAIN, is_in_eval_sets
from tillroll.operators.baskets import get_basket_items, join_order_users
from tillroll.operators.joins import join_lookup, join_skewed
from tillroll.scratch import MaterializedTable, materialize

# Synthetic histories of up to this many orders, labeled by the smoothed purchase share, act as a prior for the fit.
# Their total weight is about 30 examples, so they only dominate when training data is scarce.
ASSUMED_ORDERS, ASSUMED_WEIGHT = 12, 0.1
PRIOR_REPEAT_RATES = (0.02, 0.05, 0.1, 0.3)
# Pseudo-counts that smooth each product's repeat rate toward a prior of 1 in 20.
ASSUMED_REPEATS, ASSUMED_CHANCES = 1, 20
# Round coefficients to remove floating-point noise from summation order, so reruns give identical probabilities.
COEFFICIENT_DIGITS = 5

FEATURE_INPUT_COLUMNS = ("prior_orders", "user_orders", "orders_since", "repeat_rate")


def predict_reorders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the reorder `probability` of each product in the 'prior' orders of each shopper with a 'test' order.

    Trains a logistic regression on all 'train' orders and on each shopper's last 'prior' order, held out as a target.
    Features use only earlier 'prior' orders. Only the existence of a 'test' order is used, never its contents.
    """
    history = materialize(
        _build_purchase_history(orders, lines), "purchase-history"
    ).frame
    repeat_rates = materialize(_compute_repeat_rates(history), "repeat-rates")
    examples = join_lookup(history, repeat_rates.frame, "product", repeat_rates.rows)
    probability = 1 - F.pow(1 - _fit_logistic_regression(examples), "test_orders")
    return examples.filter(
        ~F.col("product.held_out") & (F.col("test_orders") > 0)
    ).select(
        "shopper.user_id",
        "product.product_id",
        "prior_orders",
        probability.alias("probability"),
    )


def _build_purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build features and label counts per view, shopper and previously purchased product.

    `outcomes` counts the shopper's target orders, and `came` counts those that contain the product.
    """
    order_roles = _split_history_and_outcomes(orders).frame
    is_known = F.col("is_known")
    is_outcome = F.col("is_outcome")
    latest_known = F.max(F.when(is_known, F.col("order_number")))
    shopper_key = F.struct("held_out", "user_id").alias("shopper")
    product_key = F.struct("held_out", "product_id")
    shopper_stats = order_roles.groupBy(shopper_key).agg(
        F.count_if(is_known).alias("user_orders"),
        F.count_if(is_outcome).alias("outcomes"),
        F.count_if(is_in_eval_sets(TEST)).alias("test_orders"),
        latest_known.alias("last_ordered"),
    )
    purchases = (
        join_order_users(
            get_basket_items(lines), order_roles.filter(is_known | is_outcome)
        )
        .groupBy("held_out", "user_id", "product_id")
        .agg(
            F.count_if(is_known).alias("prior_orders"),
            F.count_if(is_outcome).alias("came"),
            latest_known.alias("last_bought"),
        )
        .filter(F.col("prior_orders") > 0)
        .select(
            shopper_key,
            product_key.alias("product"),
            "prior_orders",
            "came",
            "last_bought",
        )
    )
    history = join_skewed(
        materialize(purchases, "purchases").frame, shopper_stats, "shopper"
    )
    orders_since = F.zeroifnull(F.col("last_ordered") - F.col("last_bought"))
    return history.withColumn("orders_since", orders_since).drop(
        "last_ordered", "last_bought"
    )


def _split_history_and_outcomes(orders: DataFrame) -> MaterializedTable:
    """Flag each order as feature history or as a training target, in two views.

    In the full view, all 'prior' orders are history and the 'train' orders are targets. In the `held_out` view, the
    shopper's last 'prior' order is the target and the earlier ones are history.
    """
    unique_orders = (
        orders.filter(is_in_eval_sets(PRIOR, TRAIN, TEST))
        .groupBy("order_id", "user_id", "eval_set")
        .agg(F.max("order_number").cast("long").alias("order_number"))
    )
    sort_key = F.when(is_in_eval_sets(PRIOR), F.struct("order_number", "order_id"))
    last_prior_orders = unique_orders.groupBy("user_id").agg(
        F.max(sort_key).alias("last")
    )
    is_last = is_in_eval_sets(PRIOR) & (sort_key == F.col("last"))
    views = (
        F.lit(False),
        is_in_eval_sets(PRIOR),
        is_in_eval_sets(TRAIN),
        F.lit(True),
        is_in_eval_sets(PRIOR) & ~is_last,
        is_last,
    )
    role = F.stack(F.lit(2), *views).alias("held_out", "is_known", "is_outcome")
    return materialize(
        join_skewed(unique_orders, last_prior_orders, "user_id").select(
            *unique_orders.columns, role
        ),
        "order-roles",
    )


def _compute_repeat_rates(history: DataFrame) -> DataFrame:
    """Compute each product's smoothed repeat rate: the share of its buyers' other orders that also contain it."""
    repeats = F.sum(F.col("prior_orders") - 1)
    opportunities = F.sum(F.col("user_orders") - 1)
    rate = (repeats + ASSUMED_REPEATS) / (opportunities + ASSUMED_CHANCES)
    # Rounding the log-odds to 0.1 costs no accuracy and lets most training examples collapse into weighted rows.
    return history.groupBy("product").agg(
        _sigmoid(F.round(_log_odds(rate), 1)).alias("repeat_rate")
    )


def _purchase_share() -> Column:
    """Return the share of the shopper's other orders that contain the product.

    The share is smoothed toward the product's repeat rate, so it is never 0 or 1.
    """
    return (F.col("prior_orders") - 1 + 2 * F.col("repeat_rate")) / (
        F.col("user_orders") + 1
    )


def _features() -> list[Column]:
    return [
        _log_odds(_purchase_share()),
        _log_odds(F.col("repeat_rate")),
        F.col("repeat_rate"),
        F.col("prior_orders") / F.col("user_orders"),
        F.log("prior_orders"),
        F.log("user_orders"),
        1 / F.col("user_orders"),
        F.log1p("orders_since"),
    ]


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression, so scoring uses Spark codegen.

    Identical examples are aggregated into one weighted row, so the training set barely grows with the input.
    """
    observed = examples.groupBy(*FEATURE_INPUT_COLUMNS).agg(
        *(F.sum(name).cast("double").alias(name) for name in ("outcomes", "came"))
    )
    labels = F.stack(
        F.lit(2), F.lit(1.0), "came", F.lit(0.0), F.col("outcomes") - F.col("came")
    )
    weighted_examples = observed.unionByName(
        _build_prior_examples(examples.sparkSession)
    ).select(*FEATURE_INPUT_COLUMNS, labels.alias("label", "count"))
    materialized = materialize(
        weighted_examples.filter(F.col("count") > 0), "reorder-cases"
    ).frame
    training = materialized.withColumn(
        "features", array_to_vector(F.array(*_features()))
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(training)
    intercept, *weights = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (
            weight * feature
            for weight, feature in zip(weights, _features(), strict=True)
        ),
        F.lit(intercept),
    )
    return _sigmoid(margin)


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    histories = spark.range(1, ASSUMED_ORDERS + 1, numPartitions=1).toDF("user_orders")
    expected_gap = F.floor(
        (F.col("user_orders") - F.col("prior_orders")) / (F.col("prior_orders") + 1)
    )
    return (
        histories.withColumn(
            "prior_orders", F.explode(F.sequence(F.lit(1), "user_orders"))
        )
        .withColumn("repeat_rate", F.explode(F.lit(list(PRIOR_REPEAT_RATES))))
        .withColumn("orders_since", expected_gap)
        .withColumns(
            {
                "outcomes": F.lit(ASSUMED_WEIGHT),
                "came": ASSUMED_WEIGHT * _purchase_share(),
            }
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
