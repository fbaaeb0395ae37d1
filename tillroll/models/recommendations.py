"""Recommend products that a user has not yet purchased but similar users have.

Users are grouped into cohorts by the most over-represented department in their purchases, and each cohort has its own
product ranking. Users are never scored against the full catalog, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.splits import PRIOR, is_in_eval_sets
from tillroll.operators.baskets import join_order_users
from tillroll.operators.joins import join_lookup, join_skewed
from tillroll.operators.ranking import (
    AssociativeAggregate,
    add_prefix_aggregates,
    top_n_per_group,
)
from tillroll.scratch import MaterializedTable, materialize

EVERYONE = "everyone"
NO_DEPARTMENT = "no department"
# Smooth each cohort's counts with this many average users to stabilize the rankings of small cohorts.
SMOOTHING_SHOPPERS = 30


def recommend_products(orders: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top `n` new products (all, if fewer) from others' 'prior' orders for each user with 'prior' purchases."""
    purchases = materialize(_get_prior_purchases(orders, lines), "purchases")
    users = materialize(_assign_cohorts(purchases), "cohorts")
    rankings = materialize(
        _rank_products_by_cohort(purchases.frame, users), "cohort-rankings"
    )

    ranked_products = rankings.frame.select("place", "product_id")
    raw_candidates = join_lookup(
        _generate_candidates(users.frame, rankings, n),
        ranked_products,
        "place",
        rankings.rows,
    )
    candidates = raw_candidates.groupBy("user_id", "product_id").agg(
        F.min("turn").alias("turn")
    )
    unpurchased = candidates.join(purchases.frame, ["user_id", "product_id"], "anti")
    return top_n_per_group(unpurchased, ["user_id"], [F.col("turn")], n).select(
        "user_id", "ranking", "product_id"
    )


def _get_prior_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per user and product in 'prior' orders, with the product's `department` as a cohort name."""
    department_id = F.min("department_id").alias("department_id")
    items = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(department_id)
    )
    order_users = (
        orders.filter(is_in_eval_sets(PRIOR)).select("order_id", "user_id").distinct()
    )
    purchases = (
        join_order_users(items, order_users)
        .groupBy("user_id", "product_id")
        .agg(department_id)
    )
    cohort_name = F.coalesce(
        F.col("department_id").cast("string"), F.lit(NO_DEPARTMENT)
    )
    return purchases.select("user_id", "product_id", cohort_name.alias("department"))


def _assign_cohorts(purchases: MaterializedTable) -> DataFrame:
    """Return each user's distinct product count (`owned`) and most over-represented department (`cohort`)."""
    baseline = purchases.frame.groupBy("department").agg(
        (F.count("*") / purchases.rows).alias("usual_share")
    )
    baseline = materialize(baseline, "department-shares")
    counts = purchases.frame.groupBy("user_id", "department").count()
    n_products = F.sum("count").over(Window.partitionBy("user_id"))
    user_departments = join_lookup(
        counts, baseline.frame, "department", baseline.rows
    ).withColumn("owned", n_products)
    expected = F.col("owned") * F.col("usual_share")
    pearson_residual = (F.col("count") - expected) / F.sqrt(expected)
    top_departments = top_n_per_group(
        user_departments, ["user_id"], [pearson_residual.desc(), F.col("department")], 1
    )
    return top_departments.select(
        "user_id", "owned", F.col("department").alias("cohort")
    )


def _rank_products_by_cohort(
    purchases: DataFrame, users: MaterializedTable
) -> DataFrame:
    """Rank products by descending score within each cohort and `EVERYONE`, with `place` as a global row index."""
    memberships = users.frame.select(
        "user_id", F.array("cohort", F.lit(EVERYONE)).alias("cohorts")
    )
    total_buyers = F.max("count").over(Window.partitionBy("product_id"))
    scores = (
        join_skewed(
            purchases,
            memberships,
            "user_id",
            sizes=users.frame.select("user_id", "owned"),
        )
        .select(F.explode("cohorts").alias("cohort"), "product_id")
        .groupBy("cohort", "product_id")
        .count()
        .select(
            "cohort",
            "product_id",
            (F.col("count") + SMOOTHING_SHOPPERS * total_buyers / users.rows).alias(
                "score"
            ),
        )
    )
    sort_keys = [F.col("cohort"), F.desc("score"), F.col("product_id")]
    return (
        add_prefix_aggregates(
            scores, sort_keys, place=AssociativeAggregate.total(F.lit(1))
        )
        .fillna(0, ["place"])
        .drop("score")
    )


def _generate_candidates(
    users: DataFrame, rankings: MaterializedTable, n: int
) -> DataFrame:
    """Return the top `owned + n` positions in each user's cohort ranking, enough to guarantee `n` unpurchased products.

    If the cohort has fewer products, the `EVERYONE` ranking is appended as a fallback. `turn` orders a user's candidates.
    """
    spans = rankings.frame.groupBy("cohort").agg(
        F.struct(F.min("place").alias("first"), F.count("*").alias("size"))
    )
    spans = spans.toDF("cohort", "span")
    n_candidates = F.col("owned") + n
    fallback_span = spans.filter(F.col("cohort") == EVERYONE).select("span").scalar()
    candidate_spans = F.when(
        F.col("span.size") >= n_candidates, F.array("span")
    ).otherwise(F.array("span", "everyone"))
    return (
        join_lookup(users, spans, "cohort", rankings.rows)
        .withColumn("everyone", fallback_span)
        .select("user_id", "owned", F.posexplode(candidate_spans).alias("list", "span"))
        .withColumn(
            "last", F.col("span.first") + F.least(n_candidates, "span.size") - 1
        )
        .select(
            "user_id",
            "list",
            F.explode(F.sequence("span.first", "last")).alias("place"),
        )
        .select(
            "user_id",
            "place",
            (F.col("list").cast("long") * rankings.rows + F.col("place")).alias("turn"),
        )
    )
