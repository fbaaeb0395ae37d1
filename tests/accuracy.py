"""Accuracy checks that validate approximate queries and models against exact or brute-force results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from duckdb import DuckDBPyConnection

BOUGHT = """(
    SELECT DISTINCT user_id, eval_set, order_id, product_id FROM raw_orders JOIN raw_products USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"""


def _is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def approx_unique_users(rows: list[tuple], connection: DuckDBPyConnection) -> None:
    batches = connection.sql(
        "SELECT batch_id, list(user_id) FROM raw_orders GROUP BY 1 ORDER BY 1"
    ).fetchall()
    seen_users = set()
    for row, (expected_id, users) in zip(sorted(rows), batches, strict=True):
        batch_id, order_rows, batch_users, cumulative_users = row
        seen_users |= set(users) - {None}
        assert (batch_id, order_rows) == (expected_id, len(users))
        assert _is_close_count(batch_users, len(set(users) - {None}))
        assert _is_close_count(cumulative_users, len(seen_users))


def approx_department_stats(rows: list[tuple], connection: DuckDBPyConnection) -> None:
    exact = connection.sql(
        """SELECT department_id, department, count(*), count(DISTINCT product_id), count(DISTINCT order_id)
           FROM raw_products GROUP BY 1, 2"""
    ).fetchall()
    estimates = {row[:3]: row[3:] for row in rows}
    assert len(rows) == len(exact)
    for row in exact:
        assert all(map(_is_close_count, estimates[row[:3]], row[3:]))


def approx_basket_quantiles(rows: list[tuple], connection: DuckDBPyConnection) -> None:
    groups = connection.sql(
        """SELECT order_dow, 'basket_size', list(product_count::DOUBLE) FROM raw_orders GROUP BY 1
           UNION ALL SELECT order_dow, 'gap_days', list(days_since_prior_order) FROM raw_orders
           WHERE isfinite(days_since_prior_order) GROUP BY 1"""
    ).fetchall()
    estimates = {row[:4]: row[4] for row in rows}
    assert len(rows) == 3 * len(groups)
    for day, measure, values in groups:
        quantiles = {
            percentile: estimates[day, measure, percentile, len(values)]
            for percentile in (50, 90, 99)
        }
        assert quantiles[50] <= quantiles[90] <= quantiles[99]
        for percentile, estimate in quantiles.items():
            assert estimate in values
            assert (
                np.less(values, estimate).sum()
                <= (percentile + 1) * len(values) / 100 + 1
            )
            assert (
                np.less_equal(values, estimate).sum()
                >= (percentile - 1) * len(values) / 100 - 1
            )


def approx_heavy_products(rows: list[tuple], connection: DuckDBPyConnection) -> None:
    exact = dict(
        connection.sql(
            "SELECT product_id, count(product_id) FROM raw_products GROUP BY 1"
        ).fetchall()
    )
    total, estimates = sum(exact.values()), dict(rows)
    assert len(estimates) == len(rows)
    assert {
        product_id
        for product_id, line_count in exact.items()
        if line_count >= 0.0025 * total
    } <= estimates.keys()
    for product_id, estimate in rows:
        assert exact[product_id] >= 0.0015 * total
        assert abs(estimate - exact[product_id]) <= 0.001 * total


def cart_flow_rank(rows: list[tuple], connection: DuckDBPyConnection) -> None:
    items_sql = """(SELECT DISTINCT order_id, product_id, add_to_cart_order::BIGINT AS place FROM raw_products
                 WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND place IS NOT NULL)"""
    nodes = connection.sql(
        f"SELECT DISTINCT product_id FROM {items_sql} ORDER BY 1"
    ).fetchnumpy()["product_id"]
    edges = connection.sql(
        f"""SELECT a.product_id AS source, b.product_id AS target, count(DISTINCT order_id) AS weight
            FROM {items_sql} a JOIN {items_sql} b USING (order_id)
            WHERE b.place = a.place + 1 AND a.product_id <> b.product_id GROUP BY 1, 2"""
    ).fetchnumpy()
    n = len(nodes)
    source = np.searchsorted(nodes, edges["source"])
    target = np.searchsorted(nodes, edges["target"])
    out_weight = np.bincount(source, edges["weight"], n)
    pagerank = np.full(n, 1 / n)
    for _ in range(200):
        inflow = np.bincount(
            target, pagerank[source] * edges["weight"] / out_weight[source], n
        )
        pagerank = 0.15 / n + 0.85 * (inflow + pagerank[out_weight == 0].sum() / n)

    product_ids, out_degrees, scores = zip(*sorted(rows), strict=True)
    assert list(product_ids) == nodes.tolist()
    assert list(out_degrees) == np.bincount(source, minlength=n).tolist()
    np.testing.assert_allclose(scores, pagerank, rtol=0.001)
    np.testing.assert_allclose(sum(scores), 1)


def predict_reorders(
    rows: list[tuple], connection: DuckDBPyConnection
) -> dict[str, float]:
    ground_truth = connection.sql(
        f"""WITH shoppers AS (
                SELECT user_id, count(DISTINCT order_id) FILTER (eval_set = 'prior') AS user_orders FROM raw_orders
                GROUP BY 1 HAVING count(order_id) FILTER (eval_set = 'test') > 0)
            SELECT user_id, product_id, count(*) FILTER (eval_set = 'prior') AS prior_orders,
                   prior_orders / any_value(user_orders) AS share, bool_or(eval_set = 'test') AS again
            FROM {BOUGHT} JOIN shoppers USING (user_id) GROUP BY 1, 2 HAVING prior_orders > 0 ORDER BY 1, 2"""
    ).df()
    predictions = pd.DataFrame(
        sorted(rows), columns=["user_id", "product_id", "prior_orders", "probability"]
    )
    assert predictions.iloc[:, :3].equals(ground_truth.iloc[:, :3])
    assert predictions.probability.between(0, 1).all()

    def compute_auc(scores: pd.Series) -> float:
        positives = ground_truth.again.sum()
        negatives = (~ground_truth.again).sum()
        return (
            scores.rank()[ground_truth.again].sum() - positives * (positives + 1) / 2
        ) / (positives * negatives)

    metrics = {
        "auc": compute_auc(predictions.probability),
        "baseline_auc": compute_auc(ground_truth.share),
    }
    if len(rows) >= 5_000:
        assert metrics["auc"] >= metrics["baseline_auc"]
        assert abs(predictions.probability.mean() - ground_truth.again.mean()) <= 0.05
    return metrics


def recommend_products(
    rows: list[tuple], connection: DuckDBPyConnection
) -> dict[str, int]:
    def get_products_by_user(condition: str) -> dict[int, set[int]]:
        result = connection.sql(
            f"SELECT user_id, list(product_id) FROM {BOUGHT} WHERE {condition} GROUP BY 1"
        ).fetchall()
        return {user_id: set(products) for user_id, products in result}

    history = get_products_by_user("eval_set = 'prior'")
    holdout = get_products_by_user("eval_set IN ('train', 'test')")
    buyer_counts = Counter(
        product_id for products in history.values() for product_id in products
    )
    popular = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    recommendations = {user_id: [] for user_id in history}
    for user_id, rank, product_id in sorted(rows):
        recommendations[user_id].append(product_id)
        assert rank == len(recommendations[user_id])
        assert product_id in buyer_counts
        assert product_id not in history[user_id]

    metrics = {"hits": 0, "baseline_hits": 0}
    for user_id, products in recommendations.items():
        purchased = history[user_id]
        baseline = [
            product_id
            for product_id in popular[: len(purchased) + 10]
            if product_id not in purchased
        ][:10]
        assert len(set(products)) == len(products) == len(baseline)
        metrics["hits"] += len(holdout.get(user_id, set()).intersection(products))
        metrics["baseline_hits"] += len(
            holdout.get(user_id, set()).intersection(baseline)
        )
    if metrics["baseline_hits"] >= 100:
        assert metrics["hits"] > metrics["baseline_hits"]
    return metrics


def shopper_segments(
    rows: list[tuple], connection: DuckDBPyConnection
) -> dict[str, float]:
    counts = connection.sql(
        """SELECT user_id, department_id, count(*) AS lines
           FROM (SELECT DISTINCT order_id, user_id FROM raw_orders) JOIN raw_products USING (order_id)
           WHERE user_id IS NOT NULL AND department_id IS NOT NULL GROUP BY 1, 2"""
    ).df()
    counts = counts.pivot(
        index="user_id", columns="department_id", values="lines"
    ).fillna(0)
    counts = counts[counts.sum(axis=1) >= 20]
    assert [row[:2] for row in sorted(rows)] == list(counts.sum(axis=1).items())
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = np.array([segment for _, _, segment in sorted(rows)])
    assert set(segments) == set(range(min(6, len(profiles.drop_duplicates()))))

    centroids = profiles.groupby(segments).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = distances[np.arange(len(segments)), segments]
    assert (sq_errors <= distances.min(axis=1) + 1e-12).mean() >= 0.95

    top_dept = profiles.idxmax(axis=1)
    most_common = sorted(
        top_dept.unique(),
        key=lambda department: (-(top_dept == department).sum(), department),
    )[:5]
    baseline = profiles.groupby(
        top_dept.where(top_dept.isin(most_common)), dropna=False
    ).transform("mean")
    metrics = {
        "squared_error": sq_errors.sum(),
        "baseline_squared_error": ((profiles - baseline) ** 2).to_numpy().sum(),
    }
    assert metrics["squared_error"] <= metrics["baseline_squared_error"] + 1e-9
    return metrics


def predict_order_gap(
    rows: list[tuple], connection: DuckDBPyConnection
) -> dict[str, float]:
    baseline_rows = connection.sql("""WITH gaps AS (
               SELECT DISTINCT order_id, user_id, eval_set, days_since_prior_order AS days FROM raw_orders
               WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND days BETWEEN 0 AND 30),
           learning AS (FROM gaps WHERE eval_set IN ('prior', 'train'))
           SELECT order_id, user_id, max(days), coalesce(any_value(mean), (SELECT avg(days) FROM learning))
           FROM gaps LEFT JOIN (SELECT user_id, avg(days) AS mean FROM learning GROUP BY 1) USING (user_id)
           WHERE eval_set = 'test' GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    assert [row[:3] for row in sorted(rows)] == [row[:3] for row in baseline_rows]
    assert all(0 <= row[3] <= 30 for row in rows)

    def compute_mae(predictions: list[tuple]) -> float:
        return np.mean(
            [abs(actual - predicted) for _, _, actual, predicted in predictions]
        )

    metrics = {
        "mean_error": compute_mae(rows),
        "baseline_mean_error": compute_mae(baseline_rows),
    }
    if len(rows) >= 100:
        assert metrics["mean_error"] <= metrics["baseline_mean_error"]
    return metrics
