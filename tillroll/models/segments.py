"""Shopper segmentation using k-means on each shopper's distribution of order lines across departments.

Clusters are initialized by favourite department, a baseline that iterating can only improve. This makes the result
deterministic and avoids the poor local optima of random initialization, the only kind that `pyspark.ml` offers.
Only the centroids (one value per segment and department) are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import join_order_users
from tillroll.operators.frames import select_non_null
from tillroll.operators.ranking import desc_with_tiebreakers
from tillroll.scratch import materialize

MAX_ITERATIONS = 1_000
# Squared distances below this are floating-point noise.
DISTANCE_EPSILON = 1e-24


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids. `shares` has one row per segment and one column per id in `departments` (sorted ascending)."""

    departments: np.ndarray
    shares: np.ndarray


def shopper_segments(
    orders: DataFrame,
    lines: DataFrame,
    num_segments: int = 6,
    min_lines: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign a zero-based `segment` to every shopper with at least `min_lines` lines.

    All segments are used if there are enough distinct profiles. Converges when at most a `tolerance` fraction of the
    shoppers are closer to another segment's centroid than to their own. Raises `RuntimeError` if it does not converge.
    """
    profiles = materialize(
        _build_shopper_profiles(orders, lines, min_lines), "shopper-profiles"
    )
    segment = _initial_segment(profiles.frame, num_segments)
    centroids, _ = _update_centroids(profiles.frame, segment, segment)
    for _ in range(MAX_ITERATIONS if profiles.rows else 0):
        reseeded = _reseed_empty_segments(profiles.frame, centroids, num_segments)
        nearest_segment = _nearest_centroid(reseeded)["segment"]
        no_reseed_needed = reseeded is centroids
        centroids, num_reassigned = _update_centroids(
            profiles.frame, nearest_segment, segment
        )
        if no_reseed_needed and num_reassigned <= tolerance * profiles.rows:
            break
        segment = nearest_segment
    else:
        if profiles.rows:
            raise RuntimeError(
                f"the segments did not settle within {MAX_ITERATIONS} iterations"
            )
    return profiles.frame.select("user_id", "line_count", segment.alias("segment"))


def _build_shopper_profiles(
    orders: DataFrame, lines: DataFrame, min_lines: int
) -> DataFrame:
    """Return each shopper's `departments`, the `shares` of their lines in each, and their `favourite` department."""
    order_users = select_non_null(orders, "order_id", "user_id").distinct()
    counts = (
        select_non_null(lines, "order_id", "department_id")
        .groupBy("order_id", "department_id")
        .count()
    )
    return (
        join_order_users(counts, order_users)
        .groupBy("user_id", "department_id")
        .agg(F.sum("count").alias("lines"))
        .groupBy("user_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min(F.struct(-F.col("lines"), "department_id"))["department_id"].alias(
                "favourite"
            ),
            F.sort_array(F.collect_list(F.struct("department_id", "lines"))).alias(
                "counts"
            ),
        )
        .where(F.col("line_count") >= min_lines)
        .withColumn("departments", F.col("counts.department_id"))
        .withColumn(
            "shares",
            F.transform("counts.lines", lambda count: count / F.col("line_count")),
        )
        .drop("counts")
    )


def _initial_segment(profiles: DataFrame, num_segments: int) -> Column:
    """Assign one segment to each of the most common favourite departments, and the last one to all other shoppers."""
    top_departments = (
        profiles.groupBy("favourite")
        .count()
        .orderBy(desc_with_tiebreakers("count", "favourite"))
        .take(num_segments - 1)
    )
    assignments = (
        F.when(F.col("favourite") == row.favourite, index)
        for index, row in enumerate(top_departments)
    )
    return F.coalesce(*assignments, F.lit(len(top_departments)))


def _update_centroids(
    profiles: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, int]:
    """Return the mean profile of each non-empty segment and the number of shoppers who changed segment."""
    once_per_shopper = F.col("departments") == F.col("favourite")
    is_reassigned = once_per_shopper & (F.col("segment") != F.col("previous"))
    sums = (
        profiles.withColumns({"segment": segment, "previous": previous_segment})
        .select(
            "segment",
            "previous",
            "favourite",
            F.inline(F.arrays_zip("departments", "shares")),
        )
        .groupBy("segment", "departments")
        .agg(F.sum("shares").alias("shares"), F.count_if(is_reassigned).alias("moved"))
        .toPandas()
    )
    totals = sums.pivot(index="segment", columns="departments", values="shares").fillna(
        0
    )
    # Every profile sums to 1, so the sum of a segment's row is its number of shoppers.
    means = totals.div(totals.sum(axis="columns"), axis="index")
    return Centroids(means.columns.to_numpy(), means.to_numpy()), int(
        sums["moved"].sum()
    )


def _reseed_empty_segments(
    profiles: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed each empty segment with the profile farthest from its nearest centroid.

    Stops early if every profile coincides with a centroid.
    """
    while len(centroids.shares) < num_segments:
        distances = profiles.withColumn(
            "distance", _nearest_centroid(centroids)["distance"]
        )
        farthest = distances.orderBy(
            desc_with_tiebreakers("distance", "user_id")
        ).first()
        if farthest.distance < DISTANCE_EPSILON:
            break
        new_centroid = np.zeros(len(centroids.departments))
        new_centroid[np.searchsorted(centroids.departments, farthest.departments)] = (
            farthest.shares
        )
        centroids = Centroids(
            centroids.departments, np.vstack([centroids.shares, new_centroid])
        )
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's `segment` and its squared `distance` from the shopper's profile."""
    department_ids = centroids.departments
    centroid_matrix = centroids.shares

    @F.arrow_udf("segment int, distance double")
    def find_nearest(departments: pa.Array, shares: pa.Array) -> pa.Array:
        points = np.zeros((len(shares), len(department_ids)))
        points[
            departments.value_parent_indices(),
            np.searchsorted(department_ids, departments.flatten()),
        ] = shares.flatten()
        distances = np.stack(
            [np.square(points - centroid).sum(axis=1) for centroid in centroid_matrix]
        )
        fields = [distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)]
        return pa.StructArray.from_arrays(fields, ["segment", "distance"])

    return find_nearest("departments", "shares")
