"""Iterative graph algorithms. Each pass is materialized to limit recomputation after a failure."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import get_shuffle_partitions, union_all
from tillroll.operators.joins import can_broadcast, join_lookup, join_skewed
from tillroll.scratch import MaterializedTable, materialize

ITERATIONS_PER_PASS = 6
MIN_EDGES_PER_TASK = 25_000


def connected_components(edges: MaterializedTable) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. The roots themselves are omitted.

    `edges` has two columns, with the smaller node first. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the number of passes is logarithmic in
    the longest path, the edge count never grows, and the edges of a high-degree node are distributed across tasks.
    """
    current = edges
    while True:
        stars = materialize(
            _large_star(
                current.frame.select(current.frame.columns[:2]).toDF("low", "high")
            ),
            "stars",
        )
        previous = current
        current = materialize(
            _small_star(stars.frame), "components", moved=F.count_if("moved")
        )
        stars.discard()
        if previous is not edges:
            previous.discard()
        if not current.metrics["moved"]:
            return current.frame.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if that neighbour is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_skewed(edges, min_neighbours, "low", "left").select(
        F.coalesce("least", "low").alias("low"),
        "high",
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_min_edge = F.col("low") == F.col("least")
    return (
        join_skewed(edges, min_neighbours, "high")
        .select(
            "least",
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")),
            F.col("moved") | ~is_min_edge,
        )
        .toDF("low", "high", "moved")
        .groupBy("low", "high")
        .agg(F.bool_or("moved").alias("moved"))
    )


def page_rank(
    nodes: DataFrame,
    edges: MaterializedTable,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each `node` with its out-degree (`out_links`) and weighted PageRank `score`. Scores sum to 1.

    `edges` has `source`, `target` and `weight` columns and no self-loops. A dangling node distributes its score across
    all nodes. Iteration stops once the residual guarantees that the relative error of every score is within
    `tolerance`.
    """
    out_degrees = edges.frame.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("out_links"), F.sum("weight").alias("out_weight")
    )
    node_stats = nodes.join(out_degrees, "node", "left").fillna(0, ["out_links"])
    vertices = materialize(
        node_stats,
        "rank-nodes",
        stranded=F.avg((F.col("out_links") == 0).cast("double")),
    )
    scores = vertices.frame.select(
        "node",
        "out_links",
        F.try_divide(F.lit(1.0), F.lit(vertices.rows)).alias("score"),
    )
    if vertices.rows == 0:
        return scores

    # Partition the edges once up front. If the scores can be broadcast, an iteration needs no shuffle.
    partition_key, strategy = (
        ("target", "broadcast")
        if can_broadcast(vertices.rows)
        else ("node", "shuffle_hash")
    )
    num_partitions = min(
        math.ceil((edges.rows + vertices.rows) / MIN_EDGES_PER_TASK),
        get_shuffle_partitions(nodes),
    )
    transitions = (
        _build_transitions(vertices, edges.frame, damping)
        .repartition(num_partitions, partition_key)
        .persist()
    )
    try:
        dangling_mass, previous = vertices.metrics["stranded"], None
        while True:
            # Each pass scales scores by the base score, which every node receives regardless of incoming edges.
            base = (1 - damping + damping * dangling_mass) / vertices.rows
            current = _run_page_rank_pass(
                scores.withColumn("score", F.col("score") / base), transitions, strategy
            )
            if previous:
                previous.discard()
            previous, metrics = current, current.metrics
            scores = current.frame.select(
                "node", "out_links", (F.col("score") / metrics["total"]).alias("score")
            )
            dangling_mass = metrics["stranded"] / metrics["total"]
            # Each score now lies between `1 - rise` and `1 + fall` times the exact solution of `score = 1 + inflow`.
            if 1 + metrics["fall"] <= (1 + tolerance) * (1 - metrics["rise"]):
                return scores
    finally:
        transitions.unpersist()


def _build_transitions(
    vertices: MaterializedTable, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability (`share`) of each edge.

    Each node also gets a zero-weight self-loop to keep the node and its `out_links` in the result.
    """
    weights = vertices.frame.select("node", "out_weight")
    transitions = join_lookup(
        edges.withColumnRenamed("source", "node"), weights, "node", vertices.rows
    ).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    self_loops = vertices.frame.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("share"), "out_links"
    )
    return union_all(transitions, self_loops)


def _run_page_rank_pass(
    scores: DataFrame, transitions: DataFrame, join_strategy: str
) -> MaterializedTable:
    """Run several iterations of `score = 1 + inflow`, recording the largest increase and decrease in the last one."""
    score = 1 + F.sum(F.col("score") * F.col("share"))
    old_score = F.max(F.when(F.col("node") == F.col("target"), F.col("score")))
    aggs = (
        F.max("out_links").alias("out_links"),
        score.alias("score"),
        (score - old_score).alias("change"),
    )
    for _ in range(ITERATIONS_PER_PASS):
        contributions = transitions.join(
            scores.select("node", "score").hint(join_strategy), "node"
        )
        scores = (
            contributions.groupBy("target")
            .agg(*aggs)
            .withColumnRenamed("target", "node")
        )
    return materialize(
        scores,
        "rank-scores",
        total=F.sum("score"),
        stranded=sum_or_zero(F.when(F.col("out_links") == 0, F.col("score"))),
        rise=F.greatest(F.max("change"), F.lit(0.0)),
        fall=F.greatest(-F.min("change"), F.lit(0.0)),
    )
