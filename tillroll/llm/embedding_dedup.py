"""Exact clustering of near-duplicate embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The rest are sorted for locality and partitioned into bounded-size cells,
each indexed by one cover tree, so a skewed label simply spans more cells. A cell's bounding ball acts as a level above
its tree: Spark prunes cell pairs whose balls are too far apart and accepts those entirely within the threshold,
without shuffling their vectors. The remaining pairs need tree traversal. Adjacent cells are grouped into strips, and
all pairs between two strips are processed in one tile, so a tree is shuffled once per strip rather than once per pair.

Links are counted per node and never enumerated. Pruning effectiveness depends on the data: no exact method can prune
vectors that are uniformly distributed in many dimensions, and these cost one matrix product per cell pair.
"""

from __future__ import annotations

import dataclasses
import io
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import flatten_lists, local_connected_components
from tillroll.llm.cover_tree import TOLERANCE, CoverTree, distance, find_linked_nodes
from tillroll.operators.frames import get_shuffle_partitions, union_all
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import join_many_to_many_skewed, join_skewed
from tillroll.operators.ranking import (
    AssociativeAggregate,
    ascending_nulls_last,
    add_prefix_aggregates,
)
from tillroll.scratch import materialize
from tillroll.shipping import ship_package

THRESHOLD = 0.93
VECTORS_PER_CELL = 2048
SIGN_BITS = 24
# Strip size limits: a maximum number of cells, reduced when their vectors reach the budget of scalar values.
CELLS_PER_STRIP = 8
VALUES_PER_STRIP = 2**23

_TREE_FIELDS = [field.name for field in dataclasses.fields(CoverTree)]
_WHOLE_NUMBERS = pa.list_(pa.int64())
_DOUBLES = pa.list_(pa.float64())
_TREE_TYPE = pa.struct(
    {
        "ids": _WHOLE_NUMBERS,
        "digests": pa.list_(pa.binary()),
        "copies": _WHOLE_NUMBERS,
        "vectors": pa.binary(),
    }
    | {name: _DOUBLES if name == "radius" else _WHOLE_NUMBERS for name in _TREE_FIELDS}
)
_CELL_SCHEMA = pa.schema(
    {
        "space": pa.binary(),
        "cell": pa.binary(),
        "strip": pa.int64(),
        "first_id": pa.int64(),
        "weight": pa.int64(),
        "centre": _DOUBLES,
        "reach": pa.float64(),
        "tree": _TREE_TYPE,
    }
)
_LINK_STATS_SCHEMA = "digest binary, vec_id long, links long, root long"


def find_near_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, cell_size: int = VECTORS_PER_CELL
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if they share a `label` and their `embedding`s have the same dimension and a double-precision
    cosine similarity of at least `threshold`. `n_links` counts the other rows directly linked to a row. `component_id`
    is the minimum `vec_id` in the row's connected component, and `kept` is true for rows with that id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. A row with a null `vec_id` also has no links; it is kept and gets a null component. Duplicate rows are
    linked to each other, and all are returned. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1: {threshold}")
    ship_package(vectors.sparkSession)
    hashed_rows = _with_digests(vectors)
    distinct_vectors = (
        hashed_rows.where(F.col("digest").isNotNull())
        .groupBy("space", "digest", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    points = materialize(distinct_vectors, "distinct-vectors").frame
    cells = materialize(_partition_into_cells(points, cell_size), "cover-trees").frame
    pairs = materialize(
        _find_candidate_cell_pairs(cells, threshold),
        "cell-pairs",
        whole=F.count_if("whole"),
    )
    partial_stats = [
        _link_cells_by_traversal(pairs.frame.where(~F.col("whole")), cells, threshold)
    ]
    if pairs.metrics["whole"]:
        partial_stats.append(
            _link_fully_connected_cells(pairs.frame.where("whole"), cells)
        )
    merged_stats = (
        union_all(*partial_stats)
        .groupBy("digest", "vec_id", "root")
        .agg(F.sum("links").alias("links"))
    )
    link_stats = materialize(merged_stats, "vector-findings").frame

    edges = link_stats.select("root", "vec_id").where(F.col("root") < F.col("vec_id"))
    roots = connected_components(materialize(edges, "vector-links")).toDF(
        "vec_id", "root"
    )
    degrees = link_stats.groupBy("digest").agg(F.sum("links").alias("links"))
    total_links = (_coalesce_zero("links") + F.col("copies") - 1).alias("links")
    joined = points.join(roots, "vec_id", "left").join(degrees, "digest", "left")
    digest_stats = joined.select(
        "digest", total_links, F.coalesce("root", "vec_id").alias("root")
    )
    digest_counts = points.select("digest", "copies")
    rows_with_stats = join_skewed(
        hashed_rows.select("vec_id", "digest"),
        digest_stats,
        "digest",
        "left",
        digest_counts,
    )
    component_id = F.coalesce("root", "vec_id")
    return rows_with_stats.select(
        "vec_id",
        _coalesce_zero("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _coalesce_zero(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(0))


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add `space` (hash of label and dimension) and `digest` (hash of label and vector, null for invalid rows)."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )

    def hash_with_label(column: Column) -> Column:
        return F.unhex(
            F.md5(
                F.concat_ws(" ", column.cast("string"), F.col("label").cast("string"))
            )
        )

    return df.withColumns(
        {
            "space": hash_with_label(F.size("vector")),
            "digest": F.when(is_valid, hash_with_label(F.col("vector"))),
        }
    )


def _partition_into_cells(points: DataFrame, cell_size: int) -> DataFrame:
    """Return one row per cell. Vectors are sorted by their leading signs, which similar vectors tend to share."""
    leading_values = F.slice("vector", 1, SIGN_BITS)
    sign_bits = F.aggregate(
        leading_values, F.lit(0), lambda acc, x: 2 * acc + (x > 0).cast("int")
    )
    order = ascending_nulls_last("space", "signs", "digest")
    ranked = add_prefix_aggregates(
        points.withColumn("signs", sign_bits),
        order,
        rank=AssociativeAggregate.total(F.lit(1)),
    )
    cell_index = F.floor(_coalesce_zero("rank") / cell_size)
    cells_per_strip = F.least(
        F.lit(CELLS_PER_STRIP), F.ceil(VALUES_PER_STRIP / cell_size / F.size("vector"))
    )
    bucketed = ranked.withColumns(
        {"run": cell_index, "strip": cell_index - cell_index % cells_per_strip}
    )
    cell_groups = bucketed.repartition(
        get_shuffle_partitions(points), "space", "run"
    ).groupBy("space", "run")
    return cell_groups.applyInArrow(_build_cell, from_arrow_schema(_CELL_SCHEMA))


def _build_cell(table: pa.Table) -> pa.Table:
    """Build the bounding ball and cover tree for one cell. The cell's id is its minimum digest."""
    table = table.sort_by("digest")
    vectors = flatten_lists(table["vector"])[0].reshape(len(table), -1)
    unit_vectors = _normalize_vectors(vectors)
    tree, order = CoverTree.build(unit_vectors)
    ids = table["vec_id"].to_numpy()[order]
    copies = table["copies"].to_numpy()[order]
    centre = unit_vectors.mean(axis=0)
    digests = table["digest"].take(order).to_pylist()
    # Serialize the vectors at their input precision, usually half the size of the float64 unit vectors.
    np.save(buffer := io.BytesIO(), vectors[order])
    points = {
        "ids": ids,
        "digests": digests,
        "copies": copies,
        "vectors": buffer.getvalue(),
    }
    cell = {
        "space": table["space"][0].as_py(),
        "cell": table["digest"][0].as_py(),
        "strip": table["strip"][0].as_py(),
        "first_id": ids.min(),
        "weight": copies.sum(),
        "centre": centre,
        "reach": np.linalg.norm(unit_vectors - centre, axis=1).max(),
        "tree": points | dataclasses.asdict(tree),
    }
    return pa.Table.from_pylist([cell], _CELL_SCHEMA)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize in float64. Prescaling by a power of two is exact and avoids overflow or underflow when squaring."""
    doubles = vectors.astype(np.float64)
    scaled = np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_candidate_cell_pairs(cells: DataFrame, threshold: float) -> DataFrame:
    """Return cell pairs, including self-pairs, whose bounding balls allow a link. `whole` flags fully linked pairs."""
    ball = F.struct("cell", "strip", "first_id", "weight", "centre", "reach")
    pairs = join_many_to_many_skewed(
        cells.select("space", ball.alias("a")),
        cells.select("space", ball.alias("b")),
        ["space"],
    )
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda a, b: (a - b) * (a - b))
    centre_distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    )
    radius_sum = F.col("a.reach") + F.col("b.reach")
    max_distance = float(distance(threshold))
    is_ordered = F.struct("a.strip", "a.cell") <= F.struct("b.strip", "b.cell")
    return pairs.where(
        is_ordered & (centre_distance - radius_sum <= max_distance + TOLERANCE)
    ).select(
        F.col("a").dropFields("centre").alias("a"),
        F.col("b").dropFields("centre").alias("b"),
        (centre_distance + radius_sum <= max_distance - TOLERANCE).alias("whole"),
    )


def _link_fully_connected_cells(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute link statistics for cell pairs where every vector in one cell is linked to every vector in the other."""
    symmetric_pairs = pairs.select("a", "b").union(
        pairs.where(F.col("a.cell") != F.col("b.cell")).select("b", "a")
    )
    cell_totals = symmetric_pairs.groupBy(F.col("a.cell").alias("cell")).agg(
        F.sum("b.weight").alias("gain"),
        F.count_if(F.col("a.cell") == F.col("b.cell")).alias("meets_itself"),
    )
    members = F.inline(F.arrays_zip("tree.digests", "tree.ids", "tree.copies")).alias(
        "digest", "vec_id", "copies"
    )
    link_count = F.col("gain") - F.col("meets_itself") * F.col("copies")
    members_with_totals = cells.select("cell", "first_id", members).join(
        cell_totals, "cell"
    )
    endpoint_cols = ("a.first_id", "b.first_id")
    return union_all(
        members_with_totals.select(
            "digest",
            "vec_id",
            link_count.alias("links"),
            F.col("first_id").alias("root"),
        ),
        pairs.select(
            F.greatest(*endpoint_cols).alias("vec_id"),
            F.least(*endpoint_cols).alias("root"),
        ),
    )


def _link_cells_by_traversal(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Compute link statistics for cell pairs that need traversal. Each tile holds the trees of at most two strips."""
    tile_keys = ("row", "column")
    pair_ids = pairs.select("a.strip", "b.strip", "a.cell", "b.cell").toDF(
        *tile_keys, "cell", "partner"
    )
    endpoints = union_all(
        pair_ids, pair_ids.select(*tile_keys, F.col("partner").alias("cell"))
    )
    tile_cells = endpoints.groupBy(*tile_keys, "cell").agg(
        F.collect_list("partner").alias("partners")
    )
    tile_trees = join_skewed(tile_cells, cells.select("cell", "tree"), "cell")
    tiles = tile_trees.repartition(get_shuffle_partitions(cells), *tile_keys).groupBy(
        *tile_keys
    )
    return tiles.applyInArrow(
        lambda table: _compute_tile_link_stats(table, threshold), _LINK_STATS_SCHEMA
    )


@dataclasses.dataclass(frozen=True)
class _DeserializedCell:
    """A cell's cover tree and unit vectors, with each vector's row count and index within the tile."""

    tree: CoverTree
    units: np.ndarray
    copies: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(serialized: pa.StructScalar, offset: int) -> _DeserializedCell:
        *tree_arrays, copies = (
            serialized[name].values.to_numpy() for name in (*_TREE_FIELDS, "copies")
        )
        unit_vectors = _normalize_vectors(
            np.load(io.BytesIO(serialized["vectors"].as_py()))
        )
        return _DeserializedCell(
            CoverTree(*tree_arrays),
            unit_vectors,
            copies,
            offset + np.arange(len(copies)),
        )


def _compute_tile_link_stats(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and the minimum id in its component, over this tile's cell pairs."""
    ids, offsets = flatten_lists(pc.struct_field(tile["tree"], "ids"))
    cells = dict(
        zip(tile["cell"].to_pylist(), map(_DeserializedCell.of, tile["tree"], offsets))
    )
    link_counts = np.zeros(len(ids), np.int64)
    edges = [np.empty((2, 0), np.int64)]
    for left, partners in zip(cells.values(), tile["partners"].to_pylist()):
        for right in map(cells.get, partners):
            a, b = find_linked_nodes(
                left.tree, left.units, right.tree, right.units, threshold
            )
            link_counts[left.places] += _count_links(left, a, right, b)
            if left is not right:
                link_counts[right.places] += _count_links(right, b, left, a)
            edges.append(_spanning_edges(left, a, right, b))

    components = local_connected_components(len(ids), *np.hstack(edges))
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    digests = pc.list_flatten(pc.struct_field(tile["tree"], "digests"))
    link_stats = pa.table(
        {
            "digest": digests,
            "vec_id": ids,
            "links": link_counts,
            "root": min_ids[components],
        }
    )
    return link_stats.filter((link_counts > 0) | (min_ids[components] < ids))


def _count_links(
    cell: _DeserializedCell,
    nodes: np.ndarray,
    other: _DeserializedCell,
    other_nodes: np.ndarray,
) -> np.ndarray:
    """Count the rows of `other` linked to each vector of `cell` by the node pairs, excluding its exact duplicates."""
    tree = cell.tree
    counts = tree.spread(other.tree.totals(other.copies, other_nodes), nodes)
    if cell is other:
        # Subtract self-matches, which occur where two linked nodes of the same tree overlap.
        starts = tree.start[[nodes, other_nodes]]
        ends = tree.end[[nodes, other_nodes]]
        counts -= cell.copies * tree.spread(
            1, np.maximum(nodes, other_nodes)[starts.max(axis=0) < ends.min(axis=0)]
        )
    return counts


def _spanning_edges(
    left: _DeserializedCell, a: np.ndarray, right: _DeserializedCell, b: np.ndarray
) -> np.ndarray:
    """Return edges spanning the linked nodes `a` and `b` as a 2 x N array of tile indices, at most one per vector."""
    # Index both cells' vectors consecutively. All vectors in a linked node share a component, so a chain is enough.
    tile_indices = np.concatenate([left.places, right.places])
    successors = np.flatnonzero(
        np.concatenate(
            [left.tree.spread(1, a, skip=1), right.tree.spread(1, b, skip=1)]
        )
    )
    cross_edges = left.tree.start[a], len(left.places) + right.tree.start[b]
    roots = tile_indices[
        local_connected_components(
            len(tile_indices), *np.hstack([cross_edges, (successors - 1, successors)])
        )
    ]
    return np.stack([roots, tile_indices])[:, roots != tile_indices]
