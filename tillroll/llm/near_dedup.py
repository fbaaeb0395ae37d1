"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Deduplicate documents with identical shingle sets.
2. Choose each bucket's most central member as its pivot. Buckets that share a pivot form a neighbourhood, so every
   candidate pair is in at least one, and a near-duplicate cluster is shuffled about once instead of once per band.
3. Partition each neighbourhood into bounded-size blocks that all include the pivot. Verifying a block on the full
   shingle sets yields a spanning forest. This resolves all small clusters, and large ones connected via their pivot.
4. If a multi-block neighbourhood is still disconnected, use an exact bound to prune members that share too few
   shingles with other clusters to match them, such as documents with a common passage or a second large cluster
   nearby. Compare the remaining members outside the largest cluster against all remaining members, tile by tile.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    build_list_array,
    flatten_lists,
    local_connected_components,
    offsets_to_parent_indices,
    with_computed_columns,
)
from tillroll.llm.rows import packed, unpack_row
from tillroll.llm.sketches import Banding, deduplicate_shingles, compute_fast_sketches
from tillroll.llm.words import ascii_shingles
from tillroll.operators.frames import get_shuffle_partitions, union_all
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import join_skewed, prefilter_by_bitmap
from tillroll.scratch import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_RATE = 1e-6
BAND_ROWS = 6
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2**19
MATRIX_COLUMNS = 2**13


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the component) and `kept` (whether `doc_id`
    equals `component_id`).

    Two documents match if the Jaccard similarity of their sets of `shingle_size`-word shingles, with A-Z lowercased,
    is at least `threshold`. There are no false positives. A pair at the threshold is missed with probability at most
    `miss_rate`, and a more similar pair far less often. Long texts are never truncated; a text with fewer than
    `shingle_size` words is a single shingle.

    Text that is null or has no words never matches. Neither does a row with a null `doc_id`, which is kept and has a
    null component. Rows that share a `doc_id` are all returned. Other columns are ignored.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    banding = Banding.reaching(threshold, BAND_ROWS, miss_rate)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(
        _compute_sketches(texts, shingle_size, banding), "sketches"
    ).frame
    by_fingerprint = sketches.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint", "n_shingles", "bands"
    )
    deduplicated = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    shingle_sets = materialize(deduplicated, "shingle-sets").frame

    edges = _verify_candidates(
        _build_neighbourhoods(shingle_sets), texts, shingle_size, similarity
    )
    roots = connected_components(materialize(edges, "near-links")).toDF(
        "doc_id", "root"
    )
    duplicate_sets = shingle_sets.join(roots, "doc_id", "left").filter(
        F.col("root").isNotNull() | (F.col("copies") > 1)
    )
    components = duplicate_sets.select(
        "fingerprint", F.coalesce("root", "doc_id").alias("root")
    )
    fingerprint_counts = shingle_sets.select("fingerprint", "copies")
    with_components = join_skewed(
        sketches.drop("bands"), components, "fingerprint", "left", fingerprint_counts
    )
    component = F.coalesce("root", "doc_id")
    return with_components.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all columns unchanged.

    Rows that share a `doc_id` are deduplicated to the one whose text sorts first. All rows with a null `doc_id` are kept.
    """
    results = find_near_duplicates(docs, threshold, shingle_size).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = results.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1)), "losing-ids"
    ).frame
    # Shuffle only rows whose id may have a row to drop; all others go straight from the scan to the output.
    rows = packed(docs, F.col("doc_id").cast("long").alias("doc_id"))
    candidates, passthrough = (
        prefilter_by_bitmap(rows, duplicate_ids, "doc_id", how)
        for how in ("semi", "anti")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    ranked = candidates.join(
        duplicate_ids.filter(~F.col("kept")), "doc_id", "anti"
    ).withColumn("repeat", row_number)
    return unpack_row(passthrough).union(
        unpack_row(ranked.filter(F.col("repeat") == 1))
    )


def _compute_sketches(
    texts: DataFrame, shingle_size: int, banding: Banding
) -> DataFrame:
    """Compute each row's shingle set size, 128-bit fingerprint (null if the row cannot match) and LSH band keys."""

    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        shingles, offsets = deduplicate_shingles(*ascii_shingles(batch, shingle_size))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        band_keys = banding.keys(compute_fast_sketches(shingles, offsets, banding.size))
        bands = build_list_array(
            band_keys.reshape(-1), np.arange(len(offsets)) * banding.bands
        )
        return [pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), bands]

    sketches = with_computed_columns(
        texts,
        "text",
        "n_shingles long, fingerprint binary, bands array<long>",
        sketch_batch,
    ).drop("text")
    can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketches.withColumn("fingerprint", F.when(can_match, F.col("fingerprint")))


def _build_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    """Return each shingle set that shares a bucket with another, once per `pivot`.

    A bucket's pivot is its most central member, where centrality is the total size of a member's shared buckets.
    """
    members = shingle_sets.select(
        "doc_id", "n_shingles", F.explode("bands").alias("band")
    )
    buckets = materialize(
        members.groupBy("band").count().filter(F.col("count") > 1), "buckets"
    )
    candidates = join_skewed(members, buckets.frame, "band", sizes=buckets.frame)
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    scored = materialize(
        candidates.withColumn("centrality", centrality).drop("count"), "bucket-members"
    )
    pivots = scored.frame.groupBy("band").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    )
    with_pivots = join_skewed(
        scored.frame.drop("centrality"), pivots, "band", sizes=buckets.frame
    )
    neighbours = materialize(
        with_pivots.select("pivot", "doc_id", "n_shingles").distinct(), "neighbourhoods"
    )
    buckets.discard()
    scored.discard()
    return neighbours.frame


def _verify_candidates(
    neighbours: DataFrame, texts: DataFrame, shingle_size: int, similarity: Fraction
) -> DataFrame:
    """Return edges (`root` < `doc_id`) with the same connected components as the true matches in the neighbourhoods."""
    num_blocks = _num_blocks(F.count("*"), F.sum("n_shingles"))
    pivot_sizes = neighbours.groupBy("pivot").agg(
        F.count("*").alias("members"), num_blocks.alias("blocks")
    )
    with_sizes = join_skewed(
        neighbours, pivot_sizes, "pivot", sizes=pivot_sizes.select("pivot", "members")
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    block_ids = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_block_id("blocks"))
    )
    assignments = materialize(
        with_sizes.select(
            "doc_id", "pivot", "blocks", F.explode(block_ids).alias("block")
        ),
        "seats",
    ).frame

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        shingles, offsets = deduplicate_shingles(*ascii_shingles(batch, shingle_size))
        return [build_list_array(shingles.view(np.int64), offsets)]

    with_texts = join_skewed(
        assignments, prefilter_by_bitmap(texts, neighbours, "doc_id"), "doc_id"
    )
    with_shingles = with_computed_columns(
        with_texts, "text", "shingles array<long>", shingle_batch
    ).drop("text")
    is_split = F.col("blocks") > 1
    with_roots = _link_within(with_shingles, ["block"], similarity).withColumn(
        "shingles", F.when(is_split, F.col("shingles"))
    )
    verified = materialize(
        with_roots, "verified-blocks", loose=F.count_if(is_split & ~F.col("anchored"))
    )
    forests = [verified.frame]
    if verified.metrics["loose"]:
        forests.append(_link_across_clusters(verified.frame, similarity))
    edges = union_all(*(forest.select("root", "doc_id") for forest in forests))
    return edges.filter(F.col("root") < F.col("doc_id")).distinct()


def _link_across_clusters(verified: DataFrame, similarity: Fraction) -> DataFrame:
    """In each multi-block neighbourhood, verify the candidates outside the largest cluster against all candidates."""
    members = materialize(_assign_clusters(verified), "split-neighbourhoods").frame
    candidates = materialize(
        _prune_candidates(members, similarity), "viable-members"
    ).frame
    count = F.col("count")
    num_shingles = F.col("n_shingles")
    largest = F.max(F.struct("count", "n_shingles", "family"))
    cluster_sizes = candidates.groupBy("pivot", "family").agg(
        F.count("*").alias("count"), F.sum(num_shingles).alias("n_shingles")
    )
    grid = cluster_sizes.groupBy("pivot").agg(
        largest["family"].alias("main"),
        _num_blocks(
            F.sum(count) - largest["count"], F.sum(num_shingles) - largest["n_shingles"]
        ).alias("rows"),
        _num_blocks(F.sum(count), F.sum(num_shingles)).alias("columns"),
    )
    with_grid = join_skewed(candidates, grid.filter(F.col("rows") > 0), "pivot")
    outside_largest = with_grid.filter(F.col("family") != F.col("main"))
    row_tiles = outside_largest.select(
        "doc_id", "pivot", _block_id("rows"), F.explode(_all_block_ids("columns"))
    )
    column_tiles = with_grid.select(
        "doc_id", "pivot", F.explode(_all_block_ids("rows")), _block_id("columns")
    )
    assignments = materialize(
        row_tiles.union(column_tiles)
        .toDF("doc_id", "pivot", "row", "column")
        .distinct(),
        "tiles",
    )
    shingle_sets = (
        prefilter_by_bitmap(members, candidates, "doc_id")
        .select("doc_id", "shingles")
        .distinct()
    )
    return _link_within(
        join_skewed(assignments.frame, shingle_sets, "doc_id"),
        ["row", "column"],
        similarity,
    )


def _assign_clusters(verified: DataFrame) -> DataFrame:
    """Return the members of multi-block neighbourhoods, labelled with a cluster id in `family`.

    The cluster id is the id of a document that the member is already known to be connected to.
    """
    largest_pivot = F.max(F.when(F.col("anchored"), F.struct("blocks", "pivot")))[
        "pivot"
    ]
    clusters = verified.groupBy("doc_id").agg(
        F.coalesce(largest_pivot, F.min("root")).alias("family")
    )
    members = verified.filter("blocks > 1 AND (doc_id != pivot OR block = 0)")
    return members.select("pivot", "block", "doc_id", "shingles").join(
        clusters, "doc_id"
    )


def _prune_candidates(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the members that share enough shingles with other clusters to possibly meet the similarity threshold."""
    cluster_ranges = (
        members.withColumn("shingle", F.explode("shingles"))
        .groupBy(F.struct("pivot", "shingle").alias("key"), "block")
        .agg(F.min("family").alias("first"), F.max("family").alias("last"))
    )
    block_shingles = materialize(cluster_ranges, "shingles-per-block").frame
    cross_cluster = (
        block_shingles.groupBy("key")
        .agg((F.min("first") < F.max("last")).alias("crosses"))
        .filter("crosses")
    )
    shared_per_block = (
        join_skewed(block_shingles, cross_cluster, "key", "semi")
        .groupBy("key.pivot", "block")
        .agg(F.collect_list("key.shingle").alias("crossing"))
    )
    overlaps = members.join(shared_per_block, ["pivot", "block"]).select(
        *("pivot", "doc_id", "family"),
        F.size("shingles").cast("long").alias("n_shingles"),
        F.size(F.array_intersect("crossing", "shingles")).cast("long").alias("shared"),
    )
    size = F.col("n_shingles")
    overlap = F.col("shared")
    numerator = similarity.numerator
    denominator = similarity.denominator
    candidates = materialize(overlaps, "shared-shingles").frame.filter(
        denominator * overlap >= numerator * size
    )
    min_sizes = candidates.groupBy("pivot").agg(F.min(size).alias("smallest"))
    return join_skewed(candidates, min_sizes, "pivot").filter(
        denominator * overlap >= numerator * (size + F.col("smallest") - overlap)
    )


def _num_blocks(members: Column, num_shingles: Column) -> Column:
    """Return the number of blocks needed for the given member and shingle counts."""
    return F.least(
        members,
        F.ceil(F.greatest(members / BLOCK_DOCUMENTS, num_shingles / BLOCK_SHINGLES)),
    )


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_blocks_col) - 1)


def _link_within(
    members: DataFrame, block: Sequence[str], similarity: Fraction
) -> DataFrame:
    """Compute connected components within each block.

    Adds `root` (the smallest id in the member's component) and `anchored` (whether that component contains the pivot).
    """

    def label_components(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        roots = ids[
            local_connected_components(
                len(ids),
                *find_similar_pairs(*flatten_lists(table["shingles"]), similarity),
            )
        ]
        in_pivot_component = np.isin(roots, roots[ids == table["pivot"][0].as_py()])
        return table.append_column("root", pa.array(roots)).append_column(
            "anchored", pa.array(in_pivot_component)
        )

    output_schema = members.withColumns(
        {"root": F.col("doc_id"), "anchored": F.lit(False)}
    ).schema.toNullable()
    blocks = members.repartition(
        get_shuffle_partitions(members), "pivot", *block
    ).groupBy("pivot", *block)
    return blocks.applyInArrow(label_components, output_schema)


def find_similar_pairs(
    shingles: np.ndarray, offsets: np.ndarray, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs of sets in a block that meet the Jaccard threshold, using exact incidence matrix products."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_indices = offsets_to_parent_indices(offsets)[order]
    equals_previous = np.concatenate(
        [[False], sorted_shingles[1:] == sorted_shingles[:-1], [False]]
    )
    is_shared = (equals_previous[:-1] | equals_previous[1:])[: len(sorted_shingles)]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[: len(sorted_shingles)][is_shared]) - 1

    sizes = np.diff(offsets)
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_starts = np.flatnonzero(np.diff(columns // MATRIX_COLUMNS, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        chunk_columns = columns[start:end] % MATRIX_COLUMNS
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], chunk_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(
        np.triu(
            (intersection > 0)
            & (similarity.denominator * intersection >= similarity.numerator * union),
            1,
        )
    )
