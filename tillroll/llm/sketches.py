"""Similarity sketches of shingle sets, and locality-sensitive hashing (LSH) banding to find candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_offsets,
    hash_seeds,
    offsets_to_parent_indices,
    mix64,
)

EMPTY_BIN = np.iinfo(np.uint64).max
ROUND_BITS = 16
# Small enough that a batch of sketches stays in the CPU cache while it is filled.
SETS_PER_BATCH = 32


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sketches are a candidate pair if all `rows` coordinates match in at least one band."""

    rows: int
    bands: int

    @staticmethod
    def reaching(similarity: float, rows: int, miss_rate: float) -> Banding:
        """Return the banding with the fewest bands whose false negative rate at this Jaccard similarity is <= `miss_rate`."""
        if not (0 < similarity <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                f"a similarity lies in (0, 1] and a miss rate in (0, 1): {similarity}, {miss_rate}"
            )
        return Banding(
            rows,
            (
                1
                if similarity == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows)))
            ),
        )

    @property
    def size(self) -> int:
        return self.rows * self.bands

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit bucket key per sketch and band. Each band has its own seed to avoid cross-band collisions."""
        coordinates = sketches.reshape(len(sketches), self.rows, self.bands)
        keys = hash_seeds(self.bands)
        for row in range(self.rows):
            keys = mix64(keys ^ coordinates[:, row])
        return keys.view(np.int64)


def deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, along with the new per-text offsets."""
    sorted_shingles = shingles.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_shingles[start:end].sort()
    is_first = np.ones(len(sorted_shingles) + 1, bool)
    is_first[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_first[offsets] = True
    return sorted_shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_fast_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of `size` coordinates per set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    Each round hashes every element to one bin, and a bin keeps the minimum value from the earliest round that hit it.
    Processing of a set stops soon after all its bins are filled, which takes about `size * log(size)` insertions. Each
    round in the second half sends all elements to a single bin, so a non-empty set has no empty bins. Two sketches match
    in a coordinate with probability equal to the sets' Jaccard similarity, and the match count obeys Chernoff bounds.
    """
    if 2 * size >= 2**ROUND_BITS:
        raise ValueError(
            f"a sketch of {size} coordinates is too large; raise the similarity or the miss rate"
        )
    sketches = np.full((len(offsets) - 1, size), EMPTY_BIN)
    seeds = hash_seeds(2 * size)
    for start in range(0, len(sketches), SETS_PER_BATCH):
        batch_offsets = offsets[start : start + SETS_PER_BATCH + 1]
        _fill_sketches(
            sketches[start : start + SETS_PER_BATCH],
            elements[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets,
            seeds,
        )
    return sketches


def _fill_sketches(
    sketches: np.ndarray, elements: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
) -> None:
    """Fill `sketches` in place. Small sets run several rounds per iteration, to insert at least as many elements as bins."""
    size = sketches.shape[1]
    set_indices = offsets_to_parent_indices(offsets)
    rounds_per_step = -(-size // np.maximum(np.diff(offsets), 1))
    repeats = rounds_per_step[set_indices]
    elements = np.repeat(elements, repeats)
    set_indices = np.repeat(set_indices, repeats)
    rounds = np.arange(len(elements)) - np.repeat(
        lengths_to_offsets(repeats)[:-1], repeats
    )
    while len(elements):
        hashes = mix64(elements ^ seeds[rounds])
        bins = np.where(
            rounds < size,
            (hashes.astype(np.uint32).astype(np.int64) * size) >> 32,
            rounds - size,
        )
        values = (hashes >> np.uint64(ROUND_BITS)) | (
            rounds.view(np.uint64) << np.uint64(64 - ROUND_BITS)
        )
        np.minimum.at(sketches.reshape(-1), set_indices * size + bins, values)
        has_empty_bins = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        rounds = np.minimum(
            rounds[has_empty_bins] + rounds_per_step[set_indices], len(seeds) - 1
        )


def compute_minhash(elements: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the classic MinHash signature of a non-empty set: its minimum hash for each seed."""
    return mix64(elements[:, None] ^ seeds).min(axis=0)
