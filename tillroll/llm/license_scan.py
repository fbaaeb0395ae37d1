"""Detect license notices anywhere in a text, tolerating different line wrapping, punctuation and minor rewording.

Templates are grouped by length. For each group, the text is split into sliding windows with 50% overlap, sized so that
any notice in the group fits entirely in one. The window size gives a lower bound on the Jaccard similarity between a
template and a window containing it, and the group's MinHash LSH bands are tuned to that bound. Candidate templates are
retrieved by band key and verified by exact shingle containment. The index is size-limited and broadcast, so no shuffle
is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import (
    lengths_to_offsets,
    hash_seeds,
    offsets_to_parent_indices,
    with_computed_columns,
)
from tillroll.llm.license_notices import NOTICES
from tillroll.llm.sketches import Banding, compute_minhash
from tillroll.llm.words import WORD, Words, normalize_texts

SHINGLE_WORDS = 2
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6
BAND_ROWS = 2
# Maximum notice-to-template length ratio, allowing for inserted words, that is guaranteed to fit in a window.
MAX_SPAN_RATIO = 1.25
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_LENGTH = 50_000
FILTER_BITS = 20
SHINGLE_CACHE_SIZE = 2**17

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Scan the full `text` and add a `licenses` array of (`license`, `start`, `end`, `containment`), sorted by start.

    A passage matches if it contains at least `min_containment` of the word bigrams in one of a license's `notices`,
    ignoring case and punctuation. The false negative probability is at most `miss_rate`. Offsets are in code points.
    If several notices match the same passage, the best one is reported, with ties broken by license name. A notice
    that is repeated within one window is reported at least once.

    Null or empty text yields no licenses. Rows are processed independently, so duplicate rows and nulls in other
    columns are preserved.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(notices, min_containment, miss_rate)
    )
    schema = "licenses array<struct<license string, start long, end long, containment double>>"
    return with_computed_columns(
        docs,
        "text",
        schema,
        lambda texts: [pa.array(index.value.find(texts), pa.list_(_MATCH_TYPE))],
    )


@dataclass(frozen=True)
class Template:
    """A license notice's distinct shingles and the minimum number of them required for a match."""

    license: str
    shingles: frozenset[int]
    needed: int


@dataclass(frozen=True)
class Match:
    """A span of shingles from `first` to `last` (inclusive) that contains `found` distinct template shingles."""

    template: Template
    first: int
    last: int
    found: int

    @property
    def containment(self) -> float:
        return self.found / len(self.template.shingles)

    def rank(self) -> tuple[int, str, int, int]:
        """Return a sort key that puts the best match first, scored as missing shingles minus matched shingles."""
        return (
            len(self.template.shingles) - 2 * self.found,
            self.template.license,
            self.first,
            self.last,
        )


class LicenseIndex:
    """Index of notice templates, grouped by window stride."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]],
        min_containment: float,
        miss_rate: float,
    ) -> None:
        entries = [
            (license_id, text)
            for license_id, variants in notices.items()
            for text in variants
        ]
        if len(entries) > MAX_TEMPLATES or any(
            len(text) > MAX_TEMPLATE_LENGTH for _, text in entries
        ):
            raise ValueError(
                f"an index holds at most {MAX_TEMPLATES} notices of {MAX_TEMPLATE_LENGTH} characters"
            )
        words = Words.split(
            normalize_texts(pa.array([text for _, text in entries], pa.string()))
        )
        if (
            np.diff(words.bounds) < SHINGLE_WORDS
        ).any() or not 0 < min_containment <= 1:
            raise ValueError(
                f"a notice has at least {SHINGLE_WORDS} words, and a containment lies in (0, 1]"
            )
        shingles, offsets = words.shingles(SHINGLE_WORDS)
        by_stride = defaultdict(list)
        for (license_id, _), (start, end) in zip(entries, pairwise(offsets)):
            shingle_set = frozenset(shingles[start:end].tolist())
            template = Template(
                license_id,
                shingle_set,
                math.ceil(round(min_containment * len(shingle_set), 9)),
            )
            by_stride[2 ** math.ceil(math.log2(MAX_SPAN_RATIO * (end - start)))].append(
                template
            )
        self.groups = [
            WindowGroup(stride, templates, miss_rate)
            for stride, templates in by_stride.items()
        ]

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, float]]]:
        """Return a list of (license, start, end, containment) matches for each text."""
        texts = normalize_texts(texts)
        shingles, offsets = Words.split(texts).shingles(SHINGLE_WORDS)
        matches_by_row = defaultdict(set)
        for group in self.groups:
            for row, match in group.matches(shingles, offsets):
                matches_by_row[row].add(match)
        spans = {
            row: _to_character_spans(
                _suppress_overlapping_matches(matches), texts[row].as_py()
            )
            for row, matches in matches_by_row.items()
        }
        return [spans.get(row, []) for row in range(len(texts))]


class WindowGroup:
    """Templates of at most `stride` shingles, matched against sliding windows of `2 * stride` shingles."""

    def __init__(
        self, stride: int, templates: Sequence[Template], miss_rate: float
    ) -> None:
        self._stride, self._templates = stride, templates
        self.least_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.banding = Banding.reaching(self.least_similarity, BAND_ROWS, miss_rate)
        self._seeds = hash_seeds(self.banding.size)

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, Match]]:
        """Yield (row index, match) for the verified matches in all windows."""
        for row, start, end in self._windows(shingles, offsets):
            window_offset = start - int(offsets[row])
            for match in self._remembered(shingles[start:end].tobytes()):
                yield row, Match(
                    match.template,
                    window_offset + match.first,
                    window_offset + match.last,
                    match.found,
                )

    def _verified(self, window_bytes: bytes) -> list[Match]:
        """Return the verified matches in one window of serialized shingles. Positions are relative to the window."""
        shingles = np.frombuffer(window_bytes, np.uint64)
        window = shingles.tolist()
        return [
            Match(template, *_find_min_covering_span(window, common), len(common))
            for template in self._retrieve(shingles)
            if len(common := template.shingles.intersection(window)) >= template.needed
        ]

    @cached_property
    def _remembered(self) -> Callable[[bytes], list[Match]]:
        """Per-worker LRU cache for `_verified`, since files that share a license header produce identical windows."""
        return lru_cache(SHINGLE_CACHE_SIZE // (2 * self._stride))(self._verified)

    def _retrieve(self, window: np.ndarray) -> set[Template]:
        """Return the candidate templates that share an LSH band key with the window."""
        (keys, templates), window_keys = self._buckets, self._band_keys(window)
        starts = np.searchsorted(keys, window_keys)
        ends = np.searchsorted(keys, window_keys, "right")
        is_hit = starts < ends
        return {
            template
            for start, end in zip(starts[is_hit], ends[is_hit])
            for template in templates[start:end]
        }

    def _windows(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Return (row index, start, end) for each window, skipping those with too few template shingles to match."""
        window_offsets = lengths_to_offsets(
            np.maximum(-(-np.diff(offsets) // self._stride) - 1, 1)
        )
        rows = offsets_to_parent_indices(window_offsets)
        starts = (
            offsets[rows] + (np.arange(len(rows)) - window_offsets[rows]) * self._stride
        )
        ends = np.minimum(starts + 2 * self._stride, offsets[rows + 1])
        prefix_hits = lengths_to_offsets(self._is_familiar[_filter_slots(shingles)])
        can_match = prefix_hits[ends] - prefix_hits[starts] >= min(
            template.needed for template in self._templates
        )
        return zip(*(column[can_match].tolist() for column in (rows, starts, ends)))

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        return self.banding.keys(compute_minhash(shingles, self._seeds)[None])[0]

    @cached_property
    def _buckets(self) -> tuple[np.ndarray, list[Template]]:
        """Sorted LSH band keys of all templates, and the template for each key."""
        keys = np.concatenate(
            [
                self._band_keys(np.fromiter(t.shingles, np.uint64))
                for t in self._templates
            ]
        )
        order = np.argsort(keys)
        return keys[order], [
            self._templates[index] for index in order // self.banding.bands
        ]

    @cached_property
    def _is_familiar(self) -> np.ndarray:
        """Single-hash Bloom filter of template shingles, with no false negatives and few false positives."""
        bitmap = np.zeros(2**FILTER_BITS, bool)
        for template in self._templates:
            bitmap[_filter_slots(np.fromiter(template.shingles, np.uint64))] = True
        return bitmap


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def _find_min_covering_span(
    window: Sequence[int], required: frozenset[int]
) -> tuple[int, int]:
    """Return the first and last index of the shortest span in the window that contains all required shingles."""
    counts = Counter()
    first = 0
    best_span = (0, len(window) - 1)
    for last, shingle in enumerate(window):
        if shingle not in required:
            continue
        counts[shingle] += 1
        while counts[window[first]] != 1:
            if window[first] in required:
                counts[window[first]] -= 1
            first += 1
        if len(counts) == len(required) and last - first < best_span[1] - best_span[0]:
            best_span = first, last
    return best_span


def _suppress_overlapping_matches(matches: set[Match]) -> list[Match]:
    """Drop matches that are at least half covered by higher-ranked ones, and return the rest in text order."""
    is_covered = np.zeros(max(match.last for match in matches) + 1, bool)
    selected = []
    for match in sorted(matches, key=Match.rank):
        span_coverage = is_covered[match.first : match.last + 1]
        if span_coverage.mean() < 0.5:
            span_coverage[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _to_character_spans(
    matches: Sequence[Match], text: str
) -> list[tuple[str, int, int, float]]:
    starts, ends = zip(*(word.span() for word in re.finditer(WORD, text)))
    return [
        (
            match.template.license,
            starts[match.first],
            ends[match.last + SHINGLE_WORDS - 1],
            match.containment,
        )
        for match in matches
    ]
