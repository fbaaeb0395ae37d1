"""Tests for near-duplicate detection against a brute-force pairwise comparison, and for sketch statistics."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    reference_components,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import near_dedup
from tillroll.llm.arrays import lengths_to_offsets, hash_seeds, mix64
from tillroll.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillroll.llm.sketches import EMPTY_BIN, compute_fast_sketches


def brute_force_groups(texts: list[str | None], percent: int) -> list[tuple]:
    tokenized = [split_words(ascii_lower(text or "")) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    pairs = combinations(
        [n for n, doc_shingles in enumerate(shingles) if doc_shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_components(range(len(texts)), edges).items()
    ]


def assert_finds_all_groups(
    spark, texts: list[str | None], percent: int
) -> list[tuple]:
    result = find_near_duplicates(documents(spark, enumerate(texts)), percent / 100)
    expected = brute_force_groups(texts, percent)
    assert sorted(map(tuple, result.collect())) == expected
    return expected


def test_early_exit_sketches_match_full_computation():
    size = 24
    offsets = lengths_to_offsets([1, 0, 2, 5, 23, 24, 25, 200])
    elements = np.random.default_rng(0).integers(0, 2**63, offsets[-1], dtype=np.uint64)
    expected = [[EMPTY_BIN] * size for _ in offsets[1:]]
    for sketch, set_elements in zip(expected, np.split(elements, offsets[1:-1])):
        for round_index, seed in enumerate(hash_seeds(2 * size)):
            for hash_value in mix64(set_elements ^ seed).tolist():
                bin_index = (
                    hash_value % 2**32 * size >> 32
                    if round_index < size
                    else round_index - size
                )
                sketch[bin_index] = min(
                    sketch[bin_index], round_index << 48 | hash_value >> 16
                )
    assert compute_fast_sketches(elements, offsets, size).tolist() == expected


@pytest.mark.parametrize("size", [1, 6, 60, 3_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    pool = np.random.default_rng(size).integers(
        0, 2**63, (200, 3 * size), dtype=np.uint64
    )
    offsets = np.arange(201) * 2 * size
    first, second = (
        compute_fast_sketches(part.ravel(), offsets, 180)
        for part in (pool[:, size:], pool[:, :-size])
    )
    estimates = (first == second).mean(axis=1)
    assert EMPTY_BIN not in first
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() <= 1.15 * np.sqrt(1 / 3 * 2 / 3 / 180)


def test_handles_duplicates_chains_threshold_boundaries_and_edge_cases(spark):
    base = generate_text(204, 1)
    long_text = generate_text(150_000, 2)
    unique_words = [f"w{n}" for n in range(104)]
    chain = [
        replace_words(base, range(10, 10 + 20 * steps, 10), 0)
        for steps in (4, 0, 8, 2, 6, 1, 7, 3, 5)
    ]
    at_threshold = [
        " ".join(words)
        for words in (unique_words, unique_words[:89], unique_words[16:])
    ]
    short_texts = [
        "a b c",
        "A  B\nC",
        "a b c d",
        "É",
        "é",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    texts = [
        *at_threshold,
        *chain,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, range(0, 150_000, 100), 0),
    ]
    roots = [root for _, _, root, _ in assert_finds_all_groups(spark, texts, 85)]
    assert roots[:12] == [0, 0, 2] + [3] * 9


@pytest.mark.parametrize("percent", [80, 85])
def test_components_spanning_many_blocks_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(percent)
    base = generate_text(150, 1)
    passage = generate_text(100, 2)
    variants = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 6)), n)
        for n in range(200)
    ]
    derived_variants = [
        replace_words(rng.choice(variants), rng.sample(range(150), 2), -n)
        for n in range(1, 100)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng.randint(5, 40), n)}" for n in range(10, 110)
    ]
    texts = [*variants, *derived_variants, *shared_prefix_texts, *[base] * 100]
    rng.shuffle(texts)
    assert (
        20
        < sum(is_kept for *_, is_kept in assert_finds_all_groups(spark, texts, percent))
        < 300
    )


def test_large_similar_components_and_shared_passage_need_no_tiled_verification(spark):
    passage = generate_text(160, 1)
    near_duplicates = [
        f"{generate_text(20, seed)} {passage} copy{n}"
        for seed in (2, 3)
        for n in range(1_500)
    ]
    texts = [
        *near_duplicates,
        *(f"{passage} {generate_text(40, seed)}" for seed in range(10, 1_010)),
    ]
    with mock.patch.object(
        near_dedup, "_link_within", wraps=near_dedup._link_within
    ) as link_within_spy:
        result = (
            find_near_duplicates(documents(spark, enumerate(texts)), 0.85)
            .orderBy("doc_id")
            .collect()
        )
    assert [row.component_id for row in result] == [0] * 1_500 + [1_500] * 1_500 + list(
        range(3_000, 4_000)
    )
    _, tiled_call = link_within_spy.call_args_list
    assert tiled_call.args[0].count() == 0


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, 1)
    rows = [
        (2, text),
        (2, text),
        (5, f"{text} more"),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        docs.collect()[n] for n in (0, 3, 4, 5, 6)
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
