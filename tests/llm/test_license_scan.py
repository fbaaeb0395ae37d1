"""Tests for the license scan, using injected notices and an exhaustive search without sketches as references."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.license_notices import NOTICES
from tillroll.llm.license_scan import (
    MIN_CONTAINMENT,
    MISS_RATE,
    LicenseIndex,
    WindowGroup,
    scan_licenses,
)

INDEX = LicenseIndex(NOTICES, MIN_CONTAINMENT, MISS_RATE)
NOTICE_VARIANTS = [
    (name, " ".join(notice.split()))
    for name, variants in NOTICES.items()
    for notice in variants
]


def find_license_names(*texts: str) -> list[list[str]]:
    return [[match[0] for match in matches] for matches in INDEX.find(pa.array(texts))]


def test_lsh_banding_meets_target_recall_for_every_group():
    assert all(
        group.banding.collision_probability(group.least_similarity) >= 1 - MISS_RATE
        for group in INDEX.groups
    )


@pytest.mark.parametrize(
    ("name", "wording"), NOTICE_VARIANTS, ids=lambda value: value[:24]
)
def test_detects_notice_at_any_offset(name, wording):
    texts = [
        f"{generate_text(offset, 1)} {wording} {generate_text(offset % 3 * 40, 2)}"
        for offset in range(0, 140, 7)
    ]
    assert find_license_names(*texts) == [[name]] * len(texts)


def test_matches_reworded_notice_but_not_truncated_notice():
    notice = " ".join(NOTICES["MIT"][-1].split())
    reworded = replace_words(notice, (9, 30, 50), 0).upper().replace(", ", "\n# ")
    (match,), truncated_matches = INDEX.find(
        pa.array([reworded, notice[: len(notice) // 2]])
    )
    assert match[0] == "MIT" and MIN_CONTAINMENT <= match[3] < 1
    assert truncated_matches == []


def test_reports_code_point_offsets_for_adjacent_notices():
    text = "Ü 🙂 “Released under the MIT License”. Licensed under the Apache License, Version 2.0. All rights reserved"
    assert [
        (name, text[start:end])
        for name, start, end, _ in INDEX.find(pa.array([text]))[0]
    ] == [
        ("MIT", "Released under the MIT License"),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def test_cached_window_reports_correct_offsets_in_each_text():
    notice = "Released under the MIT License"
    padding = generate_text(300, 1)
    texts = [
        f"{'ka ' * offset}{padding} {notice} {padding}" for offset in (0, 256, 512, 0)
    ]
    result = INDEX.find(pa.array(texts))
    assert [
        [text[start:end] for _, start, end, _ in matches]
        for text, matches in zip(texts, result)
    ] == [[notice]] * 4


def test_matches_do_not_cross_document_boundaries():
    assert find_license_names("ka lo all", "rights", "reserved mi") == [[], [], []]


def test_lsh_and_prefilter_match_exhaustive_search(monkeypatch):
    rng = random.Random(4)
    reworded = [
        replace_words(notice, [rng.randrange(notice.count(" ") + 1)], 0)
        for _, notice in NOTICE_VARIANTS * 3
    ]
    texts = pa.array(
        [
            f"{generate_text(rng.randrange(90), 5)} {notice} {generate_text(30, 6)}"
            for notice in reworded
        ]
    )
    result = INDEX.find(texts)
    monkeypatch.setattr(
        WindowGroup, "_retrieve", lambda group, window: group._templates
    )
    exhaustive_index = LicenseIndex(NOTICES, MIN_CONTAINMENT, MISS_RATE)
    for group in exhaustive_index.groups:
        group._is_familiar[:] = True
    assert result == exhaustive_index.find(texts)
    assert 0 < sum(map(bool, result)) < len(result)


def test_preserves_columns_for_edge_case_duplicate_and_long_rows(spark):
    notice = "All rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (7, notice),
        (7, notice),
        (8, f"{generate_text(400_000, 1)} {notice}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = scan_licenses(docs).collect()
    assert [row[:-1] for row in result] == [tuple(row) for row in docs.collect()]
    assert [len(row.licenses) for row in result] == [0] * len(EDGE_CASE_TEXTS) + [1] * 4
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_single_word_notice():
    with pytest.raises(ValueError, match="at least 2 words"):
        LicenseIndex({"Short": ["copyright"]}, MIN_CONTAINMENT, MISS_RATE)
