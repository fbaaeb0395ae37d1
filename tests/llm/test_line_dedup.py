"""Tests for line deduplication on handcrafted documents."""

from __future__ import annotations

from collections import Counter

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillroll.llm.line_dedup import dedup_lines, remove_recurring_lines

FOOTER = "Subscribe to our news"


def run_line_dedup(spark, rows) -> Counter:
    return Counter(map(tuple, dedup_lines(documents(spark, rows)).collect()))


def test_line_shared_by_three_documents_is_kept_only_in_the_last(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb\n{FOOTER}\n"),
        (2, f" \t{FOOTER.upper()}\r"),
        (3, f"{FOOTER}\nc\n{FOOTER}"),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        [(1, "a\nb\n", 5, 2), (2, "", 1, 1), (3, rows[2][1], 3, 0)]
    )


def test_keeps_short_lines_rare_lines_and_non_ascii_variants(spark):
    short_line = "é" * 19
    min_length_line = "🙂" * 20
    accented = [
        "Écoles de la ville de X",
        "écoles de la ville de X",
        "écoles de la ville de X ",
    ]
    retained = [
        f"{short_line}  \n{line}" + f"\n{FOOTER}" * 2 * (n < 2)
        for n, line in enumerate(accented)
    ]
    rows = [(n, f"{min_length_line}\n{text}") for n, text in enumerate(retained)]
    assert run_line_dedup(spark, rows) == Counter(
        [(0, retained[0], 5, 1), (1, retained[1], 5, 1), (2, rows[2][1], 3, 0)]
    )


def test_document_frequency_counts_distinct_non_null_ids(spark):
    rows = [(1, FOOTER), (1, FOOTER), (1, f"x\n{FOOTER}"), (2, FOOTER), (None, FOOTER)]
    assert not any(n_dropped for *_, n_dropped in run_line_dedup(spark, rows))
    expected = [
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, "x", 2, 1),
        (2, "", 1, 1),
        (None, "", 1, 1),
        (3, FOOTER, 1, 0),
    ]
    assert run_line_dedup(spark, [*rows, (3, FOOTER)]) == Counter(expected)


def test_handles_hot_key_and_very_long_text(spark):
    rows = [(n, f"own {n}\n{FOOTER}") for n in range(1, 1_000)] + [
        (0, f"{FOOTER}\nx\n" * 50_000)
    ]
    expected = [(n, f"own {n}", 2, 1) for n in range(1, 999)]
    assert run_line_dedup(spark, rows) == Counter(
        [*expected, (*rows[-2], 2, 0), (0, "x\n" * 50_000, 100_001, 50_000)]
    )


def test_preserves_edge_case_texts_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    assert remove_recurring_lines(docs).orderBy("doc_id").collect() == docs.collect()
    assert run_line_dedup(spark, [(1, None), (2, "")]) == Counter(
        [(1, None, 1, 0), (2, "", 1, 0)]
    )
    assert not run_line_dedup(spark, [])
