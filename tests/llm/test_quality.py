"""Tests for the quality ledger on synthetic low-quality text.

Metrics are checked against a pure Python reference, and policies and ablations against hand-computed results.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import quality

CLEAN_TEXT = generate_text(50, 1)
SINGLE_FAILURE_TEXTS = {
    "too_few_words": generate_text(49, 1),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "too_many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT
    + "".join(f"\nhome\n{word}\nback" for word in generate_text(6, 2).split()),
    "words_too_short": " ".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=60)
    ),
    "words_too_long": " ".join(word * 8 for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "too_few_letters": " ".join(map(str, range(1_000, 1_060))),
}


def measured(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    pieces = ["a ", "b ", "A\t", "a\n", "\n", " \n", "🙂# ", "<|> ", "a "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=n % 40)) for n in range(400)),
        "a a a a",
        "ab c d a bc d",
    ]
    texts += [generate_text(300_000, 3), "spam " * 100_000]
    ledger = quality.build_ledger(documents(spark, enumerate(texts)))
    metrics = ledger.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, metrics)) == list(map(measured, texts))


def test_each_rule_sets_its_bit_and_policies_use_stored_bitmask(spark, tmp_path):
    docs = documents(spark, enumerate([CLEAN_TEXT, *SINGLE_FAILURE_TEXTS.values()]))
    ledger = quality.write_ledger(docs, str(tmp_path / "ledger")).orderBy("doc_id")
    assert [row.failures for row in ledger.collect()] == [
        0,
        *(quality.RULE_BITS[rule] for rule in SINGLE_FAILURE_TEXTS),
    ]
    for policy, rejected_ids in (
        (quality.BASE_POLICY, [1, 2]),
        (quality.STANDARD_POLICY, list(range(1, 9))),
    ):
        result = quality.apply_policy(ledger, policy).collect()
        assert [(row.doc_id, row.policy) for row in result if not row.kept] == [
            (n, policy.version) for n in rejected_ids
        ]


def test_ablations_report_marginal_impact_of_each_rule(spark):
    ledger = create_df(
        spark,
        [(0, 100), (1, 10), (1, 20), (3, 30), (5, 40), (4, 50)],
        "failures long, n_words long",
    )
    report = {
        (row.policy, row.rule): row[2:]
        for row in quality.compute_ablations(ledger).collect()
    }
    assert report["v1", "too_few_words"] == (4, 3, 70, 0)
    assert report["v2", "too_few_words"] == (4, 2, 30, 0)
    assert report["v2", "repeated_phrases"] == (
        1,
        0,
        0,
        quality.RULE_BITS["too_few_words"],
    )
    assert report["v2", "too_many_symbols"] == (2, 1, 50, 0)
    assert report["v2", "shouting"] == (0, 0, 0, None)


def test_accepted_preserves_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (None, CLEAN_TEXT),
                (1, CLEAN_TEXT),
                (1, CLEAN_TEXT),
                *enumerate(EDGE_CASE_TEXTS),
            ],
        )
    )
    assert quality.accepted(docs).collect() == docs.collect()[:3]
    assert quality.accepted(documents(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [quality.build_ledger, quality.accepted])
def test_plan_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, sample_dir, operator
):
    result = operator(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("[#*$%&|<>]") == 1
