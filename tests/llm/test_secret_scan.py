"""Test secret scanning. All keys, tokens and passwords here are fake and grant no access."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tillroll.llm.secret_scan import (
    fit_scanner,
    generate_training_samples,
    redact_secrets,
)

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00MADEUP00"
RANDOM_TOKEN = "q7ZxK2mB9vLp4WcT8nRj3YfH"


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [
        *((n, generate_text(300, n)) for n in range(100)),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ka lo mi"),
    ]
    return fit_scanner(
        generate_training_samples(with_conflicting_columns(documents(spark, rows)))
    )


def find_secrets(scanner, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scanner.spans(pa.array(["é" * 9, text]))[1]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 {"API_Key" :  "abc.de"}', [("assign", 'API_Key" :  "abc.de')]),
        ("password=abcde", []),
        ("secret=token: abcdefg", []),
        ("toKen=abcdefg paſſwd=abcdefg token\t=abcdefg", []),
        (f"é {HEX} {HEX[1:]}", [("hex", HEX)]),
        (f"token={HEX}", [("assign", f"token={HEX}"), ("hex", HEX)]),
        (f"({FAKE_ACCESS_KEY}) AKIAAAAAAAAAAAAAAAA", [("access", FAKE_ACCESS_KEY)]),
        (
            f"日本 {RANDOM_TOKEN}, passwd: {RANDOM_TOKEN}",
            [("random", RANDOM_TOKEN), ("assign", f"passwd: {RANDOM_TOKEN}")],
        ),
    ],
)
def test_combines_pattern_matches_with_model_detections(scanner, text, expected):
    assert find_secrets(scanner, text) == expected


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_letters + "+/", "ABCDEF"]
)
def test_detects_held_out_random_strings(scanner, letters):
    rng = random.Random(1)
    keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(500)]
    assert sum(map(bool, scanner.spans(pa.array(keys)))) >= 490


def test_ignores_held_out_identifiers_numbers_and_foreign_words(scanner):
    identifiers = [
        generate_text(5, seed).title().replace(" ", separator)
        for seed in range(500, 800)
        for separator in ("", "_")
    ]
    non_secrets = [
        "getElementsByTagName",
        "MAX_CONNECTION_POOL_SIZE",
        "Donaudampfschifffahrt",
        "usr/local/share/fonts",
    ]
    texts = [*identifiers, *non_secrets, "4000123456789010", "-" * 80, "=" * 80]
    assert [
        text for text, spans in zip(texts, scanner.spans(pa.array(texts))) if spans
    ] == []


def test_matches_do_not_cross_document_boundaries(scanner):
    assert scanner.spans(pa.array([RANDOM_TOKEN[:12], RANDOM_TOKEN[12:]])) == [[], []]


def test_scan_preserves_columns_for_edge_case_duplicate_and_long_rows(spark, scanner):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, HEX),
        (7, RANDOM_TOKEN),
        (7, RANDOM_TOKEN),
        (8, f"{generate_text(400_000, 1)} {RANDOM_TOKEN}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result = scanner.scan(docs_df).collect()
    assert [row[:-1] for row in result] == [tuple(row) for row in docs_df.collect()]
    assert [len(row.secrets) for row in result] == [0] * len(EDGE_CASE_TEXTS) + [1] * 4
    assert scanner.scan(documents(spark, [])).collect() == []


def test_untrained_scanner_detects_only_known_patterns(spark):
    untrained = fit_scanner(
        create_df(
            spark, [(None, True), ("abc", None)], "string string, is_random boolean"
        )
    )
    assert find_secrets(untrained, f"{RANDOM_TOKEN} {HEX}") == [("hex", HEX)]


def test_redaction_merges_overlapping_spans(spark, scanner):
    scanned_df = scanner.scan(
        documents(
            spark,
            enumerate(
                [f"é token={HEX} and {RANDOM_TOKEN}.", RANDOM_TOKEN, "clean", None]
            ),
        )
    )
    redacted_rows = scanned_df.select(
        redact_secrets(F.col("text"), F.col("secrets"), "*")
    ).collect()
    assert [text for (text,) in redacted_rows] == ["é * and *.", "*", "clean", None]
