"""Test Kneser-Ney probabilities and toxicity scoring on held-out documents. The insults are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tillroll.llm.kneser_ney import TwoClassKneserNey
from tillroll.llm.toxicity import fit_toxicity

INSULTS = ["grobnik", "snarfle", "blighter", "dunderhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document_text(doc_id: int) -> str:
    """Generate deterministic text, inserting insults to make every fifth document toxic."""
    rng = random.Random(doc_id)
    words = generate_text(60 + doc_id % 90, doc_id).split()
    for _ in range(3 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(n, f"{make_document_text(5)} harmless") for n in range(1_000, 1_100)]
    docs_df = documents(
        spark,
        [
            *((n, make_document_text(n)) for n in (0, *range(400))),
            *duplicates,
            (None, "ka"),
            (400, None),
        ],
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(401)),
        *((n, 1) for n, _ in duplicates),
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )


def test_probabilities_match_hand_computed_values():
    # Class 0 contains bigram 0-1 three times and 1-1 once; class 1 contains 0-2 twice.
    kneser_ney = TwoClassKneserNey(
        3, np.array([4, 1, 2]), np.array([[1, 3, 0], [0, 0, 2]])
    )
    shared_probs = np.array([1, 3, 2]) / 6
    non_toxic_probs = np.array([0, 1.25 / 2, 0]) + 0.75 / 2 * shared_probs
    toxic_probs = np.array([0, 0, 0.25]) + 0.75 * shared_probs
    actual = kneser_ney.probabilities(np.arange(9)).reshape(2, 3, 3)
    assert actual[0, 0] == pytest.approx([0, 2.25 / 3, 0] + 0.75 / 3 * non_toxic_probs)
    assert actual[1, 0] == pytest.approx([0, 0, 1.25 / 2] + 0.75 / 2 * toxic_probs)
    assert actual[1, 1] == pytest.approx(toxic_probs)
    assert actual.sum(axis=2) == pytest.approx(np.ones((2, 3)))


def test_classifies_held_out_documents(spark, model):
    scored = model.score(
        documents(spark, ((n, make_document_text(n)) for n in range(500, 800)))
    ).collect()
    assert [row.score >= 0.3 for row in scored] == [
        row.doc_id % 5 == 0 for row in scored
    ]


def test_matches_unseen_inflections_by_stem_and_ignores_training_duplicates(
    spark, model
):
    base_text = generate_text(60, 1)
    texts = [
        base_text,
        f"{base_text} harmless harmless",
        f"“Dunderhead!” {base_text} GROBNIK",
        f"snarfled {base_text} grobniks",
    ]
    scored = model.score(documents(spark, enumerate(texts))).collect()
    base_ratio, duplicate_ratio, uppercase_ratio, inflected_ratio = (
        row.log_ratio for row in scored
    )
    assert duplicate_ratio == pytest.approx(base_ratio, abs=0.005)
    assert base_ratio < inflected_ratio and base_ratio < 0 < uppercase_ratio


def test_score_preserves_columns_for_edge_case_duplicate_and_long_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, generate_text(400_000, 1)),
        (None, make_document_text(505)),
        (7, make_document_text(505)),
        (7, make_document_text(505)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored = model.score(docs_df).collect()
    assert [row[:-2] for row in scored] == [tuple(row) for row in docs_df.collect()]
    assert [row[-2:] for row in scored[:5]] == [(None, 0.0)] * 5
    assert (
        scored[-4].score
        < 0.3
        < scored[-3].score
        == scored[-2].score
        == scored[-1].score
        <= 1
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 4), ([(n, 0) for n in range(6)], 1 / 10)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = documents(spark, ((n, make_document_text(n)) for n in range(6)))
    scores = [
        row.score
        for row in fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    ]
    assert scores == pytest.approx([share] * 6)
