"""Test corpus queries on the sample tables against reference SQL, tokenizer libraries and labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.llm.test_bpe import codecs
from tests.llm.test_embedding_dedup import generate_clustered_vectors
from tests.llm.test_quality import measured
from tests.llm.test_token_shards import WORD_BPE, expected_ids
from tillroll.llm import queries
from tillroll.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_reference_query(query: str, data_dir, table_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return sorted(connection.sql(query).fetchall())


def test_bpe_round_trip(spark, sample_dir, docs):
    encoded = [
        codecs(queries.BYTE_RANKS)[1].encode_ordinary(doc["text"]) for doc in docs
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == [
        (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in zip(docs, encoded)
    ]


def test_license_matches(spark, sample_dir, docs):
    markers = {
        "Apache L": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU G": "GPL-3.0-only",
        "MIT L": "MIT",
    }
    markers["All rights"] = "LicenseRef-All-Rights-Reserved"
    expected = [
        ",".join(
            sorted(name for marker, name in markers.items() if marker in doc["text"])
        )
        for doc in docs
    ]
    actual = [
        row.license_ids
        for row in sorted(queries.license_matches(spark, sample_dir).collect())
    ]
    assert any(expected)
    for doc, actual_licenses, expected_licenses in zip(
        docs, actual, expected, strict=True
    ):
        assert (
            actual_licenses == expected_licenses
            or not expected_licenses
            and re.search("(?i)licens|rights", doc["text"])
        )


def test_recurring_lines(spark, sample_dir):
    expected = run_reference_query(queries.RECURRING_LINES_SQL, sample_dir, "documents")
    assert sorted(queries.recurring_lines(spark, sample_dir).collect()) == expected


def test_token_shard_index(spark, sample_dir, docs):
    encoded = expected_ids(WORD_BPE, [doc["text"] for doc in docs], 1)
    offsets = np.cumsum([0, *map(len, encoded)])
    assert sorted(queries.token_shard_index(spark, sample_dir).collect()) == [
        (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]


def test_toxicity_scores_beat_baseline_without_label_leakage(
    spark, sample_dir, docs, labels, tmp_path
):
    scored = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert [row.held_out for row in scored] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in scored
    ]
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in labels
    }
    confusion_matrix = Counter(
        (predicted, labels[doc_id]["toxic"]) for doc_id, predicted in held_out.items()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (doc_id in held_out)}
        for doc_id, row in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    rescored = sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )


def test_secret_spans(spark, sample_dir, docs):
    actual = sorted(queries.secret_spans(spark, sample_dir).collect())
    assert any(row.n_assign for row in actual)
    for doc, row in zip(docs, actual, strict=True):
        assert row.n_hex == sum(
            len(match) >= 24 for match in re.findall("[0-9a-f]+", doc["text"])
        )
        assert bool(row.spans) == bool(re.search("[0-9a-fA-F]{24}|AKIA", doc["text"]))
        assert row.base_sha256 == sha256(
            ",".join(span for span in row.spans.split(",") if "random" not in span)
        )


def test_near_duplicate_groups(spark, sample_dir):
    expected = run_reference_query(
        queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir, "documents"
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )


def test_near_vector_groups(spark, tmp_path):
    vectors = {
        "vec_id": range(300),
        "embedding": list(generate_clustered_vectors(300, 64, 1).astype("f4")),
        "label": [0, 1, None] * 100,
    }
    pq.write_table(pa.table(vectors), tmp_path / "embeddings.parquet")
    expected = run_reference_query(
        queries.NEAR_VECTOR_GROUPS_SQL, tmp_path, "embeddings"
    )
    assert (
        sorted(queries.near_vector_groups(spark, str(tmp_path)).collect()) == expected
    )


def test_quality_verdicts_match_labels(spark, sample_dir, docs, labels):
    verdicts = sorted(queries.quality_verdicts(spark, sample_dir).collect())
    assert [row[1:6] for row in verdicts] == [measured(doc["text"]) for doc in docs]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in verdicts
    )
    assert not any(row.kept and row.base_failed for row in verdicts)
    eval_rows = [row for row in verdicts if row.doc_id in labels and row.n_words >= 50]
    assert (
        np.mean([row.kept == labels[row.doc_id]["quality"] for row in eval_rows]) > 0.98
    )


def test_cli_writes_report(spark, sample_dir, docs, tmp_path):
    main(
        ["quality_verdicts", "--data", sample_dir, "--out", str(tmp_path / "verdicts")]
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(docs)
