"""Stage-by-stage tests of the corpus pipeline on synthetic documents with injected quality issues."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_bpe import codecs
from tillroll.llm.queries import BYTE_RANKS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our news"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: generate_text(100, n) for n in range(60)}
    texts = [
        *((n, f"{text}\n{FOOTER}" if n < 3 else text) for n, text in clean.items()),
        *(
            (60, clean[10].upper()),
            (61, replace_words(clean[11], [50], 0)),
            (12, clean[12]),
            (None, generate_text(100, 99)),
        ),
        *enumerate(EDGE_CASE_TEXTS, 70),
    ]
    rows = [
        (n, text, None, "rare" if n in range(5) else None, None) for n, text in texts
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, [*rows, (90, generate_text(100_000, 90), "en", "long", 0)], SCHEMA
        )
    )
    stage_outputs, current_df = [], docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        stage(spark, current_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        current_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(current_df.collect())
    accepted, line_deduped, near_deduped, mixed, encoded = stage_outputs

    def count_doc_ids(stage_rows) -> Counter:
        return Counter(row.doc_id for row in stage_rows)

    assert (
        count_doc_ids(accepted)
        == count_doc_ids(line_deduped)
        == Counter([*clean, 61, 12, None, 90])
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [2]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_doc_ids(near_deduped) == Counter([*clean, None, 90])
    assert count_doc_ids(mixed) == Counter([*clean, None] * 3 + [90])
    reference = codecs(BYTE_RANKS)[1]
    expected = Counter(
        (row.doc_id, *reference.encode_ordinary(row.text)) for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "training_order",
        "ids",
        "n_tokens",
    ]
    assert result.collect() == []
