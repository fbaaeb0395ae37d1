"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_DIR,
    documents,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tillroll.llm import bpe
from tillroll.llm.words import WordEncoder

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
RANKS = str(TOKENIZER_DIR / RANK_FILES[0])


@cache
def codecs(name: str) -> tuple[bpe.Codec, tiktoken.Encoding]:
    ranks = bpe.parse_ranks((TOKENIZER_DIR / name).read_text())
    return bpe.Codec(ranks), build_tiktoken_encoding(ranks)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(name: str, texts: list[str | None]) -> None:
    codec, reference = codecs(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text or "") for text in texts]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("name", RANK_FILES)
def test_encoding_matches_tiktoken_for_edge_cases_and_long_pieces(name):
    long_pieces = [
        "a" * 20_001,
        "ab" * 9_000,
        " " * 3_000 + "x",
        "=" * 2_049,
        generate_text(4_000, 1).replace(" ", ""),
    ]
    assert_matches_tiktoken(
        name, [*EDGE_CASE_TEXTS, *long_pieces, generate_text(20_000, 2)]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(" \n\t\r\x1c\x85\xa0 　'stlea1é語🙂!.-", max_size=24), max_size=4)
)
def test_pretokenization_matches_tiktoken_for_whitespace_and_symbols(texts):
    assert_matches_tiktoken(RANK_FILES[0], texts)


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_for_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    encoder = bpe.BacktrackingEncoder(ranks)
    reference = build_tiktoken_encoding(ranks)
    for piece in (
        "".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)
    ):
        assert encoder.encode(piece.encode()) == reference.encode_ordinary(piece)


def test_word_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(WordEncoder, "MAX_BYTES", 0)
    for seed in range(3):
        assert_matches_tiktoken(RANK_FILES[0], [generate_text(200, seed)])


def test_round_trip_preserves_rows_and_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, "one"),
        (99, generate_text(400_000, 3)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = bpe.decode(
        bpe.encode(docs.withColumn("ids", F.lit("old")), RANKS), RANKS
    ).collect()
    assert [row[: len(docs.columns)] for row in result] == [
        tuple(row) for row in docs.collect()
    ]
    assert [row.ids for row in result] == [
        codecs(RANK_FILES[0])[1].encode_ordinary(text or "") for _, text in rows
    ]
    assert [row.decoded.decode() for row in result] == [text or "" for _, text in rows]


def test_empty_input_and_null_ids_produce_empty_output(spark):
    assert bpe.round_trip(documents(spark, []), RANKS).collect() == []
    assert (
        bpe.decode(create_df(spark, [(None,)], "ids array<int>"), RANKS).first().decoded
        == b""
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        codecs(RANK_FILES[0])[0].decode(pa.array([[60_000]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.parse_ranks("YQ== 0\n")
