"""Test token shard file layout and exact round trips against the tokenizers library."""

from __future__ import annotations

import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_DIR,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.token_shards import (
    ShardLayout,
    Shard,
    read_token_documents,
    write_shards,
)

WORD_BPE = str(TOKENIZER_DIR / "word_bpe_49k.json")
BYTE_BPE = str(TOKENIZER_DIR / "byte_bpe_50k.json")
LATIN_WORDS = " ".join(
    f"{char} A{char}b{char}, {char}x?! x{char}" for char in map(chr, range(33, 256))
)


def expected_ids(
    tokenizer_path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def read_token_ids(spark, shard_dir) -> list[tuple]:
    rows = read_token_documents(spark, str(shard_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize(
    ("path", "by_word", "end_id"), [(WORD_BPE, True, 1), (BYTE_BPE, False, 70_000)]
)
def test_round_trip_matches_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, path, by_word, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(340_000, 1),
        '"quoted" ""',
        LATIN_WORDS,
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [
        *zip(range(-3, 10**6, 7), texts),
        (10**12, "twice"),
        (10**12, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    layout = ShardLayout(end_id, sequence_length=16, shard_tokens=100)
    assert (
        write_shards(
            docs_df, str(tmp_path / "my shards"), path, layout, by_word
        ).count()
        > 1
    )
    doc_ids, texts = zip(*rows)
    assert read_token_ids(spark, tmp_path / "my shards") == list(
        zip(doc_ids, expected_ids(path, texts, end_id))
    )


def test_sequences_and_masks_support_zero_copy_random_access(spark, tmp_path):
    texts = [generate_text(900, 1), generate_text(701, 2)]
    shard_dir = tmp_path / "shards"
    layout = ShardLayout(end_id=1, pad_id=9, sequence_length=7)
    (shard_info,) = write_shards(
        documents(spark, enumerate(texts)),
        str(shard_dir),
        WORD_BPE,
        layout,
        by_word=True,
    ).collect()
    token_ids = sum(expected_ids(WORD_BPE, texts, 1), [])
    padding = -len(token_ids) % 7

    allocated_before = pa.total_allocated_bytes()
    shard = Shard(str(shard_dir / shard_info.file))
    sequences = [shard.sequence(index) for index in reversed(range(len(shard)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (shard_info.n_documents, shard_info.n_tokens, shard_info.n_sequences) == (
        2,
        len(token_ids),
        len(sequences),
    )
    assert (
        sum((ids.to_pylist() for ids, _ in sequences), []) == token_ids + [9] * padding
    )
    assert (
        sum((mask.to_pylist() for _, mask in sequences), [])
        == [True] * len(token_ids) + [False] * padding
    )


def test_ignores_orphaned_shards_and_rejects_existing_output(spark, tmp_path):
    docs_df = documents(spark, [(1, "ka")])
    shard_dir = tmp_path / "shards"
    (shard_info,) = write_shards(
        docs_df, str(shard_dir), WORD_BPE, ShardLayout(end_id=1)
    ).collect()
    shutil.copy(
        shard_dir / shard_info.file, shard_dir / "shard-0000000-00000-999999.arrow"
    )
    assert [doc_id for doc_id, _ in read_token_ids(spark, shard_dir)] == [1]
    with pytest.raises(FileExistsError):
        write_shards(docs_df, str(shard_dir), WORD_BPE, ShardLayout(end_id=1))


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []),
            str(tmp_path / "shards"),
            WORD_BPE,
            ShardLayout(end_id=1),
        ).collect()
        == []
    )
    assert read_token_ids(spark, tmp_path / "shards") == []
