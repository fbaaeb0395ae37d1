"""Store token ids as Arrow shards of fixed-length sequences that a trainer can memory-map for random access.

A shard is an Arrow IPC file: a stream of record batches indexed by a footer. Every batch except the last has
`SEQUENCES_PER_BATCH` rows, so a sequence can be located by integer division. The columns are:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- `mask`: a fixed-size list of booleans, false for the padding in a shard's last sequence;
- `doc_ids` and `doc_offsets`: the documents that start in the sequence, and their start offsets.

Documents can span sequences but not shards. The `manifest` Parquet table lists the shards in order. It is written last
and references only files from successful tasks, so a lost executor leaves at worst an orphaned file that is never
read. Executors access the directory through pyarrow filesystems: a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    SLICE_LENGTH,
    build_list_array,
    build_string_array,
    flatten_lists,
    offsets_to_parent_indices,
    split_into_slices,
)
from tillroll.llm.tables import read_vocabulary
from tillroll.llm.words import WordEncoder, Words
from tillroll.operators.frames import get_shuffle_partitions
from tillroll.operators.ranking import (
    AssociativeAggregate,
    ascending_nulls_last,
    add_prefix_aggregates,
)
from tillroll.paths import SharedPath
from tillroll.scratch import materialize
from tillroll.shipping import ship_package

SEQUENCES_PER_BATCH = 256

_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!,.:;?]*)")
_SHARD_STATS_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"
_MANIFEST_SCHEMA = f"{_SHARD_STATS_SCHEMA}, start long, first_sequence long"


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings. `end_id` ends each document, `pad_id` pads the last sequence and `shard_tokens` is the target size."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    shard_tokens: int = 2**26


@dataclass(frozen=True)
class TokenizedDocuments:
    """The concatenated token ids of a chunk of documents, with per-document offsets in `bounds`."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def write_shards(
    docs: DataFrame,
    shard_dir: str,
    tokenizer_path: str,
    layout: ShardLayout,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full `text`, write the ids in `doc_id` order to a new `shard_dir`, and return the manifest.

    `tokenizer_path` points to a `tokenizers` library file. The end id is the only special token added. `by_word` produces
    the same ids several times faster, but only if the tokenizer drops whitespace and treats each run of letters as one
    pre-token regardless of context.

    A null or empty text yields only the end id, and a long one spans multiple sequences. Rows with a duplicate `doc_id`
    are all written in a deterministic order, and null ids sort last. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    output_path = SharedPath(spark, shard_dir)
    if output_path.exists():
        raise FileExistsError(f"shards are written to a new folder: {shard_dir}")
    encoder = spark.sparkContext.broadcast(
        TextEncoder(read_vocabulary(spark, tokenizer_path), layout, by_word)
    )
    output_path.make_folder()
    location = output_path.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoded = (
            encoder.value.encode(batch[row_slice])
            for batch in batches
            for row_slice in split_into_slices(batch["text"])
        )
        for shard_number, chunks in groupby(
            _assign_shard_numbers(encoded, layout.shard_tokens), itemgetter(0)
        ):
            file_name = f"shard-{task.partitionId():07}-{shard_number:05}-{task.taskAttemptId()}.arrow"
            counts = _write_shard(
                f"{location}/{file_name}",
                map(itemgetter(1), chunks),
                layout,
                encoder.value.id_type,
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.xxhash64("text").alias("tie"),
    )
    shard_stats = materialize(
        keyed_docs.orderBy(*ascending_nulls_last("doc_id", "tie")).mapInArrow(
            write_partition, _SHARD_STATS_SCHEMA
        ),
        "shards",
    ).frame
    totals = {
        "start": AssociativeAggregate.total(F.col("n_tokens")),
        "first_sequence": AssociativeAggregate.total(F.col("n_sequences")),
    }
    add_prefix_aggregates(shard_stats, ascending_nulls_last("file"), **totals).fillna(
        0
    ).write.parquet(f"{location}/manifest")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the manifest: each shard's `file`, counts, and global token (`start`) and sequence (`first_sequence`) offsets."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{shard_dir}/manifest")


def read_token_documents(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens`, and `ids` including the end id.

    `ids` is a binary column of little-endian uint32 values. Decode it with `numpy.frombuffer(ids, "<u4")`.
    """
    ship_package(spark)
    location = SharedPath(spark, shard_dir).qualified()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            for chunk in Shard(f"{location}/{entry['file']}").documents():
                ids = build_string_array(
                    chunk.ids.astype("<u4"), 4 * chunk.bounds, pa.binary()
                )
                columns = [
                    chunk.doc_ids,
                    start + chunk.bounds[:-1],
                    np.diff(chunk.bounds),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(chunk.ids)

    manifest = read_manifest(spark, location)
    shard_files = manifest.repartitionByRange(get_shuffle_partitions(manifest), "file")
    return shard_files.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Reads one shard file in a trainer or Spark task. Files on a mounted disk are memory-mapped for zero-copy access."""

    def __init__(self, path: str) -> None:
        filesystem, fs_path = _resolve_filesystem(path)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(fs_path))

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * SEQUENCES_PER_BATCH + len(
            self._reader.get_batch(last_index)
        )

    def sequence(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and mask of one sequence as views into the file."""
        batch_index, row_index = divmod(index, SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row_index].values, batch["mask"][row_index].values

    def documents(self) -> Iterator[TokenizedDocuments]:
        """Yield all documents in order, in chunks with a bounded number of tokens."""
        table = self._reader.read_all()
        ids = pc.list_flatten(table["input_ids"])
        doc_ids = pc.list_flatten(table["doc_ids"]).combine_chunks()
        doc_offsets, list_offsets = flatten_lists(table["doc_offsets"])
        starts = (
            offsets_to_parent_indices(list_offsets) * table["input_ids"].type.list_size
            + doc_offsets
        )
        offsets = np.append(starts, pc.sum(pc.list_flatten(table["mask"])).as_py())
        split_indices = np.flatnonzero(np.diff(starts // SLICE_LENGTH, prepend=-1))
        for start, end in pairwise([*split_indices, len(starts)]):
            chunk_offsets = offsets[start : end + 1]
            yield TokenizedDocuments(
                doc_ids[start:end],
                ids[chunk_offsets[0] : chunk_offsets[-1]].to_numpy(),
                chunk_offsets - chunk_offsets[0],
            )


class TextEncoder:
    """Tokenizes record batches. The tokenizer is loaded lazily on each worker."""

    def __init__(self, tokenizer_json: str, layout: ShardLayout, by_word: bool) -> None:
        self._definition = tokenizer_json
        self._layout = layout
        self._by_word = by_word

    def encode(self, batch: pa.RecordBatch) -> TokenizedDocuments:
        ids, offsets = flatten_lists(self._encode_texts(batch["text"].fill_null("")))
        terminated_ids = np.insert(
            ids.astype(self.id_type), offsets[1:], self._layout.end_id
        )
        return TokenizedDocuments(
            batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
        )

    @cached_property
    def id_type(self) -> np.dtype:
        max_id = max(
            *self._tokenizer.get_vocab().values(),
            self._layout.end_id,
            self._layout.pad_id,
        )
        return np.dtype(np.uint16 if max_id < 2**16 else np.uint32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode_texts(self) -> Callable[[pa.Array], pa.ListArray]:
        if self._by_word:
            encode_words = WordEncoder(_make_word_encoder(self._tokenizer))
            return lambda texts: encode_words(Words.split(texts))
        encode = partial(_encode_text, self._tokenizer)
        return lambda texts: pa.array(
            map(encode, texts.to_pylist()), pa.list_(pa.int32())
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a single-word encoder. Preprocessing dominates the cost of a call, so plain words go directly to the model.

    They are normalized with a per-character lookup table built from the tokenizer's own normalizer and pre-tokenizer.
    """

    def preprocess(letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    char_map = {
        code_point: preprocess(chr(code_point))
        for code_point in range(256)
        if _PLAIN_WORD.fullmatch(chr(code_point))
    }
    tokenize = tokenizer.model.tokenize
    encode_punctuation = lru_cache(partial(_encode_text, tokenizer))

    def encode(word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return _encode_text(tokenizer, word)
        return [
            token.id for token in tokenize(match[1].translate(char_map))
        ] + encode_punctuation(match[2])

    return encode


def _assign_shard_numbers(
    chunks: Iterable[TokenizedDocuments], shard_tokens: int
) -> Iterator[tuple[int, TokenizedDocuments]]:
    shard_number = n_tokens = 0
    for chunk in chunks:
        yield shard_number, chunk
        n_tokens += len(chunk.ids)
        if n_tokens >= shard_tokens:
            shard_number, n_tokens = shard_number + 1, 0


def _write_shard(
    path: str,
    chunks: Iterable[TokenizedDocuments],
    layout: ShardLayout,
    id_type: np.dtype,
) -> dict[str, int]:
    """Stream the chunks to one shard file and return its counts. Only the ids of an incomplete batch are buffered."""
    seq_len = layout.sequence_length
    batch_tokens = SEQUENCES_PER_BATCH * seq_len
    ids = np.empty(0, id_type)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    n_documents = n_tokens = 0
    filesystem, fs_path = _resolve_filesystem(path)
    schema = _build_record_batch(ids, starts, doc_ids, layout).schema
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for chunk in chunks:
            n_documents, n_tokens = n_documents + len(chunk.doc_ids), n_tokens + len(
                chunk.ids
            )
            starts = np.concatenate([starts, len(ids) + chunk.bounds[:-1]])
            ids, doc_ids = np.concatenate([ids, chunk.ids]), pa.concat_arrays(
                [doc_ids, chunk.doc_ids]
            )
            while len(ids) >= batch_tokens:
                split_index = np.searchsorted(starts, batch_tokens)
                writer.write_batch(
                    _build_record_batch(
                        ids[:batch_tokens],
                        starts[:split_index],
                        doc_ids[:split_index],
                        layout,
                    )
                )
                ids, starts, doc_ids = (
                    ids[batch_tokens:],
                    starts[split_index:] - batch_tokens,
                    doc_ids[split_index:],
                )
        if len(ids):
            writer.write_batch(_build_record_batch(ids, starts, doc_ids, layout))
    return {
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_sequences": -(-n_tokens // seq_len),
    }


def _build_record_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, layout: ShardLayout
) -> pa.RecordBatch:
    """Pack token ids into a record batch of padded sequences. `starts` holds each document's start offset in `ids`."""
    seq_len = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=layout.pad_id)
    list_offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), seq_len
            ),
            "doc_ids": build_list_array(doc_ids, list_offsets),
            "doc_offsets": build_list_array(
                (starts % seq_len).astype(np.int32), list_offsets
            ),
        }
    )


def _resolve_filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a pyarrow filesystem and the path within it."""
    if path.startswith(("file:", "/")) or "://" not in path:
        return pa.fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
