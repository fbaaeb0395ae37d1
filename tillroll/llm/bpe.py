"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
running BPE on the pair's bytes alone yields the same two tokens. The encoder therefore never replays a text's merges.
It takes the longest Aho-Corasick match at each position and backtracks when adjacent tokens are incompatible.
Dead-end positions are never retried, so the work per byte is bounded by the length of the longest vocabulary token.

The vocabulary is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import math
import string
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillroll.llm.arrays import (
    build_string_array,
    flatten_strings,
    flatten_lists,
    with_computed_columns,
)
from tillroll.llm.tables import read_vocabulary
from tillroll.llm.words import WordEncoder, Words

# Pre-tokenization pattern published with the rank files. BPE is applied to each matched piece separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 2**19
NO_TOKEN = -1

# (token length, token rank, match for the longest token that is a proper prefix of this one)
type Match = tuple[int, int, Match | None]

# Possible UTF-8 lead bytes of a Unicode whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize `text` into an `ids` column, using a rank file with one base64 token and its rank per line.

    No special tokens are used and texts are never truncated. Null or empty text yields no ids. Rows are processed
    independently, so duplicate rows and nulls in other columns are preserved.
    """
    codec = _broadcast_codec(docs, ranks_path)
    return with_computed_columns(
        docs, "text", "ids array<int>", lambda texts: [codec.value.encode(texts)]
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. A null list yields empty bytes; an unknown id raises an error."""
    codec = _broadcast_codec(df, ranks_path)
    return with_computed_columns(
        df, "ids", "decoded binary", lambda ids: [codec.value.decode(ids)]
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Run `encode` followed by `decode`, using one Python worker per task instead of two."""
    codec = _broadcast_codec(docs, ranks_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)]

    return with_computed_columns(
        docs, "text", "ids array<int>, decoded binary", encode_and_decode
    )


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Ranks also serve as token ids."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in filter(None, map(str.split, content.splitlines()))
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary has a token for each of the 256 bytes"
        )
    return ranks


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Broadcast[Codec]:
    spark = df.sparkSession
    return spark.sparkContext.broadcast(
        Codec(parse_ranks(read_vocabulary(spark, ranks_path)))
    )


class Codec:
    """BPE encoder and decoder for Arrow batches. Lookup tables are built lazily on each worker."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, first splitting at safe boundaries: a word's leading space, or punctuation after a letter."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
        before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._encode_words(
            Words.of(
                build_string_array(data, boundaries),
                np.searchsorted(boundaries, offsets),
            )
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten_strings(tokens)
        return build_string_array(data, token_offsets[offsets], pa.binary())

    @cached_property
    def _encode_words(self) -> WordEncoder:
        encoder = BacktrackingEncoder(self._ranks)
        split = regex.compile(SPLIT_PATTERN).findall
        return WordEncoder(
            lambda word: [
                token
                for piece in split(word)
                for token in encoder.encode(piece.encode())
            ]
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )


class BacktrackingEncoder:
    """Encoder for one pre-tokenized piece. Bytes are decoded as Latin-1 because the automaton matches characters."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {
            NO_TOKEN: ""
        }
        self._automaton = ahocorasick.Automaton()
        matches: dict[str, Match] = {}
        for token in sorted(self._ranks, key=len):
            prefixes = (
                matches.get(token[:end]) for end in range(len(token) - 1, 0, -1)
            )
            matches[token] = (
                len(token),
                self._ranks[token],
                next(filter(None, prefixes), None),
            )
            self._automaton.add_word(token, matches[token])
        self._automaton.make_automaton()
        self._compatible: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self._pairs = 0

    def encode(self, data: bytes) -> list[int]:
        piece = data.decode("latin-1")
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Longest untried match starting at each position. None marks a dead end.
        candidates: list[Match | None] = [None] * len(piece)
        for last_pos, match in self._automaton.iter(piece):
            candidates[last_pos + 1 - match[0]] = match

        ids, pos, end = [NO_TOKEN], 0, len(piece)
        while pos < end:
            if candidates[pos] is None:
                pos -= len(self._tokens[ids.pop()])
                continue
            length, rank, candidates[pos] = candidates[pos]
            is_compatible = self._compatible[ids[-1]].get(rank)
            if is_compatible or is_compatible is None and self._learn(ids[-1], rank):
                ids.append(rank)
                pos += length
        return ids[1:]

    def _learn(self, left: int, right: int) -> bool:
        self._pairs += 1
        if self._pairs % PAIR_CACHE_SIZE == 0:
            self._compatible.clear()
        tokens = filter(None, (self._tokens[left], self._tokens[right]))
        is_compatible = self._compatible[left][right] = self._merges_into(*tokens)
        return is_compatible

    def _merges_into(self, *tokens: str) -> bool:
        """Return whether merging the tokens' bytes (lowest rank first, leftmost on ties) reproduces the tokens."""
        parts = list("".join(tokens))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return tuple(parts) == tokens
