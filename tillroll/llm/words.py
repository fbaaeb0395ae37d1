"""Split batches of texts into words and shingles. Python processes each distinct word once; the rest is vectorized."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import (
    build_list_array,
    build_string_array,
    lengths_to_offsets,
    flatten_strings,
    offsets_to_parent_indices,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. `codes` index `distinct`, and text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def split(texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return Words.of(
            tokens.filter(is_word),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @staticmethod
    def of(words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return Words(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
            offsets,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every `width`-word shingle in order, along with the per-text offsets.

        A text shorter than `width` yields one shingle of all its words, and a text with no words yields none.
        """
        word_hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(word.encode()) for word in self.distinct),
            np.uint64,
        )
        lengths, padding = np.diff(self.bounds), width - 1
        # Zero-pad each text so that a short text's shingle does not overlap the next text.
        padded = np.zeros(len(self.codes) + padding * len(lengths), np.uint64)
        padded[
            np.arange(len(self.codes))
            + padding * offsets_to_parent_indices(self.bounds)
        ] = word_hashes[self.codes]
        window_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for position in range(width):
            window_hashes += padded[position : position + len(window_hashes)]
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes ^= window_hashes >> np.uint64(29)
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        offsets = lengths_to_offsets(counts)
        return (
            window_hashes[
                np.arange(offsets[-1])
                + np.repeat(
                    (lengths_to_offsets(lengths + padding) - offsets)[:-1], counts
                )
            ],
            offsets,
        )


def ascii_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of the ASCII-lowercased texts, along with the per-text offsets."""
    return Words.split(pc.ascii_lower(texts)).shingles(width)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each punctuation mark with a space, preserving code point positions."""
    content, offsets = flatten_strings(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    return build_string_array(
        content.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets
    )


class WordEncoder:
    """Converts words to token ids with `encode` and stores the results in a size-bounded cache.

    Most new words never recur, so they stay in a separate tier until seen again and cannot evict common words.
    """

    MAX_BYTES = 128 * 2**20
    ENTRY_BYTES = 130

    def __init__(self, encode: Callable[[str], Iterable[int]]) -> None:
        self._encode = encode
        self._common: dict[str, bytes] = {}
        self._new: dict[str, bytes] = {}
        self._common_bytes = self._all_bytes = 0

    def __call__(self, words: Words) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        if self._all_bytes > self.MAX_BYTES:
            self._new, self._all_bytes = {}, self._common_bytes
            if self._common_bytes > 0.75 * self.MAX_BYTES:
                self._new, self._common, self._common_bytes = self._common, {}, 0
        lookups = zip(words.distinct, map(self._common.get, words.distinct))
        encoded = pa.array(
            [self._learn(word) if ids is None else ids for word, ids in lookups],
            pa.large_binary(),
        )
        content, byte_offsets = flatten_strings(encoded.take(words.codes))
        return build_list_array(content.view(np.int32), byte_offsets[words.bounds] // 4)

    def _learn(self, word: str) -> bytes:
        if (ids := self._new.pop(word, None)) is None:
            ids = self._new[word] = array("i", self._encode(word)).tobytes()
            self._all_bytes += self.ENTRY_BYTES + len(word) + len(ids)
        else:
            self._common[word] = ids
            self._common_bytes += self.ENTRY_BYTES + len(word) + len(ids)
        return ids
