"""Detect credentials in text using known regex patterns and a randomness score.

Two character-level Markov models are trained on labelled strings: one on random strings and one on ordinary
identifiers. A long run of `ALPHABET` characters is reported if it is much more likely under the first model than the
second. The models have a fixed size and are broadcast, so scanning requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    offsets_to_parent_indices,
    split_into_slices,
    with_computed_columns,
)
from tillroll.shipping import ship_package

# Regex patterns for known secret kinds. An assignment counts only if its value (capture group 2) is long enough.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")
MIN_ASSIGNED_LENGTH = 6

MIN_RANDOM_LENGTH = 16
MIN_LOG_RATIO = 12.0
MIN_LOG_RATIO_PER_CHARACTER = 0.4
MAX_SAMPLE_DOCUMENTS = 1_000
SMOOTHING = 20.0

# Characters used in keys and identifiers, by class. Symbol 0 encodes all others, so it also marks the start of a run.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "=",
    "-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
NUM_SYMBOLS = len(ALPHABET) + 1

_BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in SECRET_PATTERNS.items()
}
_COMBINED_PATTERN = "|".join(f"(?:{pattern})" for pattern in SECRET_PATTERNS.values())
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector that combines regex patterns with character trigram models.

    `log_ratios` holds the log-likelihood ratio (random vs. ordinary) of each trigram's last symbol given the first two.
    """

    log_ratios: np.ndarray

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan each row's full `text` and add `secrets`: spans with a `kind`, and `start` and `end` in code points.

        Spans are sorted by start, then in `SECRET_KINDS` order. Spans of the same kind do not overlap. Secrets detected
        only by the models have the kind 'random'. Null or empty text has no secrets. Rows are processed independently,
        so duplicate rows and nulls in other columns pass through.
        """
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(self)
        schema = "secrets array<struct<kind string, start long, end long>>"
        return with_computed_columns(
            docs,
            "text",
            schema,
            lambda texts: [pa.array(broadcast_scanner.value.spans(texts), _SPANS_TYPE)],
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text. Only texts that match a vectorised prefilter are read in Python."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _COMBINED_PATTERN)
        ).to_pylist():
            spans_by_row[row] = list(_find_pattern_spans(texts[row].as_py()))
        for row, starts, ends in self._random_spans(texts):
            max_end_by_start = np.zeros(ends[-1] + 1, np.int64)
            for _, start, end in (
                span for span in spans_by_row[row] if span[1] < ends[-1]
            ):
                max_end_by_start[start] = max(max_end_by_start[start], end)
            is_new = np.maximum.accumulate(max_end_by_start)[starts] < ends
            spans_by_row[row] += [
                ("random", *span)
                for span in zip(starts[is_new].tolist(), ends[is_new].tolist())
            ]
        return [
            sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
            for spans in spans_by_row
        ]

    def _random_spans(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(row, starts, ends)` for each row with runs classified as random. Offsets are in code points."""
        data, offsets = flatten_strings(texts)
        starts, lengths, trigrams = _find_candidate_runs(
            data, offsets, MIN_RANDOM_LENGTH
        )
        scores = np.bincount(
            offsets_to_parent_indices(lengths_to_offsets(lengths)),
            self.log_ratios[trigrams],
            len(starts),
        )
        is_random = scores >= np.maximum(
            MIN_LOG_RATIO, MIN_LOG_RATIO_PER_CHARACTER * lengths
        )
        starts = starts[is_random]
        lengths = lengths[is_random]
        rows = np.searchsorted(offsets, starts, "right") - 1
        for row, first, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            is_char_start = data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            char_offsets = lengths_to_offsets(is_char_start)[
                starts[first : first + count] - offsets[row]
            ]
            yield row, char_offsets, char_offsets + lengths[first : first + count]


def fit_scanner(samples: DataFrame) -> SecretScanner:
    """Train both models on all `samples`, each a `string` labelled `is_random`; rows with a null in either are ignored.

    With no samples the models are identical, so the scanner detects only the known patterns.
    """
    ship_package(samples.sparkSession)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_SYMBOLS**3), np.int64)
        for batch in batches:
            for label in (False, True):
                strings = batch["string"].filter(pc.equal(batch["is_random"], label))
                for chunk in split_into_slices(strings):
                    counts[int(label)] += np.bincount(
                        _find_candidate_runs(*flatten_strings(strings[chunk]), 1)[2],
                        minlength=NUM_SYMBOLS**3,
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts = samples.select("string", "is_random").mapInArrow(
        count_trigrams, "cell long, count long"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((2, NUM_SYMBOLS, NUM_SYMBOLS, NUM_SYMBOLS))
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    ordinary_probs, random_probs = map(_fit_markov_model, counts)
    return SecretScanner(
        np.log(random_probs / ordinary_probs).astype(np.float32).ravel()
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus, from at most `max_documents` sampled by id hash.

    Each three-word phrase yields an identifier in a common naming style, so that the corpus's own languages are
    modelled as ordinary text. The phrase's hash yields a random string in a common encoding.
    """
    sampled_ids = (
        docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id", "semi")
        .select("text")
        .distinct()
    )
    word_trigrams = F.regexp_extract_all(
        "text", F.lit(r"(?<!\p{L})\p{L}++ \p{L}++ \p{L}++"), 0
    )
    phrases = texts.select(F.explode(word_trigrams).alias("phrase"))

    def choose_by_hash(choices: list[Column]) -> Column:
        selected_index = F.pmod(F.xxhash64("phrase"), F.lit(len(choices)))
        return F.coalesce(
            *(
                F.when(selected_index == index, choice)
                for index, choice in enumerate(choices)
            )
        )

    sample_cols = (
        choose_by_hash(_generate_identifiers(F.col("phrase"))),
        F.lit(False),
        choose_by_hash(_generate_random_strings(F.col("phrase"))),
        F.lit(True),
    )
    return phrases.select(F.stack(F.lit(2), *sample_cols).alias("string", "is_random"))


def redact_secrets(
    text: Column, secrets: Column, placeholder: str = "<SECRET>"
) -> Column:
    """Replace each of the `secrets` that `scan` found in `text` with `placeholder`, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        segment = F.concat(
            text.substr(acc["end"] + 1, span["start"] - acc["end"]), F.lit(placeholder)
        )
        parts = F.when(span["start"] < acc["end"], acc["parts"]).otherwise(
            F.array_append(acc["parts"], segment)
        )
        return F.struct(
            parts.alias("parts"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return F.concat(F.concat_ws("", acc["parts"]), F.substr(text, acc["end"] + 1))

    initial_value = F.struct(
        F.array().cast("array<string>").alias("parts"),
        F.lit(0).cast("long").alias("end"),
    )
    return F.aggregate(secrets, initial_value, redact_span, finish)


def _generate_identifiers(phrase: Column) -> list[Column]:
    """Format a phrase in the styles used in code, paths and logs. Numbers and separator lines also count as ordinary."""
    digits = F.crc32(phrase).cast("string")

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    camel_case = F.concat(
        F.left(phrase, F.lit(1)), F.substr(join_words(F.initcap(phrase), ""), F.lit(2))
    )
    return [
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(phrase), separator) for separator in ("", "_")),
        join_words(F.initcap(phrase), ""),
        camel_case,
        F.concat(camel_case, F.right(digits, F.lit(2))),
        F.concat(join_words(phrase, "_"), F.lit("_"), F.right(digits, F.lit(4))),
        F.concat(F.right(digits, F.lit(4)), F.lit("-"), digits),
        F.repeat(F.lit(list("+/_=-"))[F.crc32(phrase) % 5], MIN_RANDOM_LENGTH),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    """Encode a hash of `seed` as hex in either case, Base64, URL-safe Base64, and mixed- or single-case alphanumerics."""
    hexadecimal = F.sha1(seed)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/=", "")
    single_case = [F.upper(alphanumeric), F.lower(alphanumeric)]
    return [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/=", "-_"),
        alphanumeric,
        *single_case,
    ]


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_LENGTH:
                yield kind, *match.span()


def _find_candidate_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of at least `min_length` characters from `ALPHABET`.

    Returns the run starts, the run lengths, and the trigram ending at each character in the runs.
    """
    symbols = np.frombuffer(data.tobytes().translate(_BYTE_TO_SYMBOL), np.uint8)
    in_alphabet = symbols > 0
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_alphabet[1:] & in_alphabet[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(in_alphabet & ~continues_run[:-1])
    lengths = np.flatnonzero(in_alphabet & ~continues_run[1:]) + 1 - starts
    starts = starts[lengths >= min_length]
    lengths = lengths[lengths >= min_length]

    index_in_run = np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    positions = np.repeat(starts, lengths) + index_in_run
    trigrams = np.zeros(len(positions), np.int64)
    for lag in (2, 1, 0):
        trigrams = trigrams * NUM_SYMBOLS + np.where(
            index_in_run >= lag, symbols[np.maximum(positions - lag, 0)], 0
        )
    return starts, lengths, trigrams


def _fit_markov_model(counts: np.ndarray) -> np.ndarray:
    """Estimate each symbol's probability given the previous two, averaging a symbol model and a character-class model.

    The class model prevents words in languages missing from the training samples from being scored as random.
    """
    class_ids = np.repeat(
        np.arange(len(CHARACTER_CLASSES) + 1), [1, *map(len, CHARACTER_CLASSES)]
    )
    class_index = np.ix_(class_ids, class_ids, class_ids)
    class_counts = np.zeros((len(CHARACTER_CLASSES) + 1,) * 3)
    np.add.at(class_counts, class_index, counts)
    return (
        _interpolate_probabilities(counts)
        + _interpolate_probabilities(class_counts)[class_index]
        / np.bincount(class_ids)[class_ids]
    ) / 2


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts to probabilities along the last axis, smoothed toward the next lower-order n-gram model."""
    lower_order_probs = (
        _interpolate_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + SMOOTHING * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + SMOOTHING
    )
