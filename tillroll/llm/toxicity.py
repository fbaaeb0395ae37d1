"""Score toxicity by comparing Kneser-Ney language models of toxic and ordinary text.

Toxicity depends on a few words, and noise from all the others would mask that signal. Non-discriminative words are
therefore mapped to one shared token. A word's probability within that token is the same in both models and cancels
out. Words too rare to assess fall back to their stem, if the stem is discriminative. The per-word log-likelihood
ratio is converted to a probability by a logistic calibration fitted on held-out documents.

Counts are aggregated in Spark. The fitted model has a bounded size and is broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    offsets_to_parent_indices,
    split_into_slices,
    with_computed_columns,
)
from tillroll.llm.kneser_ney import TwoClassKneserNey
from tillroll.llm.sketches import EMPTY_BIN, deduplicate_shingles
from tillroll.llm.words import Words, normalize_texts
from tillroll.operators.frames import select_non_null, union_all
from tillroll.scratch import MaterializedTable, materialize
from tillroll.session import run_concurrently

MAX_DOCUMENTS_PER_CLASS = 20_000
MAX_TERMS = 50_000
MAX_BIGRAMS = 1_000_000
MAX_TERM_LENGTH = 64
STEM_LENGTH, STEM_MARK = 5, "*"
# Minimum ratio of a term's toxic to ordinary frequency. A smaller lift may only reflect language or topic.
MIN_LIFT = 5
FOLDS = 3
DEDUP_SHINGLE_WORDS = 5
# Calibration scales per-word log ratios logarithmically beyond this magnitude.
RATIO_SCALE = 0.05

START, SHARED = 0, 1


class Vocabulary:
    """Maps words to tokens. Discriminative words have their own; others fall back to their stem's, then to `SHARED`."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._tokens = {term: token for token, term in enumerate(terms, SHARED + 1)}
        self.size = len(terms) + SHARED + 1

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bigram ending at each word, along with the per-text offsets."""
        words = Words.split(normalize_texts(texts))
        get_token = self._tokens.get
        word_tokens = (
            get_token(word) or get_token(word[:STEM_LENGTH] + STEM_MARK, SHARED)
            for word in words.distinct
        )
        tokens = np.fromiter(word_tokens, np.int64)[words.codes]
        previous_tokens = np.concatenate([[START], tokens])
        previous_tokens[words.bounds] = START
        return previous_tokens[:-1] * self.size + tokens, words.bounds


@dataclass(frozen=True)
class LanguageModels:
    """The ordinary and toxic language models and their shared vocabulary."""

    vocabulary: Vocabulary
    pair: TwoClassKneserNey

    def ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio (toxic minus ordinary), or NaN if it has no words."""
        bigrams, offsets = self.vocabulary.bigrams(texts)
        encoded = pa.array(bigrams).dictionary_encode()
        word_ratios = self.pair.log_ratios(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        lengths = np.diff(offsets)
        return np.bincount(
            offsets_to_parent_indices(offsets), word_ratios, len(lengths)
        ) / np.where(lengths > 0, lengths, np.nan)


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the logistic calibration that converts their log-likelihood ratio to a probability."""

    models: LanguageModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the per-word `log_ratio` and the toxicity probability `score`, computed over each row's full `text`.

        Scores depend only on the text. A text that is null or has no words gets a score of 0 and a null ratio. Rows are
        scored independently, so duplicate rows and nulls in other columns pass through.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_slice(texts: pa.Array) -> list[pa.Array]:
            model = broadcast_model.value
            ratios = model.models.ratios(texts)
            scores = np.nan_to_num(
                _logistic(model.slope * _scale_ratios(ratios) + model.intercept)
            )
            return [pa.array(ratios, mask=np.isnan(ratios)), pa.array(scores)]

        return with_computed_columns(
            docs, "text", "log_ratio double, score double", score_slice
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_DOCUMENTS_PER_CLASS
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_per_class` documents per class, sampled by a hash of `doc_id`.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and conflicting labels
    resolve to toxic. Exact and near duplicates count once, since all their words would otherwise look discriminative.
    If either class has no examples, every text gets the same score: the smoothed fraction of toxic labels.
    """
    is_toxic = F.bool_or(F.col("toxic").cast("boolean"))
    doc_labels = (
        select_non_null(labels, "doc_id", "toxic")
        .groupBy("doc_id")
        .agg(is_toxic.alias("toxic"))
    )
    sample = _build_training_sample(docs, doc_labels, max_per_class)
    fold_jobs = {
        f"fold {fold}": partial(_compute_out_of_fold_ratios, sample.frame, fold)
        for fold in range(FOLDS)
    }
    results = run_concurrently(
        docs.sparkSession, {"all": partial(_fit_models, sample.frame), **fold_jobs}
    )
    sample.discard()
    models = results.pop("all")
    out_of_fold = pa.concat_tables(results.values()).filter(~pc.field("ratio").is_nan())
    n_ordinary, n_toxic = doc_labels.select(
        F.count_if(~F.col("toxic")), F.count_if("toxic")
    ).first()
    if len(out_of_fold["toxic"].unique()) < 2:
        return ToxicityModel(models, 0.0, math.log((n_toxic + 1) / (n_ordinary + 3)))
    slope, intercept = _calibrate(
        out_of_fold["ratio"].to_numpy(), out_of_fold["toxic"].to_numpy()
    )
    # Correct the intercept, since the per-class cap may downsample one class more than the other.
    downsampling_ratio = max(n_toxic, max_per_class) / max(n_ordinary, max_per_class)
    return ToxicityModel(models, slope, intercept + math.log(downsampling_ratio))


def _build_training_sample(
    docs: DataFrame, doc_labels: DataFrame, max_per_class: int
) -> MaterializedTable:
    """Sample each class, deduplicate it by minimum shingle hash (which near duplicates usually share), and assign folds."""
    labels_by_class = (
        doc_labels.filter(F.col("toxic") == is_toxic) for is_toxic in (False, True)
    )
    sampled_labels = union_all(
        *(
            df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
            for df in labels_by_class
        )
    )

    def compute_min_shingle_hash(texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = Words.split(normalize_texts(texts)).shingles(
            DEDUP_SHINGLE_WORDS
        )
        min_hashes = np.full(len(texts), EMPTY_BIN)
        np.minimum.at(min_hashes, offsets_to_parent_indices(offsets), shingles)
        return [pa.array(min_hashes.view(np.int64))]

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    duplicate_groups = with_computed_columns(
        labelled, "text", "family long", compute_min_shingle_hash
    ).groupBy("family", "toxic")
    deduplicated = duplicate_groups.agg(F.min("text").alias("text")).withColumn(
        "fold", F.pmod(F.xxhash64("family"), F.lit(FOLDS))
    )
    return materialize(deduplicated, "toxicity-sample")


def _compute_out_of_fold_ratios(sample: DataFrame, fold: int) -> pa.Table:
    """Return the label and log ratio of each document in `fold`, using models fitted on the other folds."""
    models = sample.sparkSession.sparkContext.broadcast(
        _fit_models(sample.filter(F.col("fold") != fold))
    )
    held_out = sample.filter(F.col("fold") == fold)
    scored = with_computed_columns(
        held_out,
        "text",
        "ratio double",
        lambda texts: [pa.array(models.value.ratios(texts))],
    )
    return scored.select("toxic", "ratio").toArrow()


def _fit_models(sample: DataFrame) -> LanguageModels:
    vocabulary = Vocabulary(_select_discriminative_terms(sample))

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_labelled_slices(batches):
            bigrams, offsets = vocabulary.bigrams(texts)
            encoded = pa.array(bigrams).dictionary_encode()
            yield _count_by_class(
                encoded.dictionary,
                encoded.indices.to_numpy(),
                is_toxic[offsets_to_parent_indices(offsets)],
            )

    counts = _sum_class_counts(
        sample.mapInArrow(count_bigrams, "key long, ordinary long, toxic long")
    )
    top_bigrams = (
        counts.orderBy(F.desc(F.col("ordinary") + F.col("toxic")), "key")
        .limit(MAX_BIGRAMS)
        .toArrow()
    )
    bigrams, *class_counts = (
        top_bigrams[name].to_numpy() for name in ("key", "ordinary", "toxic")
    )
    return LanguageModels(
        vocabulary, TwoClassKneserNey(vocabulary.size, bigrams, np.stack(class_counts))
    )


def _select_discriminative_terms(sample: DataFrame) -> list[str]:
    """Select the words and stems with a high, statistically significant lift in toxic texts, by word document frequency."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_labelled_slices(batches):
            words = Words.split(normalize_texts(texts))
            distinct_codes, offsets = deduplicate_shingles(words.codes, words.bounds)
            yield _count_by_class(
                pa.array(words.distinct, pa.string()),
                distinct_codes,
                is_toxic[offsets_to_parent_indices(offsets)],
            )

    counts = _sum_class_counts(
        sample.mapInArrow(count_documents, "key string, ordinary long, toxic long")
    )
    counts_table = materialize(
        counts, "word-counts", ordinary=F.sum("ordinary"), toxic=F.sum("toxic")
    )
    n_ordinary = counts_table.metrics["ordinary"]
    n_toxic = counts_table.metrics["toxic"]
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")

    def log_likelihood_term(observed: Column, class_size: int) -> Column:
        expected = (ordinary + toxic) * (class_size / (n_ordinary + n_toxic))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    with counts_table as word_counts:
        if not (n_ordinary and n_toxic):
            return []
        stem_counts = _sum_class_counts(
            word_counts.withColumn(
                "key", F.concat(F.left("key", F.lit(STEM_LENGTH)), F.lit(STEM_MARK))
            )
        )
        log_likelihood_ratio = log_likelihood_term(
            ordinary, n_ordinary
        ) + log_likelihood_term(toxic, n_toxic)
        # The threshold grows with the sample size, since larger samples have more terms that look significant by chance.
        is_significant = log_likelihood_ratio >= math.log(n_ordinary + n_toxic)
        is_discriminative = is_significant & (
            toxic / n_toxic >= MIN_LIFT * ordinary / n_ordinary
        )
        terms = word_counts.union(stem_counts).filter(
            is_discriminative & (F.length("key") <= MAX_TERM_LENGTH)
        )
        return [
            row.key
            for row in terms.orderBy(F.desc(log_likelihood_ratio), "key")
            .limit(MAX_TERMS)
            .collect()
        ]


def _iter_labelled_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for row_slice in split_into_slices(batch["text"]):
            yield batch["text"][row_slice], batch["toxic"][row_slice].to_numpy(
                zero_copy_only=False
            )


def _count_by_class(
    keys: pa.Array, codes: np.ndarray, is_toxic: np.ndarray
) -> pa.RecordBatch:
    ordinary, toxic = (
        np.bincount(codes[class_mask], minlength=len(keys))
        for class_mask in (~is_toxic, is_toxic)
    )
    return pa.record_batch({"key": keys, "ordinary": ordinary, "toxic": toxic})


def _sum_class_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def _calibrate(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept with Platt scaling. Its smoothed targets keep them finite for separable classes."""
    features = _scale_ratios(ratios)
    n_toxic = is_toxic.sum()
    n_ordinary = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(2)
    while True:
        predicted = _logistic(design @ weights)
        gradient = design.T @ (predicted - targets)
        step = np.linalg.lstsq(
            design.T @ (design * (predicted * (1 - predicted))[:, None]),
            gradient,
            rcond=None,
        )[0]
        if step @ gradient < 1e-9:
            return float(weights[0]), float(weights[1])
        # Damp the Newton step so that no log-odds change by more than 1, which guarantees that the fit improves.
        weights -= step / max(1, np.abs(design @ step).max())


def _scale_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.arcsinh(ratios / RATIO_SCALE)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
