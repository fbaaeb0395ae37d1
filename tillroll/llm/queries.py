"""Predefined `(spark, data_dir)` reports that each apply one operator to a full table and summarise the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, quality
from tillroll.llm.embedding_dedup import find_near_vectors
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.secret_scan import (
    SECRET_PATTERNS,
    fit_scanner,
    generate_training_samples,
)
from tillroll.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    vocabulary_path,
)
from tillroll.llm.token_shards import ShardLayout, read_token_documents, write_shards
from tillroll.llm.toxicity import fit_toxicity
from tillroll.scratch import scratch_dir

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3
NEAR_COPY_FROM = 0.85


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded bytes."""
    tokenized = bpe.round_trip(
        _read_texts(spark, data_dir), vocabulary_path(BYTE_RANKS, tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the spans of their notices."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.array_max("licenses.containment").alias("best_containment"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of recurring lines dropped, and a hash of the remaining text."""
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return dedup_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", text_hash
    )


RECURRING_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), recurring AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''))
           AS kept_sha256
FROM keyed LEFT JOIN recurring USING (key) GROUP BY doc_id
"""


def token_shard_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to a scratch directory, and read back each document's offset, length and checksum."""
    shard_dir = scratch_dir(spark, "token-shards")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    write_shards(
        _read_texts(spark, data_dir),
        shard_dir,
        tokenizer_path,
        ShardLayout(end_id=1),
        by_word=True,
    )
    return read_token_documents(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for a quarter of the documents are held out from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = fit_toxicity(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    ).score(docs)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a hash of those spans, and the spans of all its secrets."""
    docs = _read_texts(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    counts = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_PATTERNS
    )
    digest = F.sha2(_format_spans(filter_by_kind(*SECRET_PATTERNS), "kind"), 256).alias(
        "base_sha256"
    )
    scanned = fit_scanner(generate_training_samples(docs)).scan(docs)
    return scanned.select(
        "doc_id",
        *counts,
        digest,
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return find_near_duplicates(_read_texts(spark, data_dir), NEAR_COPY_FROM)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of near duplicates with the same label, its cluster, and whether it is kept."""
    return find_near_vectors(read_embeddings(spark, data_dir))


NEAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id
      AND CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) END >= 0.93
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its base and standard policy results, and its failure bitmask."""
    return quality.build_ledger(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        quality.STANDARD_POLICY.accepts().alias("kept"),
        "failures",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _format_spans(spans: Column, name: str) -> Column:
    """Format spans as comma-separated `name:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
        ),
        ",",
    )
