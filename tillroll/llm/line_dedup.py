"""Remove lines that recur across documents, such as menus, footers and notices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import packed, row_key, unpack_row
from tillroll.llm.words import WHITE_SPACE
from tillroll.operators.joins import join_skewed
from tillroll.scratch import materialize

MIN_DOCUMENTS = 3
MIN_LENGTH = 20


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove recurring lines from `text`, adding the original line count `n_lines` and the removed count `n_dropped`.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least `min_length` code points that
    appears in at least `min_documents` documents is kept only in the document with the largest `doc_id`.

    Null or empty text counts as one empty line and is returned unchanged; long texts are never truncated. Rows that
    share a `doc_id` count as one document, and all are returned. A row with a null `doc_id` is not counted and never
    keeps a recurring line. Other columns pass through, unless an output column of the same name replaces them.
    """
    cleaned = _strip_recurring_lines(docs, min_documents, min_length)
    return unpack_row(
        cleaned,
        text=F.col("text"),
        n_lines=F.col("n_lines"),
        n_dropped=F.col("n_dropped"),
    )


def remove_recurring_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Like `dedup_lines`, but return only the columns of `docs`. Text becomes empty if all its lines are removed."""
    return unpack_row(
        _strip_recurring_lines(docs, min_documents, min_length), text=F.col("text")
    )


def _strip_recurring_lines(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the packed rows with their deduplicated text and line counts.

    Exploded rows carry only hashes and positions. Each text is shuffled once, to join it with the positions to drop.
    """
    line_hashes = materialize(_hash_lines(docs, min_length), "line-hashes").frame
    line_stats = line_hashes.groupBy("line").agg(
        F.count_distinct("key.doc_id").alias("documents"),
        F.max("key.doc_id").alias("keeper"),
        F.count("*").alias("occurrences"),
    )
    recurring = materialize(
        line_stats.filter(F.col("documents") >= min_documents), "recurring-lines"
    ).frame
    dropped_positions = (
        join_skewed(
            line_hashes,
            recurring.select("line", "keeper"),
            "line",
            sizes=recurring.select("line", "occurrences"),
        )
        .filter(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("place").alias("lost"))
    )

    joined = packed(docs, row_key("text")).join(
        dropped_positions.hint("shuffle_hash"), "key", "left"
    )
    with_lines = joined.select(
        "row", "lost", F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines")
    )
    lines = F.col("lines")
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lost")
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda pos: lines[pos]), "\n"
    )
    return with_lines.select(
        "row",
        F.when(F.col("lost").isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position (`place`) and hash of each normalised line of at least `min_length` code points.

    The hash is 128 bits because 64 bits would collide across billions of lines.
    """
    lines = docs.select(
        row_key("text"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    normalised = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return trimmed.withColumn("line", F.unhex(F.md5(normalised)))
