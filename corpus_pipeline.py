"""Corpus preprocessing pipeline that converts raw documents to token ids in training order.

Each stage is a function of `(spark, docs, data_dir)`. Its output is materialized as Parquet before the next stage reads
it, so a failure loses at most one stage of work. Every stage except the last preserves its input columns. Nulls, empty
and very long texts, duplicate rows and extra columns are handled as documented by each stage's operator, and all five
stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, line_dedup, mixing, near_dedup, quality
from tillroll.llm.queries import BYTE_RANKS
from tillroll.llm.tables import read_documents, vocabulary_path
from tillroll.scratch import materialize


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents that fail the standard quality policy, including those with null or empty text."""
    return quality.accepted(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove each line shared by three or more documents from all but one of them. Recompute `n_chars` if present."""
    deduped_df = line_dedup.remove_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates (similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times according to its source weight, and sort the rows into training order."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with its byte-level BPE `ids` and `n_tokens`, and add a `training_order` column."""
    encoded_df = bpe.encode(
        mixing.with_training_order(docs), vocabulary_path(BYTE_RANKS)
    ).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, dropping each intermediate table once the next is materialized."""
    *intermediate_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, data_dir)
    previous = None
    for name, stage in intermediate_stages:
        materialized = materialize(stage(spark, docs, data_dir), name)
        if previous:
            previous.discard()
        docs, previous = materialized.frame, materialized
    return last_stage(spark, docs, data_dir)
