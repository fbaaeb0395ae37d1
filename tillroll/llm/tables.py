"""Readers for the corpus tables (Parquet files or directories named `<table>.parquet`) and tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillroll.paths import SharedPath

MAX_VOCABULARY_BYTES = 64 * 2**20
SMALL_TABLE_BYTES = 32 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: one row per document, with `doc_id`, `text`, `source` and any additional columns.

    A small table with few files is repartitioned, since it would leave most cores idle. Larger tables are not shuffled.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = docs.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    sizes = (SharedPath(spark, unquote(file)).size() for file in files)
    return (
        docs.repartition(n_cores, "doc_id")
        if 2 * len(files) <= n_cores and sum(sizes) <= SMALL_TABLE_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: one row per labelled document, with `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: one row per vector, with `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory`, which defaults to the local path in $TOKENIZER_DIR."""
    return (
        f"{directory}/{name}"
        if directory
        else f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file, raising ValueError if it is too large to broadcast."""
    file = SharedPath(spark, path)
    if file.size() > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"a vocabulary file has at most {MAX_VOCABULARY_BYTES} bytes: {path}"
        )
    return file.read_text()
