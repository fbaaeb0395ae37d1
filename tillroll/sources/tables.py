"""Readers for the source tables, each a Parquet file or directory named `<table>.parquet` in one data directory."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.paths import SharedPath

SCHEMAS = {
    "order_payloads": schemas.RESPONSES,
    "raw_orders": schemas.RAW_ORDERS,
    "raw_products": schemas.RAW_LINES,
    "product_catalog": schemas.CATALOG,
    "load_runs": schemas.LOAD_RUNS,
    "shared_accounts": schemas.SHARED_ACCOUNTS,
}
MICRO_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, oldest file first, including files that are added later.

    A backlog is processed in micro-batches of `max_bytes` to limit reprocessing after a failure.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file source treats a plain path as a directory; a single-alternative glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders, with one row per delivery of an order to the landing zone."""
    return read_table(spark, data_dir, "raw_orders")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines, with one row per line per delivery."""
    return read_table(spark, data_dir, "raw_products")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, with one row per available product."""
    return read_table(spark, data_dir, "product_catalog")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load history, with one row per warehouse reload attempt."""
    return read_table(spark, data_dir, "load_runs")


def read_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts shared by multiple shoppers, with one row per account."""
    return read_table(spark, data_dir, "shared_accounts")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order service responses, with one row per HTTP call."""
    return read_stored_responses(spark, f"{data_dir}/order_payloads.parquet")


def read_stored_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses in the Parquet format written by the fetcher."""
    return repartition_responses(spark.read.schema(schemas.RESPONSES).parquet(path))


def stream_responses(spark: SparkSession, path: str) -> DataFrame:
    """Stream stored responses from a directory or glob. Each micro-batch processes the entire backlog."""
    return spark.readStream.schema(schemas.RESPONSES).parquet(path)


def read_json_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each JSON file in `folder` as one successful response, using its modification time as `fetched_at`.

    An empty file yields an empty body. As usual in Spark, files whose names start with `_` or `.` are ignored.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "modificationTime", "content")
    )
    since_epoch = F.make_dt_interval(secs=F.unix_seconds("modificationTime"))
    return files_df.union(_find_empty_files(files_df)).select(
        F.xxhash64("path").alias("fetch_id"),
        F.col("path").alias("url"),
        F.lit(1).alias("attempt"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def repartition_responses(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input would use at most half of them; larger inputs are not shuffled.

    Response bodies compress about tenfold and are slow to parse, so even a few splits can be expensive. Range
    partitioning by fetch time means that each task writes files for only one or two batches.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() * 2 <= num_cores
    return (
        df.repartitionByRange(num_cores, "fetched_at", "fetch_id")
        if needs_repartition
        else df
    )


def _find_empty_files(df: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, which Spark lists as an input but omits from the scan results."""
    spark = df.sparkSession
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )
    paths = [
        SharedPath(spark, unquote(uri))
        for (uri,) in uris_df.subtract(df.select(F.input_file_name())).collect()
    ]
    file_metadata = {
        "path": pa.array([path.qualified() for path in paths], pa.string()),
        "millis": pa.array([path.modified_millis() for path in paths], pa.int64()),
    }
    return spark.createDataFrame(pa.table(file_metadata)).select(
        "path", F.timestamp_millis("millis"), F.lit(b"")
    )
