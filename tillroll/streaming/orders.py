"""Stateful jobs on the order stream, which contains duplicate and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.frames import union_all
from tillroll.schemas import INT, LONG, columns
from tillroll.streaming.combining import deduplicate_within_chunks
from tillroll.streaming.runner import UpsertSink, start

ORDER_VERSIONS_SCHEMA = columns(
    order_id=LONG,
    user_id=LONG,
    order_number=INT,
    order_dow=INT,
    order_hour_of_day=INT,
    product_count=INT,
)
SHOPPER_PROFILES_SINK = UpsertSink(
    columns(
        user_id=LONG,
        deliveries=LONG,
        order_count=LONG,
        largest_basket=INT,
        latest_order_id=LONG,
        latest_order_number=INT,
        latest_basket_size=INT,
    ),
    key=["user_id"],
)


def pass_on_new_versions(
    orders: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct order version once. A delivery with a different hour or basket size is a new version.

    Duplicates can arrive arbitrarily late, so no watermark is set and state is never evicted.
    """
    versions_df = orders.filter(F.col("order_id").isNotNull()).select(
        *ORDER_VERSIONS_SCHEMA.names
    )
    writer = (
        deduplicate_within_chunks(versions_df)
        .dropDuplicates()
        .writeStream.format("parquet")
        .option("path", f"{folder}/table")
    )
    return start(orders.sparkSession, writer, folder, every)


def read_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all order versions committed by `pass_on_new_versions`."""
    return spark.read.schema(ORDER_VERSIONS_SCHEMA).parquet(f"{folder}/table")


def track_shopper_profiles(
    orders: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert profiles into `SHOPPER_PROFILES_SINK`. The latest order is chosen by order number, not arrival time.

    Deduplication state holds one row per order rather than a set per shopper, which for a guest account would
    exceed a task's memory.
    """
    deliveries_df = orders.filter(
        F.col("user_id").isNotNull() & F.col("order_id").isNotNull()
    )
    distinct_orders_df = deduplicate_within_chunks(
        deliveries_df.select("user_id", "order_id")
    ).dropDuplicates()
    delivery = F.struct("order_number", "order_id", "batch_id", "product_count")
    events_df = union_all(
        deliveries_df.select("user_id", delivery.alias("delivery")),
        distinct_orders_df.select("user_id", F.col("order_id").alias("new_order_id")),
    )
    latest_order = F.max("delivery")
    profiles_df = events_df.groupBy("user_id").agg(
        F.count("delivery").alias("deliveries"),
        F.count("new_order_id").alias("order_count"),
        F.max("delivery.product_count").alias("largest_basket"),
        latest_order["order_id"].alias("latest_order_id"),
        latest_order["order_number"].alias("latest_order_number"),
        latest_order["product_count"].alias("latest_basket_size"),
    )
    return SHOPPER_PROFILES_SINK.start(profiles_df, folder, every)
