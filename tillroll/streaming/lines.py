"""Running totals over the stream of order lines.

Neither job sets a watermark, because late data must never be dropped. State size does not grow with the number of
lines: it is one row per product, and one per department and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.batches import parse_batch_id, format_batch_id
from tillroll.functions.numbers import count_reorders, sum_or_zero
from tillroll.operators.frames import with_column_computed_once
from tillroll.schemas import DOUBLE, LONG, TEXT, columns
from tillroll.streaming.runner import UpsertSink

PRODUCT_TOTALS_SINK = UpsertSink(
    columns(
        product_id=LONG,
        order_count=LONG,
        reorder_count=LONG,
        reorder_rate=DOUBLE,
        last_batch_id=TEXT,
    ),
    key=["product_id"],
)
WINDOW_PARTIALS_SINK = UpsertSink(
    columns(
        window_start=TEXT,
        department=TEXT,
        batch_id=TEXT,
        line_count=LONG,
        reorder_count=LONG,
    ),
    key=["window_start", "department", "batch_id"],
)


def track_product_totals(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert all-time line and reorder counts per product, which refreshes don't retain, into `PRODUCT_TOTALS_SINK`."""
    totals_df = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("reordered").alias("reorder_count"),
            (sum_or_zero("reordered") / F.count("*") * 100).alias("reorder_rate"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    return PRODUCT_TOTALS_SINK.start(totals_df, folder, every)


def track_department_windows(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "2 hours",
    slide: str = "30 minutes",
) -> StreamingQuery:
    """Maintain line and reorder counts per department over sliding windows, using the batch ID as event time.

    Lines are pre-aggregated per batch, and only those counts are expanded into windows; expanding the lines would
    cost several times as much. A late line updates its batch's partial aggregate in each window already written.
    """
    counts_df = lines.groupBy("batch_id", "department").agg(
        F.count("*").alias("line_count"), count_reorders().alias("reorder_count")
    )
    partials_df = (
        with_column_computed_once(
            counts_df, "fetched_at", parse_batch_id(F.col("batch_id"))
        )
        .withColumn("window", F.window("fetched_at", length, slide))
        .withColumn("window_start", format_batch_id(F.col("window.start")))
    )
    return WINDOW_PARTIALS_SINK.start(partials_df, folder, every)


def read_department_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals for every window written by `track_department_windows`, including open windows."""
    grouped = WINDOW_PARTIALS_SINK.read(spark, folder).groupBy(
        "window_start", "department"
    )
    return grouped.agg(
        F.sum("line_count").alias("line_count"),
        F.sum("reorder_count").alias("reorder_count"),
    )
