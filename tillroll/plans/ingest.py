"""Ingest fetched responses into the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.batches import to_batch_id
from tillroll.operators.envelopes import (
    decode_responses,
    flatten_lines,
    flatten_orders,
    get_rejected_responses,
)
from tillroll.operators.frames import union_with_source
from tillroll.scratch import MaterializedTable, materialize
from tillroll.sources import landing
from tillroll.sources.landing import LandingZone

LINEAGE_COLUMNS = ("batch_id", "landed_at", "fetch_id")


def decode_and_materialize(responses: DataFrame) -> MaterializedTable:
    """Parse response bodies and materialize them on shared storage, so each output reads only the columns it needs.

    Timestamps come from the fetch time rather than the wall clock, so reruns are deterministic.
    """
    lineage_cols = {
        "batch_id": to_batch_id(F.col("fetched_at")),
        "landed_at": F.col("fetched_at"),
    }
    body_if_rejected = F.when(F.col("orders").isNull(), F.col("body"))
    return materialize(
        decode_responses(responses).withColumns(
            lineage_cols | {"body": body_if_rejected}
        ),
        "decoded",
    )


def split_decoded_responses(
    decoded: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the output of `decode_and_materialize` into orders, lines and rejected responses."""
    return (
        flatten_orders(decoded, LINEAGE_COLUMNS),
        flatten_lines(decoded, LINEAGE_COLUMNS),
        get_rejected_responses(decoded),
    )


def ingest(
    responses: DataFrame, zone: LandingZone, part: str | None = None
) -> dict[str, int]:
    """Land the accepted responses, record the rejected ones, and return the row count written per folder.

    Responses are batched into 30-minute windows by fetch time, and a rerun overwrites only the affected batches.
    Pass all responses for a window together, or give each set of responses its own `part` name.
    """
    with decode_and_materialize(responses) as decoded:
        return zone.land(*split_decoded_responses(decoded), part)


def build_ingest_report(responses: DataFrame, zone: LandingZone) -> DataFrame:
    """Count the responses, rejected responses and landed order and line rows for each batch in `responses`."""
    sources = {
        "responses": responses.select(
            to_batch_id(F.col("fetched_at")).alias("batch_id")
        ),
        "rejected": zone.read(landing.REJECTED),
        "order_rows": zone.read(landing.ORDERS),
        "line_rows": zone.read(landing.LINES),
    }
    tagged = union_with_source(
        {name: df.select("batch_id") for name, df in sources.items()}, "source"
    )
    counts = (F.count_if(F.col("source") == name).alias(name) for name in sources)
    return tagged.groupBy("batch_id").agg(*counts).filter(F.col("responses") > 0)
