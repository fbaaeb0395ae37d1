"""Stream fetched responses into the landing zone or directly into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import union_with_source, union_all
from tillroll.plans.ingest import (
    decode_and_materialize,
    ingest,
    split_decoded_responses,
)
from tillroll.plans.quarantine import quarantine_bad_rows
from tillroll.plans.refresh import get_valid_facts, write_snapshot
from tillroll.sources import landing
from tillroll.sources.landing import LandingZone
from tillroll.sources.tables import repartition_responses
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import start


def land_responses(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append orders, lines and rejected responses to the landing zone in `folder` as the responses arrive.

    Each response is ingested exactly once: a replayed micro-batch is skipped if its previous attempt completed,
    and overwrites that attempt's files otherwise.
    """
    landing_zone = LandingZone(responses.sparkSession, folder)

    def ingest_micro_batch(batch_df: DataFrame, micro_batch: int) -> None:
        part = f"stream_{micro_batch}"
        if landing_zone.last_part() != part:
            ingest(repartition_responses(batch_df), landing_zone, part)

    return start(
        responses.sparkSession,
        responses.writeStream.foreachBatch(ingest_micro_batch),
        folder,
        every,
    )


def count_landed_rows_per_response(landing_zone: LandingZone) -> DataFrame:
    """Count the order rows, line rows and reorders for each response that landed an order."""
    landed_df = union_with_source(
        {name: landing_zone.read(name) for name in (landing.ORDERS, landing.LINES)},
        "folder",
    )
    return landed_df.groupBy("fetch_id").agg(
        F.count_if(F.col("folder") == landing.ORDERS).alias("order_rows"),
        F.count_if(F.col("folder") == landing.LINES).alias("line_rows"),
        sum_or_zero("reordered").alias("reorder_count"),
    )


def refresh_on_arrival(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Replace the snapshot with only the data received since the last successful load; skip if there is none.

    Whole responses are streamed, so an order and its lines always end up in the same snapshot. With a trigger
    interval, each micro-batch produces its own snapshot, so do not limit the files per trigger.
    """
    # A one-off run has a second micro-batch if it starts by replaying a failed one. Its snapshot must include both.
    snapshot_dfs: list[DataFrame] = []

    def load_micro_batch(batch_df: DataFrame, micro_batch: int) -> None:
        if batch_df.isEmpty():
            return
        if every:
            snapshot_dfs.clear()
        load_id = f"stream_{micro_batch}"
        snapshot_dfs.append(batch_df.withColumn("load_id", F.lit(load_id)))
        with decode_and_materialize(
            repartition_responses(union_all(*snapshot_dfs))
        ) as decoded_df:
            # Quarantine only the current micro-batch's rejected records, so that none is recorded twice.
            batch_orders_df, batch_lines_df, rejected_df = split_decoded_responses(
                decoded_df.filter(F.col("load_id") == load_id).drop("load_id")
            )
            warehouse.set_aside("responses", load_id, rejected_df)
            quarantine_bad_rows(batch_orders_df, batch_lines_df, warehouse, load_id)
            orders_df, lines_df, _ = split_decoded_responses(decoded_df)
            write_snapshot(*get_valid_facts(orders_df, lines_df), warehouse, load_id)

    return start(
        responses.sparkSession,
        responses.writeStream.foreachBatch(load_micro_batch),
        warehouse.location,
        every,
    )
