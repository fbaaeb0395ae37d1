"""Map-side deduplication ahead of a stateful operator."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCHES_PER_CHUNK = 50


def deduplicate_within_chunks(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within bounded chunks of each partition, without a shuffle or streaming state.

    On a stream, `dropDuplicates` shuffles without partial aggregation, sending all duplicates of a hot key to one task.
    """
    key_cols = df.columns

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, BATCHES_PER_CHUNK):
            yield from pa.Table.from_batches(chunk).group_by(
                key_cols, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_partition, df.schema.toNullable())
