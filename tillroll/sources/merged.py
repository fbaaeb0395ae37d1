"""A persistent merge-on-read Parquet table, used for history tables and streaming output."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import can_broadcast, prefilter_by_bitmap
from tillroll.paths import SharedPath
from tillroll.schemas import create_empty_df
from tillroll.scratch import observe_metrics
from tillroll.sources.journal import Journal

MergeFunction = Callable[[DataFrame], DataFrame]
# Maps each part directory of a table to its row count. The first part is the base, and the rest are deltas.
Parts = dict[str, int]

# The table is rewritten once the deltas since the last rewrite have changed this fraction of its rows.
REWRITE_AT_SHARE = 0.25
# Once this many small deltas accumulate, they are compacted into one without rewriting the base.
COMBINE_AT_LOADS = 48


class MergedTable:
    """Upserts on plain Parquet, where `resolve` reduces the rows of each `key` to those that should be kept.

    `resolve` must give the same result however its input is split, ordered or duplicated. Each load is written to its
    own directory and is visible only once committed to the journal, so a failed load leaves the table unchanged.
    To avoid rewriting a large table, small loads are kept as deltas and merged on read until compaction is due.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        resolve: MergeFunction,
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._key = key
        self._resolve = resolve
        self._journal = Journal(spark, f"{root}/versions")
        self._written: set[str] = set()
        self._last_replaced: set[str] = set()

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays readable through the next rewrite, but not the one after."""
        return self.read_parts(self._parts())

    def merge(self, load: DataFrame) -> None:
        """Upsert `load`, inserting new keys and updating existing ones."""
        self.merge_resolved(self._resolve(load.to(self._schema)))

    def merge_resolved(self, load: DataFrame) -> None:
        """Upsert a load that `resolve` would leave unchanged, saving a shuffle compared to `merge`."""
        previous_parts = self._parts()
        parts = self.compact(self.stage(previous_parts, load))
        if parts != previous_parts:
            self._journal.append(parts=parts)
        self.tidy(previous_parts, parts)

    def dead_parts(self, active_parts: Parts | None = None) -> list[str]:
        """List unreferenced part directories. They are safe to delete while no job is using the table."""
        parts_dir = SharedPath(self._spark, f"{self._root}/parts")
        active_parts = self._parts() if active_parts is None else active_parts
        return [
            (parts_dir / name).qualified()
            for name in parts_dir.names()
            if name not in active_parts
        ]

    def stage(self, parts: Parts, load: DataFrame) -> Parts:
        """Write a resolved load and return the updated parts, so a job can commit several tables in one record."""
        name, row_count = self._write(load)
        return parts | {name: row_count} if row_count else parts

    def compact(self, parts: Parts) -> Parts:
        """Return the compacted parts if a compaction threshold is reached; otherwise return `parts`."""
        if len(parts) < 2:
            return parts
        # A delta that is larger than the base becomes the new base, instead of being copied into it.
        base_name = max(parts, key=parts.get)
        base_part = {base_name: parts[base_name]}
        rewrite_threshold = REWRITE_AT_SHARE * parts[base_name]
        parts, delta_names = base_part | parts, [
            name for name in parts if name != base_name
        ]
        if sum(parts[name] for name in delta_names) >= rewrite_threshold:
            # Redeliveries may leave most rows unchanged, and only actual changes justify a full rewrite.
            _, matched_df, resolved_df = self._overlay(parts)
            staged_parts = self.stage(base_part, resolved_df.subtract(matched_df))
            needs_rewrite = (
                sum(staged_parts.values()) - parts[base_name] >= rewrite_threshold
            )
            return (
                self.stage({}, self.read_parts(staged_parts))
                if needs_rewrite
                else staged_parts
            )
        if len(delta_names) >= COMBINE_AT_LOADS:
            return self.stage(base_part, self._resolve(self._scan(*delta_names)))
        return parts

    def tidy(self, previous_parts: Parts, current_parts: Parts) -> None:
        """After a commit, delete unused parts this instance wrote, keeping the last replaced for active readers."""
        self._last_replaced = (
            previous_parts.keys() - current_parts.keys() or self._last_replaced
        )
        for stale_name in self._written - {*current_parts, *self._last_replaced}:
            SharedPath(self._spark, self._folder(stale_name)).discard()
            self._written.remove(stale_name)

    def read_parts(self, parts: Parts) -> DataFrame:
        """Read the given parts, merging any deltas with the base."""
        if not parts:
            return create_empty_df(self._spark, self._schema)
        if len(parts) == 1:
            return self._scan(*parts)
        unmatched_df, _, resolved_df = self._overlay(parts)
        return unmatched_df.union(resolved_df)

    def _overlay(self, parts: Parts) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the base rows that match no delta key, those that do, and the latter merged with the deltas."""
        base_name, *delta_names = parts
        # Only keys present in the deltas are shuffled. A hash collision just shuffles an extra key.
        key_hash = F.xxhash64(*self._key).alias("_key")
        base_df = self._scan(base_name).select("*", key_hash)
        deltas_df = self._scan(*delta_names)
        delta_keys_df = deltas_df.select(key_hash)
        if can_broadcast(sum(parts[name] for name in delta_names)):
            split_dfs = (
                base_df.join(F.broadcast(delta_keys_df.distinct()), "_key", how)
                for how in ("anti", "semi")
            )
        else:
            split_dfs = (
                prefilter_by_bitmap(base_df, delta_keys_df, "_key", how)
                for how in ("anti", "semi")
            )
        unmatched_df, matched_df = (df.drop("_key") for df in split_dfs)
        return (
            unmatched_df,
            matched_df,
            self._resolve(matched_df.union(deltas_df)).to(self._schema),
        )

    def _parts(self) -> Parts:
        return self._journal.latest().get("parts", {})

    def _scan(self, *names: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._folder, names))

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        name = uuid.uuid4().hex
        rows, observation = observe_metrics(rows.to(self._schema))
        rows.write.parquet(self._folder(name))
        self._written.add(name)
        return name, observation.get["rows"]

    def _folder(self, name: str) -> str:
        return f"{self._root}/parts/{name}"
