"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import get_shuffle_partitions

MAX_BROADCAST_ENTRIES = 1_000_000
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 64
TILE_ROWS = 256


def can_broadcast(num_entries: int) -> bool:
    """Check whether a table of `num_entries` IDs, each with a few numeric values, is small enough to broadcast."""
    return num_entries <= MAX_BROADCAST_ENTRIES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, max_entries: int, how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table of IDs and numeric values with at most `max_entries` entries.

    Small lookups are broadcast; larger ones fall back to `join_skewed`. `how` must not keep unmatched lookup rows.
    """
    if can_broadcast(max_entries):
        return rows.join(F.broadcast(lookup), on, how)
    return join_skewed(rows, lookup, on, how)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Use salting to join skewed rows to a lookup table of any size that has few rows per key.

    The `MAX_HOT_KEYS` most frequent keys are salted in proportion to their row count, and only their lookup rows are
    replicated. Only the hot key list is broadcast, and no other key can account for more than 0.1% of the rows. Pass
    `sizes` (row counts per key) to avoid an extra scan of `rows`. `how` must not keep unmatched lookup rows.
    """
    max_salts = 4 * get_shuffle_partitions(rows)
    key_counts = (rows.groupBy(on).count() if sizes is None else sizes).toDF(
        on, "_rows"
    )
    hot_keys = (
        key_counts.filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), on)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = hot_keys.select(
        on,
        F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(max_salts)).alias(
            "_salts"
        ),
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(salt_counts), on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    row_hash = F.hash(*rows.columns, F.spark_partition_id())
    salted_rows = add_salt(
        rows,
        F.pmod(row_hash, F.when(F.col(on).isNull(), max_salts).otherwise(num_salts)),
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [on, "_salt"], how).drop("_salt")


def prefilter_by_bitmap(
    rows: DataFrame, filter_keys: DataFrame, on: str, how: str = "semi"
) -> DataFrame:
    """Keep rows whose integer key may be in `filter_keys`, to avoid shuffling wide rows that cannot match.

    The keys are hashed into a broadcast bitmap of at most `MAX_BROADCAST_ENTRIES` words. More keys only increase the
    false positive rate, so an exact join must follow. With `how='anti'`, the remaining rows are returned instead.
    """
    word = F.pmod(
        F.xxhash64(F.shiftright(F.col(on).cast("long"), 6)),
        F.lit(MAX_BROADCAST_ENTRIES),
    )
    # A nullable key would make Spark infer a filter on `filter_keys`, preventing shuffle reuse with the exact join.
    word = F.coalesce(word, F.lit(0))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(on, F.lit(64)).cast("int")
    )
    bitmap = filter_keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        how,
    )


def join_many_to_many_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys are skewed on both sides.

    Each key's rows are split into buckets of about `TILE_ROWS` per side, and the bucket pairs (tiles) are distributed
    across the cluster. AQE cannot handle this skew because it sees a key's small input, not its large join output.
    """
    keys = list(on)
    num_buckets = F.ceil(F.count("*") / TILE_ROWS)
    bucket_counts = (
        left.groupBy(keys)
        .agg(num_buckets.alias("_left"))
        .join(right.groupBy(keys).agg(num_buckets.alias("_right")), keys)
    )

    def assign_tiles(
        rows: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        """Hash each row into one bucket on its own side and replicate it for every bucket on the other side."""
        return (
            rows.join(bucket_counts, keys)
            .withColumn(bucket_col, F.pmod(F.xxhash64(*rows.columns), bucket_col))
            .withColumn(
                other_bucket_col,
                F.explode(F.sequence(F.lit(0), F.col(other_bucket_col) - 1)),
            )
            .repartition(get_shuffle_partitions(rows), *keys, "_left", "_right")
        )

    right_tiles = assign_tiles(right, "_right", "_left").hint("merge")
    return (
        assign_tiles(left, "_left", "_right")
        .join(right_tiles, [*keys, "_left", "_right"])
        .drop("_left", "_right")
    )
