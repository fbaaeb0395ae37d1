"""Helpers for running NumPy code on Arrow batches in Spark tasks. Batches are sliced to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.rows import packed, unpack_row
from tillroll.shipping import ship_package

SLICE_LENGTH = 2 * 2**20


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    schema: str,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to each slice of the string or array column `input_col`."""
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    field_names = result_schema.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_into_slices(batch):
                yield pa.StructArray.from_arrays(
                    compute_fn(batch[row_slice]), field_names
                )

    computed_df = packed(
        df, F.arrow_udf(process_batches, result_schema)(input_col).alias("result")
    )
    return unpack_row(
        computed_df, **{name: F.col("result")[name] for name in field_names}
    )


def split_into_slices(values: pa.Array) -> list[slice]:
    """Return row slices of about `SLICE_LENGTH` bytes or list elements each. An oversized value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    start_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(start_offsets // SLICE_LENGTH, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(values)])
    ]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(
    data: np.ndarray | bytes, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string array from bytes and offsets without copying the data. Inverse of `flatten_strings`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Nulls are treated as empty lists."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_seeds(num_seeds: int) -> np.ndarray:
    """Return deterministic seeds, each of which defines a distinct hash function `mix64(values ^ seed)`."""
    return mix64(np.arange(1, num_seeds + 1, dtype=np.uint64))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given one task's `src`-`dst` edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
