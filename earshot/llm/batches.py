"""Helpers for running NumPy kernels on Arrow batches, sliced to bound per-task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

SLICE_SIZE = 1 << 20


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split values into slices of about ``size`` bytes, elements or fields. A single value is never split."""
    if pa.types.is_struct(values.type):
        sizes = np.full(len(values), values.type.num_fields)
    else:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
    slice_idx = lengths_to_offsets(sizes)[:-1] // size
    boundaries = [0, *run_starts(slice_idx)[1:].tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Wrap an array kernel as an Arrow UDF. Slice boundaries are computed from its first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(columns[0], slice_size)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def make_arrow_iterator_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a kernel as an iterator UDF that streams large results slice by slice. Spark allows one per select."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch)
        )

    return arrow_udf(apply_in_slices, return_type)


def apply_per_bucket(
    df: DataFrame, n_buckets: int, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Repartition by the zero-based ``bucket`` column and call the kernel once with all rows of each bucket.

    Unlike ``groupBy``, this needs no sort, never assigns two buckets to one task, and lets a worker finish
    reading before it starts to write.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from kernel(pa.Table.from_batches(partition_batches)).to_batches()

    return df.repartitionById(n_buckets, col("bucket").cast("int")).mapInArrow(
        process_partition, schema
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets. The input must have no nulls."""
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with these lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of every run of equal keys."""
    return np.flatnonzero(is_run_start(*keys))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
