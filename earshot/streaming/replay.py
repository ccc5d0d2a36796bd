"""Backfill a streaming job from a stored table."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, unix_micros, xxhash64

from earshot.sources import files
from earshot.sources.landing import LandingFolder
from earshot.streaming.job import StreamJob

BOUNDARY_SAMPLE_SIZE = 1_000


def replay(
    job: StreamJob,
    landing: LandingFolder,
    df: DataFrame,
    order_by: Sequence[str],
    num_batches: int,
) -> None:
    """Write ``df`` to the landing folder in ordered batches, running the job from its checkpoint after each one."""
    if files.exists(landing.spark, landing.path):
        raise FileExistsError(
            f"{landing.path} is in use; a second backfill would deliver every row twice."
        )
    for batch_df in split_into_ranges(df, order_by, num_batches):
        landing.land(batch_df)
        job.catch_up(landing.stream())


def split_into_ranges(
    df: DataFrame, order_by: Sequence[str], num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal-sized ranges of ``order_by`` without a full sort.

    The ``order_by`` columns must be non-null integers or timestamps. Sampling determines only the range
    boundaries; every row falls in exactly one range.
    """
    dtypes = dict(df.dtypes)
    key_parts = (
        unix_micros(name) if dtypes[name] == "timestamp" else col(name).cast("bigint")
        for name in order_by
    )
    key = array(*key_parts)
    sampled_rows = (
        df.select(key.alias("key"))
        .orderBy(xxhash64("key"))
        .limit(BOUNDARY_SAMPLE_SIZE)
        .collect()
    )
    sampled_keys = sorted({tuple(row.key) for row in sampled_rows})
    boundary_indices = sorted(
        {len(sampled_keys) * i // num_ranges for i in range(num_ranges)} - {0}
    )
    boundary_conditions: list[Column] = [
        key >= lit(list(sampled_keys[i])).cast("array<bigint>")
        for i in boundary_indices
    ]
    return [
        df.filter(start & ~end)
        for start, end in pairwise([lit(True), *boundary_conditions, lit(False)])
    ]
