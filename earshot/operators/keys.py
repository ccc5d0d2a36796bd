"""Deduplication by key, anti-joins, set fingerprints and surrogate key generation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

ID_BUCKETS = 65_536


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` and optionally selecting only ``columns``.

    Uses an aggregation instead of a window so that duplicates are partially aggregated before the shuffle.
    """
    return _pick_per_key(min_by, df, key, order_by, columns or df.columns)


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the last row by ``order_by``."""
    return _pick_per_key(max_by, df, key, order_by, columns or df.columns)


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    values = struct(*(name for name in columns if name not in key))
    deduplicated = df.groupBy(*key).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in columns)
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which may contain duplicate keys."""
    return df.join(existing_df.select(*key).distinct(), list(key), "left_anti")


def set_fingerprint(member_col: str) -> Column:
    """Aggregate distinct members into a 128-bit fingerprint, so sets can be compared without collecting them."""
    return struct(*(bit_xor(xxhash64(lit(seed), member_col)) for seed in (1, 2)))


def with_ids(
    df: DataFrame,
    id_col: str,
    natural_key: Sequence[str],
    above: int = 0,
    lanes: int = ID_BUCKETS,
) -> DataFrame:
    """Add a column of unique ids greater than ``above``. Like a database sequence, it may leave gaps.

    Rows are hashed by ``natural_key`` into ``lanes`` buckets, and bucket ``i`` assigns the offsets ``i``,
    ``i + lanes`` and so on. This avoids a global sort or counting pass and is deterministic across task retries.
    """
    bucket = pmod(xxhash64(*natural_key), lanes)
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(id_col, row_index * lanes + bucket + (above + 1))
