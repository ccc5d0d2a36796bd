"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    greatest,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from earshot.execution import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def safe_ratio(count: Column, total: Column) -> Column:
    """Return ``count / total`` with the denominator clamped to at least 1, so 0 / 0 gives 0."""
    return count / greatest(total, lit(1))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often the array functions in ``body`` reference it."""
    return transform(array(value), lambda x: body(x))[0]


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_training_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows in content-hash order, pre-filtering to about twice that many.

    Duplicate rows count once. They share a hash, so a large group of them could otherwise fill the sample.
    """
    sample_key = uniform(lit(seed), *df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * sample_size + 100)
        .distinct()
        .orderBy(sample_key)
        .limit(sample_size)
    )


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize and count fixed-width rows. Add a broadcast hint up to ``max_rows``; larger inputs are shuffled."""
    materialized_df = materialize(keys_df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
