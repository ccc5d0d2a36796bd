"""Tiled joins for pair generation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from earshot.operators.joins import skew_join

TILE_SIZE = 500


def generate_tiled_pairs(
    rows: DataFrame, group: str, member: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Self-join on ``group``, returning pairs as structs ``a`` and ``b`` where ``a`` has the lower ``member``."""
    return tiled_join(rows, rows, group, member, tile_side).filter(
        col("a")[member] < col("b")[member]
    )


def tiled_join(
    some: DataFrame,
    rows: DataFrame,
    group: str,
    member: str,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Join the subset ``some`` (as struct ``a``) to all ``rows`` in the same ``group`` (as struct ``b``).

    Large groups are hashed into buckets of about ``tile_side`` members, and each pair of buckets (a tile)
    gets its own salted join key. This bounds the work per key, but the total is still quadratic in the
    group size, so callers should first filter out rows that cannot contribute to the result.
    ``rows`` is read several times and should be materialized.
    """
    large_groups = (
        rows.groupBy(group)
        .agg(ceil(count("*") / tile_side).alias("_strips"))
        .filter(col("_strips") > 1)
    )
    num_buckets = coalesce("_strips", lit(1))
    member_bucket = pmod(xxhash64(member), num_buckets)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    payload = struct(*(name for name in rows.columns if name != group))
    # An explicit partition count stops AQE from coalescing tiles, which are small only before the join.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = [group, "_row", "_column"]

    def partition_by_tile(
        df: DataFrame, tile_row: Column, tile_column: Column, alias: str
    ) -> DataFrame:
        with_bucket_counts = skew_join(df, large_groups, group, "left")
        salted = with_bucket_counts.select(
            group,
            tile_row.alias("_row"),
            tile_column.alias("_column"),
            payload.alias(alias),
        )
        return salted.repartition(num_partitions, *tile_key)

    left = partition_by_tile(some, member_bucket, all_buckets, "a")
    right = partition_by_tile(rows, all_buckets, member_bucket, "b")
    return left.join(right, tile_key).select(group, "a", "b")


def explode_both_directions(first_col: str, second_col: str) -> Column:
    """Explode each pair into the rows ``(a, b)`` and ``(b, a)``, using the given output column names."""
    directions = (
        struct(col(x).alias(first_col), col(y).alias(second_col))
        for x, y in (("a", "b"), ("b", "a"))
    )
    return inline(array(*directions))
