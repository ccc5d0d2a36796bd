"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64

TIE_SHARDS = 64


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each group
    to ``k`` rows per task before the shuffle, so a skewed group is never shuffled in full to one task.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k)


def with_position(
    df: DataFrame, group_col: str, score_col: str, member_col: str
) -> DataFrame:
    """Add ``position``: each member's zero-based row number within its group, by descending score.

    Members are numbered within (score, hash shard) buckets, so the per-group window only has to sum
    bucket sizes. Ties are broken in an arbitrary but deterministic order.
    """
    bucket_key = [group_col, score_col, "_shard"]
    sharded = df.withColumn("_shard", pmod(xxhash64(member_col), TIE_SHARDS))
    group_window = Window.partitionBy(group_col).orderBy(desc(score_col), "_shard")
    bucket_offset = (F.sum("count").over(group_window) - col("count")).alias("_ahead")
    offsets = sharded.groupBy(*bucket_key).count().select(*bucket_key, bucket_offset)
    row_index = (
        row_number().over(Window.partitionBy(*bucket_key).orderBy(member_col)) - 1
    )
    return sharded.join(offsets, bucket_key).select(
        *df.columns, (col("_ahead") + row_index).alias("position")
    )
