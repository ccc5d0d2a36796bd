"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Joining to an aggregate on the same key, or grouping by the key
    afterwards, silently disables the optimization. Wrapping the join keys in no-op expressions hides
    the partitioning of both inputs and the output, which re-enables it. This adds no cost when Spark
    chooses a broadcast join. Pass the skewed side as ``left``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    noop_exprs = {key: when(col(key).isNotNull(), col(key)) for key in join_keys}
    joined = left.withColumns(noop_exprs).join(
        right.withColumns(noop_exprs), join_keys, how
    )
    return joined.withColumns(noop_exprs)


def remap_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace ids using a two-column (old, new) mapping, leaving unmapped ids unchanged.

    The first column of ``id_mapping`` must have the same name as the column to update.
    """
    old_col, new_col = id_mapping.columns
    return (
        skew_join(df, id_mapping, old_col, "left")
        .withColumn(old_col, coalesce(new_col, old_col))
        .select(*df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
