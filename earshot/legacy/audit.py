"""Reconciliation of the legacy table against the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from earshot.operators.joins import union_by_name
from earshot.star import PLAY_KEY


def migration_progress(legacy_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Count each listener's legacy rows that have no timestamp, are missing from the fact table, or are in it.

    Uses a union and aggregation instead of a join, so that duplicate play keys on both sides
    do not cause join fan-out.
    """
    combined_df = union_by_name(
        [
            legacy_df.select(*PLAY_KEY, "track_id", lit(False).alias("stored")),
            fact_df.select(*PLAY_KEY, "track_id", lit(True).alias("stored")),
        ]
    )

    def sum_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_stored = col("stored")
    has_timestamp = col("played_at").isNotNull()
    per_play_df = (
        combined_df.groupBy(*PLAY_KEY, "track_id")
        .agg(count_if(~is_stored).alias("rows"), F.max(is_stored).alias("stored"))
        .groupBy(*PLAY_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            sum_rows_where(is_stored).alias("same_track"),
            F.max(is_stored).alias("stored"),
        )
        .filter(col("rows") > 0)
    )
    missing_played_at = when(~is_stored, col("played_at"))
    return per_play_df.groupBy("listener_id").agg(
        F.sum("rows").alias("legacy_rows"),
        sum_rows_where(~has_timestamp).alias("no_time"),
        sum_rows_where(has_timestamp & ~is_stored).alias("missing"),
        F.sum("same_track").alias("same_track"),
        (sum_rows_where(is_stored) - F.sum("same_track")).alias("other_track"),
        F.min(missing_played_at).alias("first_missing"),
        F.max(missing_played_at).alias("last_missing"),
    )
