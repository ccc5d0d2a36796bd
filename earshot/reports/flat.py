"""Reports on plays in the flat legacy schema, and a view that denormalizes the star schema to match it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    from_utc_timestamp,
    lit,
    split,
    trim,
)

from earshot.functions.dates import utc_date, utc_hour
from earshot.functions.durations import seconds_to_minutes, ms_to_seconds
from earshot.operators.joins import skew_join, union_by_name
from earshot.operators.keys import first_per_key
from earshot.schema import LEGACY
from earshot.star import PLAY_KEY, build_credit_lines, with_track_columns


def compute_daily_minutes(flat_plays: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Sum full track durations in minutes per date, sorted by date descending with nulls first."""
    return (
        flat_plays.groupBy(
            utc_date(from_utc_timestamp("played_at", time_zone)).alias("listen_date")
        )
        .agg(seconds_to_minutes(F.sum("duration_s")).alias("total_mins"))
        .orderBy(desc_nulls_first("listen_date"))
    )


def count_hourly_plays(flat_plays: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count plays per hour of day, sorted by hour ascending with nulls last."""
    return (
        flat_plays.groupBy(
            utc_hour(from_utc_timestamp("played_at", time_zone)).alias("hour_of_day")
        )
        .agg(count("*").alias("play_count"))
        .orderBy(asc_nulls_last("hour_of_day"))
    )


def get_top_credited_names(flat_plays: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequently credited artist names. Credits are split on every comma and trimmed."""
    return (
        flat_plays.filter(col("artist") != "")
        .select(explode(split("artist", ",")).alias("piece"))
        .groupBy(trim("piece").alias("artist_name"))
        .agg(count("*").alias("plays"))
        .orderBy(desc("plays"), "artist_name")
        .limit(k)
    )


def top_tracks(flat_plays: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most played tracks. Grouping includes the track id, so rows can look like duplicates."""
    group_cols = ("track_id", "track_name", "artist")
    return (
        flat_plays.groupBy(*group_cols)
        .agg(count("*").alias("play_count"))
        .orderBy(desc("play_count"), *map(asc_nulls_last, group_cols))
        .limit(k)
        .drop("track_id")
    )


def build_flat_view(
    fact: DataFrame, tracks: DataFrame, credits: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize every fact row into the legacy schema."""
    tracks_with_seconds = tracks.withColumn(
        "duration_s", ms_to_seconds(col("duration_ms"))
    )
    track_details = tracks_with_seconds.join(
        build_credit_lines(credits, artists), "track_id", "full"
    )
    enriched = skew_join(fact, track_details, "track_id", "left")
    return enriched.withColumnsRenamed({"play_id": "id", "album_name": "album"}).select(
        *LEGACY.columns
    )


def compute_unified_daily_totals(
    legacy: DataFrame, fact: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute daily totals across the legacy and fact tables, keeping the fact row when a play is in both."""
    unioned = union_by_name(
        [
            fact.select(
                *PLAY_KEY,
                "track_id",
                col("play_id").alias("id"),
                lit(False).alias("is_legacy")
            ),
            legacy.dropna(subset="played_at").select(
                *PLAY_KEY, "duration_s", "id", lit(True).alias("is_legacy")
            ),
        ]
    )
    plays = first_per_key(
        unioned,
        PLAY_KEY,
        ["is_legacy", "id"],
        [*PLAY_KEY, "is_legacy", "track_id", "duration_s"],
    )
    seconds = coalesce("duration_s", ms_to_seconds(col("duration_ms")))
    return (
        with_track_columns(plays, tracks, "duration_ms")
        .groupBy(utc_date("played_at").alias("listen_date"))
        .agg(
            count_if(~col("is_legacy")).alias("star_plays"),
            count_if("is_legacy").alias("legacy_plays"),
            count_distinct("listener_id").alias("listeners"),
            seconds_to_minutes(F.sum(seconds)).alias("total_mins"),
        )
    )
