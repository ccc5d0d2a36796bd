"""Shared joins and aggregations over the star schema.

Overlapping polls can produce duplicate plays. Throughout the library, ``fact`` is the table as
stored and ``plays`` is its deduplicated form: the first stored row for each listener and timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    desc,
    min_by,
    sort_array,
)

from earshot.functions.dates import is_iana_zone, utc_date, to_local_time
from earshot.functions.text import CREDIT_SEPARATOR
from earshot.operators.joins import skew_join
from earshot.operators.ranking import top_per_group
from earshot.schema import PLAYS

PLAY_KEY = list(PLAYS.natural_key)


def distinct_plays(fact: DataFrame) -> DataFrame:
    """Return one row per ``played_at`` and ``listener_id``, keeping the ``track_id`` of the lowest ``play_id``."""
    return fact.groupBy(*PLAY_KEY).agg(min_by("track_id", "play_id").alias("track_id"))


def get_latest_plays(plays: DataFrame, k: int) -> DataFrame:
    """Return each listener's ``k`` latest plays, ranked by ``recency`` (1 is the most recent)."""
    return top_per_group(plays, ["listener_id"], [desc("played_at")], k, rank="recency")


def count_by_track(plays: DataFrame, *group_by: str | Column) -> DataFrame:
    """Count ``plays`` per group and track. Pre-aggregating before a join reduces a hot track to one row per group."""
    return plays.groupBy(*group_by, "track_id").agg(count("*").alias("plays"))


def count_by_artist(
    track_counts: DataFrame, credits: DataFrame, *group_by: str
) -> DataFrame:
    """Roll up track counts to ``plays`` per group and artist. A play counts in full for every credited artist."""
    credited_counts = skew_join(track_counts, credits, "track_id")
    return credited_counts.groupBy(*group_by, "artist_id").agg(
        F.sum("plays").alias("plays")
    )


def with_track_columns(df: DataFrame, tracks: DataFrame, *columns: str) -> DataFrame:
    """Left join the given track columns onto ``df``; they are null where the track is null or unknown."""
    return skew_join(df, tracks.select("track_id", *columns), "track_id", "left")


def with_local_time(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Add ``local_time`` in the listener's time zone, falling back to UTC if the zone is missing or invalid."""
    listener_zones = listeners.filter(is_iana_zone(col("time_zone")))
    plays_with_zone = skew_join(plays, listener_zones, "listener_id", "left")
    return plays_with_zone.withColumn(
        "local_time", to_local_time("played_at", col("time_zone"))
    )


def aggregate_listener_days(
    plays: DataFrame, tracks: DataFrame, clock: str = "played_at"
) -> DataFrame:
    """Count ``plays`` and sum known track durations as ``total_ms`` per listener and ``listen_date``."""
    return (
        with_track_columns(plays, tracks, "duration_ms")
        .groupBy("listener_id", utc_date(clock).alias("listen_date"))
        .agg(count("*").alias("plays"), F.sum("duration_ms").alias("total_ms"))
    )


def build_credit_lines(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Concatenate each track's distinct artist names into ``artist``. Credits are unordered, so names are sorted."""
    credit_line = array_join(sort_array(collect_set("artist_name")), CREDIT_SEPARATOR)
    return (
        skew_join(credits, artists, "artist_id")
        .groupBy("track_id")
        .agg(credit_line.alias("artist"))
    )


def filter_known_credits(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the credits whose artist exists in the artist dimension."""
    return skew_join(credits, artists, "artist_id", "left_semi")


def filter_known_genre_links(artist_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the artist-genre links whose genre exists in the genre dimension."""
    return skew_join(artist_genres, genres, "genre_id", "left_semi")


def get_track_genres(
    credits: DataFrame, artist_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return distinct ``track_id`` and ``genre_id`` pairs, derived from each track's credited artists."""
    track_genres = skew_join(
        credits, filter_known_genre_links(artist_genres, genres), "artist_id"
    )
    return track_genres.select("track_id", "genre_id").distinct()
