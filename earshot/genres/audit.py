"""Audit reports on genre enrichment outcomes and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from earshot.functions.dates import utc_month
from earshot.genres.enrich import NO_RESPONSE, pending_artists, with_lookup_name
from earshot.genres.responses import ENRICHED, usable_responses, with_genres
from earshot.operators.joins import skew_join
from earshot.operators.keys import last_per_key
from earshot.sources.tag_service import RESPONSE_ORDER
from earshot.star import count_by_track


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count artists, distinct lookups and new genre links by status for one enrichment run."""
    return outcomes.groupBy("status").agg(
        count("*").alias("artists"),
        count_distinct("lookup_name").alias("lookups"),
        F.sum(size(array_distinct("genres"))).alias("genre_links"),
    )


def retry_history(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each pending artist's final retry state, assuming each run consumes the next response for its name.

    Runs do not need to be replayed: the last attempt is the first usable response for the name, or the latest
    response if none is usable. The attempt count includes all responses up to and including that one.
    """
    pending_responses = skew_join(
        responses, pending.select("lookup_name").distinct(), "lookup_name", "left_semi"
    )
    sort_key = struct(*RESPONSE_ORDER)
    attempt = struct(sort_key.alias("turn"), "status", "genres")
    first_usable = F.min(when(col("status") == ENRICHED, attempt))
    last_attempts = (
        with_genres(pending_responses)
        .groupBy("lookup_name")
        .agg(coalesce(first_usable, F.max(attempt)).alias("last"))
    )
    attempts_by_name = (
        skew_join(
            pending_responses.select("lookup_name", *RESPONSE_ORDER).distinct(),
            last_attempts,
            "lookup_name",
        )
        .groupBy("lookup_name", "last")
        .agg(count_if(sort_key <= col("last.turn")).alias("attempts"))
    )
    return skew_join(pending, attempts_by_name, "lookup_name", "left").select(
        "artist_id",
        coalesce("attempts", lit(0)).alias("attempts"),
        coalesce("last.status", lit(NO_RESPONSE)).alias("last_status"),
        when(col("last.status") == ENRICHED, col("last.turn.fetched_at")).alias(
            "enriched_at"
        ),
        coalesce(_sorted_distinct(col("last.genres")), array()).alias("genres"),
    )


def find_stale_genres(
    artists: DataFrame,
    artist_genres: DataFrame,
    genres: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Find artists whose stored genres differ from the latest usable response, listing added and removed genres."""
    stored_genres = (
        skew_join(artist_genres, genres, "genre_id")
        .groupBy("artist_id")
        .agg(collect_set("genre_name").alias("stored"))
    )
    latest_responses = last_per_key(
        usable_responses(responses), ["lookup_name"], RESPONSE_ORDER
    )
    return (
        skew_join(
            with_lookup_name(artists).join(stored_genres, "artist_id"),
            latest_responses,
            "lookup_name",
        )
        .select(
            "artist_id",
            "response_id",
            sort_array(array_except("genres", "stored")).alias("gained"),
            sort_array(array_except("stored", "genres")).alias("lost"),
            size(array_intersect("genres", "stored")).alias("kept"),
        )
        .filter(size("gained") + size("lost") > 0)
    )


def genre_coverage(
    plays: DataFrame, credits: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Compute the monthly share of plays with a genre, and count the rest by missing track, artist or genre."""
    play_counts = count_by_track(plays, utc_month("played_at").alias("month_start"))

    def sum_plays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("plays")).otherwise(0))

    has_track = col("track_id").isNotNull()
    has_genre = col("has_genre")
    return (
        play_counts.join(
            _flag_tracks_with_genre(credits, artist_genres), "track_id", "left"
        )
        .groupBy("month_start")
        .agg(
            F.sum("plays").alias("plays"),
            sum_plays_if(~has_track).alias("no_track"),
            sum_plays_if(has_track & has_genre.isNull()).alias("no_artist"),
            sum_plays_if(~has_genre).alias("no_genre"),
            sum_plays_if(has_genre).alias("with_genre"),
        )
        .withColumn("coverage", col("with_genre") / col("plays"))
    )


def lookup_priorities(
    plays: DataFrame, credits: DataFrame, artists: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Return each pending artist's total ``plays`` and the ``plays_without_genre`` that enriching it would cover."""
    play_counts = count_by_track(plays).join(
        _flag_tracks_with_genre(credits, artist_genres), "track_id"
    )
    plays_without_genre = when(~col("has_genre"), col("plays"))
    plays_by_artist = (
        skew_join(credits, play_counts, "track_id")
        .groupBy("artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(plays_without_genre).alias("plays_without_genre"),
        )
    )
    pending = pending_artists(artists, artist_genres).drop("artist_name")
    return pending.join(plays_by_artist, "artist_id", "left").fillna(0)


def _flag_tracks_with_genre(credits: DataFrame, artist_genres: DataFrame) -> DataFrame:
    tagged_artists = (
        artist_genres.select("artist_id").distinct().withColumn("tagged", lit(True))
    )
    return (
        skew_join(credits, tagged_artists, "artist_id", "left")
        .groupBy("track_id")
        .agg((count("tagged") > 0).alias("has_genre"))
    )


def _sorted_distinct(values: Column) -> Column:
    return sort_array(array_distinct(values))
