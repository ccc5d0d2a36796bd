"""Audit reports on ingested polls, potentially missed plays and data that the load ignores.

``parsed`` is always the output of :func:`earshot.history.polls.parse_and_deduplicate_polls`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from earshot.execution import materialize
from earshot.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to_hours,
    micros_between,
)
from earshot.history.normalize import item_credits
from earshot.history.polls import (
    ACCEPTED,
    HOURS_BETWEEN_RUNS,
    POLL_LIMIT,
    explode_poll_items,
)
from earshot.operators.bloom import apply_bloom_filter
from earshot.operators.joins import skew_join, union_by_name
from earshot.operators.keys import exclude_existing_keys, first_per_key
from earshot.operators.sequences import with_earlier_max
from earshot.star import PLAY_KEY

LATE_AFTER_HOURS = 24
TRACK_FIELDS = ("track_name", "album_name", "duration_ms")
RUN_METRIC_COLUMNS = (
    "polls",
    "rejected_polls",
    "item_count",
    "new_plays",
    "new_tracks",
    "new_artists",
    "late_plays",
)


def summarize_runs(
    parsed: DataFrame, fact: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count received and rejected polls, and first-seen plays, tracks and artists, for each six-hourly run."""
    run_start = floor_to_hours("fetched_at", HOURS_BETWEEN_RUNS)
    items = explode_poll_items(parsed)

    def find_new_keys(
        df: DataFrame, existing: DataFrame, key_cols: Sequence[str], metric: str
    ) -> DataFrame:
        first_seen = df.groupBy(*key_cols).agg(F.min(run_start).alias("run_start"))
        return exclude_existing_keys(first_seen, existing, key_cols).withColumn(
            metric, lit(1)
        )

    is_late = (
        micros_between("played_at", "run_start") > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    metric_dfs = [
        parsed.select(
            run_start.alias("run_start"),
            lit(1).alias("polls"),
            when(col("verdict") != ACCEPTED, 1).alias("rejected_polls"),
            when(col("verdict") == ACCEPTED, col("item_count")).alias("item_count"),
        ),
        find_new_keys(items, fact, PLAY_KEY, "new_plays").withColumn(
            "late_plays", is_late.cast("int")
        ),
        find_new_keys(items, tracks, ["track_id"], "new_tracks"),
        find_new_keys(item_credits(items), artists, ["artist_id"], "new_artists"),
    ]
    totals = (
        coalesce(F.sum(metric), lit(0)).alias(metric) for metric in RUN_METRIC_COLUMNS
    )
    return union_by_name(metric_dfs).groupBy("run_start").agg(*totals)


def classify_load_outcomes(
    items: DataFrame, fact_before: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return the first fact row for each distinct play in a load, with two outcome flags.

    ``inserted`` is true if the play was new. ``behind`` is true if the listener already had a later play stored.
    """
    incoming_keys = materialize(items.select(*PLAY_KEY).distinct())
    existing = first_per_key(
        apply_bloom_filter(fact_before, incoming_keys, PLAY_KEY), PLAY_KEY, ["play_id"]
    )
    plays = union_by_name(
        [
            existing.join(incoming_keys, PLAY_KEY, "left_semi"),
            inserted.withColumn("is_new", lit(True)),
        ]
    )
    listener_plays = apply_bloom_filter(fact_before, incoming_keys, ["listener_id"])
    latest_stored = listener_plays.groupBy("listener_id").agg(
        F.max("played_at").alias("newest_stored")
    )
    return skew_join(plays, latest_stored, "listener_id", "left").select(
        "listener_id",
        "played_at",
        isnotnull("is_new").alias("inserted"),
        (col("newest_stored") > col("played_at")).eqNullSafe(True).alias("behind"),
        "play_id",
        "track_id",
    )


def find_poll_gaps(parsed: DataFrame, fact: DataFrame) -> DataFrame:
    """Find polls at the item limit that start after the listener's last known play, indicating possible data loss."""
    poll_ranges = materialize(
        parsed.filter(col("verdict") == ACCEPTED).select(
            "poll_id",
            "listener_id",
            "fetched_at",
            "item_count",
            array_min("items.played_at").alias("gap_end"),
            array_max("items.played_at").alias("newest"),
        )
    )
    with_prior_max = with_earlier_max(
        poll_ranges, "listener_id", "fetched_at", "poll_id", "newest"
    )
    latest_stored = fact.groupBy("listener_id").agg(
        F.max("played_at").alias("newest_stored")
    )
    return (
        skew_join(
            with_prior_max.filter(col("item_count") >= POLL_LIMIT),
            latest_stored,
            "listener_id",
            "left",
        )
        .select(
            "poll_id",
            "listener_id",
            greatest("earlier_max", "newest_stored").alias("gap_start"),
            "gap_end",
        )
        .filter(col("gap_start") < col("gap_end"))
        .withColumn(
            "gap_seconds", micros_between("gap_start", "gap_end") / MICROS_PER_SECOND
        )
    )


def estimate_losses_by_interval(
    plays: DataFrame, intervals: Sequence[int] = (1, 2, 3, 6, 12, 24)
) -> DataFrame:
    """Estimate the plays lost to the poll limit and the listeners affected, for each polling interval in hours."""
    overflow = greatest(col("plays") - POLL_LIMIT, lit(0))
    return (
        plays.groupBy("listener_id", floor_to_hours("played_at", 1).alias("hour_start"))
        .count()
        .withColumn("interval_hours", explode(lit(list(intervals))))
        .groupBy(
            "interval_hours",
            "listener_id",
            floor_to_hours("hour_start", col("interval_hours")),
        )
        .agg(F.sum("count").alias("plays"))
        .groupBy("interval_hours")
        .agg(
            count_if(overflow > 0).alias("overflowing_polls"),
            count_distinct(when(overflow > 0, col("listener_id"))).alias(
                "listeners_affected"
            ),
            F.sum(overflow).alias("lost_plays"),
            (F.sum(overflow) / F.sum("plays")).alias("lost_share"),
        )
    )


def find_metadata_drift(
    parsed: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Find polled names, albums and durations that differ from the stored values, which loads never overwrite."""

    def unpivot_field(entity: Column, id_field: str, field_name: str) -> Column:
        return struct(
            lit(field_name).alias("field_name"),
            entity[id_field].alias("entity_id"),
            entity[field_name].cast("string").alias("value"),
        )

    def unpivot_track(track: Column) -> Column:
        return array(
            *(
                unpivot_field(track, "track_id", field_name)
                for field_name in TRACK_FIELDS
            )
        )

    def unpivot_artists(artist_array: Column) -> Column:
        return transform(
            artist_array,
            lambda artist: unpivot_field(artist, "artist_id", "artist_name"),
        )

    item_fields = transform(
        "items",
        lambda item: concat(unpivot_track(item), unpivot_artists(item["artists"])),
    )
    polled = (
        parsed.select("fetched_at", inline(array_distinct(flatten(item_fields))))
        .groupBy("field_name", "entity_id", col("value").alias("polled_value"))
        .agg(
            count("*").alias("polls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    row = struct("*")
    stored = union_by_name(
        [
            tracks.select(inline(unpivot_track(row))),
            artists.select(inline(unpivot_artists(array(row)))),
        ]
    )
    return (
        skew_join(
            polled,
            stored.withColumnRenamed("value", "stored_value"),
            ["field_name", "entity_id"],
        )
        .filter(~col("polled_value").eqNullSafe(col("stored_value")))
        .select(
            "field_name",
            "entity_id",
            "polled_value",
            "stored_value",
            "polls",
            "first_seen",
            "last_seen",
        )
    )
