"""Find track ids that are separate releases of the same recording."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from earshot.execution import materialize
from earshot.functions.text import normalize_name
from earshot.operators.joins import skew_join
from earshot.operators.keys import set_fingerprint
from earshot.operators.sequences import (
    number_runs,
    slot_of,
    aggregate_slot_spans,
    run_window,
)

MAX_DURATION_DIFF_MS = 2_000
RECORDING_KEY = ["title", "cast"]


def find_duplicate_recordings(
    tracks: DataFrame, credits: DataFrame, artists: DataFrame
) -> DataFrame:
    """Group tracks with the same title and artists whose consecutive durations differ by at most two seconds.

    This is a gaps-and-islands problem: a group ends wherever a song's sorted durations have a larger gap,
    so no pairwise comparison is needed. Each group's ``recording_id`` is its lowest track id.
    """
    durations = tracks.dropna(subset="duration_ms").select(
        "track_id", normalize_name("track_name").alias("title"), "duration_ms"
    )
    songs = materialize(
        durations.join(_fingerprint_track_artists(credits, artists), "track_id")
    )

    duration = col("duration_ms")
    spans = aggregate_slot_spans(
        songs,
        RECORDING_KEY,
        duration,
        MAX_DURATION_DIFF_MS,
        F.min("track_id").alias("lowest_id"),
    )
    groups = number_runs(spans, RECORDING_KEY, MAX_DURATION_DIFF_MS).select(
        *RECORDING_KEY,
        "slot",
        F.min("lowest_id").over(run_window(RECORDING_KEY)).alias("recording_id"),
        F.sum("members").over(run_window(RECORDING_KEY)).alias("group_size"),
    )
    bucketed = songs.select(
        "track_id", *RECORDING_KEY, slot_of(duration, MAX_DURATION_DIFF_MS)
    )
    duplicates = skew_join(
        bucketed, groups.filter(col("group_size") > 1), [*RECORDING_KEY, "slot"]
    )
    return duplicates.select("track_id", "recording_id", "group_size")


def _fingerprint_track_artists(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Hash each track's set of artist names to a fingerprint whose size is independent of the artist count."""
    credit_names = skew_join(
        credits,
        artists.select("artist_id", normalize_name("artist_name").alias("name")),
        "artist_id",
    )
    return (
        credit_names.select("track_id", "name")
        .distinct()
        .groupBy("track_id")
        .agg(set_fingerprint("name").alias("cast"))
    )
