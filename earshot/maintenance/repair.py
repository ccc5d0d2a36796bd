"""Run all star schema repairs in one job, applying each to the output of the previous step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    sort_array,
)

from earshot.execution import materialize
from earshot.maintenance.artists import match_migrated_artists
from earshot.maintenance.plays import deduplicate_plays
from earshot.maintenance.recordings import find_duplicate_recordings
from earshot.maintenance.spellings import get_canonical_spellings
from earshot.operators.joins import remap_ids, skew_join, union_by_name
from earshot.schema import ARTIST_GENRES, ARTISTS, CREDITS, GENRES, PLAYS, TRACKS
from earshot.sources.warehouse import Batch, Warehouse
from earshot.star import count_by_track, get_track_genres


def repair_star(star: Batch, target: Warehouse) -> DataFrame:
    """Merge duplicate plays, duplicate artists, genre spellings and re-released tracks, and write the result.

    Surviving rows keep their ids, and foreign keys are remapped to them. ``target`` must not contain the tables yet.
    Returns each written track with the number of source tracks it represents, its play count, artists and genres.
    """
    artist_mapping = materialize(
        match_migrated_artists(star[ARTISTS]).select("artist_id", "target_id").dropna()
    )
    artists = star[ARTISTS].join(artist_mapping, "artist_id", "left_anti")
    credits = materialize(remap_ids(star[CREDITS], artist_mapping).distinct())
    artist_genres = materialize(
        remap_ids(star[ARTIST_GENRES], artist_mapping).distinct()
    )

    spellings = get_canonical_spellings(star[GENRES], artist_genres).select(
        "genre_id", "main_id"
    )
    genre_mapping = materialize(spellings.filter("genre_id <> main_id"))
    recordings = find_duplicate_recordings(star[TRACKS], credits, artists).select(
        "track_id", "recording_id"
    )
    track_mapping = materialize(recordings.filter("track_id <> recording_id"))

    written = target.write_new(
        {
            ARTISTS: artists,
            TRACKS: star[TRACKS].join(track_mapping, "track_id", "left_anti"),
            GENRES: star[GENRES].join(genre_mapping, "genre_id", "left_anti"),
            CREDITS: remap_ids(credits, track_mapping).distinct(),
            ARTIST_GENRES: remap_ids(artist_genres, genre_mapping).distinct(),
            PLAYS: remap_ids(deduplicate_plays(star[PLAYS]), track_mapping),
        }
    )
    return _build_track_report(written, track_mapping)


def _build_track_report(star: Batch, track_mapping: DataFrame) -> DataFrame:
    track_genres = get_track_genres(star[CREDITS], star[ARTIST_GENRES], star[GENRES])
    report_inputs = [
        star[TRACKS].select("track_id", lit(1).alias("stored_tracks")),
        track_mapping.select(
            col("recording_id").alias("track_id"), lit(1).alias("stored_tracks")
        ),
        count_by_track(star[PLAYS]),
        star[CREDITS],
        skew_join(track_genres, star[GENRES], "genre_id"),
    ]
    return (
        union_by_name(report_inputs)
        .groupBy("track_id")
        .agg(
            F.sum("stored_tracks").alias("merged_tracks"),
            coalesce(F.sum("plays"), lit(0)).alias("plays"),
            sort_array(collect_list("artist_id")).alias("artist_ids"),
            sort_array(collect_set("genre_name")).alias("genre_names"),
        )
        .dropna(subset="merged_tracks")
    )
