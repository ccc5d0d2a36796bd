"""Merge migrated artists, which use their name as their id, into the matching artists with a service id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from earshot.execution import materialize
from earshot.functions.text import strip
from earshot.operators.joins import remap_ids, skew_join
from earshot.schema import ARTIST_GENRES, ARTISTS, CREDITS
from earshot.sources.warehouse import Warehouse


def match_migrated_artists(artists: DataFrame) -> DataFrame:
    """Match migrated artists to live ones by name, counting ``candidates`` and setting ``target_id`` if unique."""
    is_migrated = col("artist_id") == col("artist_name")
    live_by_name = (
        artists.filter(~is_migrated)
        .groupBy(strip("artist_name").alias("artist_name"))
        .agg(count("*").alias("candidates"), F.min("artist_id").alias("live_id"))
    )
    n_candidates = coalesce("candidates", lit(0))
    status = (
        when(n_candidates == 1, "merged")
        .when(n_candidates > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return (
        artists.filter(is_migrated)
        .join(live_by_name, "artist_name", "left")
        .select(
            "artist_id",
            n_candidates.alias("candidates"),
            status.alias("status"),
            when(n_candidates == 1, col("live_id")).alias("target_id"),
        )
    )


def reconcile_artists(
    artists: DataFrame, credits: DataFrame, artist_genres: DataFrame, target: Warehouse
) -> DataFrame:
    """Write the merged artists and both bridge tables to ``target``, which must not contain them yet.

    Returns the result of :func:`match_migrated_artists` with the number of tracks and genres that each merge
    added to its target artist.
    """
    matches = materialize(match_migrated_artists(artists))
    id_mapping = matches.dropna(subset="target_id").select("artist_id", "target_id")
    target.write_new(
        {
            ARTISTS: artists.join(id_mapping, "artist_id", "left_anti"),
            CREDITS: remap_ids(credits, id_mapping).distinct(),
            ARTIST_GENRES: remap_ids(artist_genres, id_mapping).distinct(),
        }
    )
    return (
        matches.join(
            _count_moved(credits, id_mapping, "tracks_moved"), "artist_id", "left"
        )
        .join(
            _count_moved(artist_genres, id_mapping, "genres_moved"), "artist_id", "left"
        )
        .fillna(0, ["tracks_moved", "genres_moved"])
    )


def _count_moved(bridge: DataFrame, id_mapping: DataFrame, count_col: str) -> DataFrame:
    target_links = bridge.withColumnRenamed("artist_id", "target_id")
    moved = skew_join(bridge, id_mapping, "artist_id").join(
        target_links, target_links.columns, "left_anti"
    )
    return moved.groupBy("artist_id").agg(count("*").alias(count_col))
