"""Queries that enrich artists with genres and audit the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from earshot.execution import repartition_small_scan
from earshot.genres import audit
from earshot.genres.enrich import (
    TAG_ANSWERS,
    artist_outcomes,
    enrich_artists,
    look_up,
    pending_artists,
)
from earshot.genres.responses import with_genres
from earshot.operators.joins import skew_join, union_by_name
from earshot.plans.places import open_warehouse
from earshot.schema import ARTIST_GENRES, GENRES
from earshot.sources.tables import Tables
from earshot.sources.tag_service import TagLookup, landed_lookup


def artists_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artists that have no genre yet, with their lookup names."""
    tables = Tables(spark, data_dir)
    return pending_artists(tables.artists, tables.artist_genres)


def tag_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookup: TagLookup | None = None,
) -> DataFrame:
    """Look up each pending name once and store the raw responses. Uses the landed responses by default."""
    pending = artists_missing_genres(spark, data_dir)
    responses = look_up(pending, lookup or _build_landed_lookup(spark, data_dir))
    stored_responses = open_warehouse(spark, warehouse_dir).append(
        {TAG_ANSWERS: responses}
    )[TAG_ANSWERS]
    return (
        pending.groupBy("lookup_name")
        .agg(count("*").alias("artists"))
        .join(stored_responses, "lookup_name")
    )


def parse_tag_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tag service response into a status and its first five tags."""
    parsed = with_genres(repartition_small_scan(Tables(spark, data_dir).tag_responses))
    return parsed.select("response_id", "lookup_name", "status", "genres").distinct()


def enrich_artist_genres(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookup: TagLookup | None = None,
) -> DataFrame:
    """Enrich artists that have no genres and return all artist-genre links with genre names and an ``is_new`` flag."""
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    existing_links = warehouse.read(ARTIST_GENRES)
    previous_load_no = warehouse.latest_load(ARTIST_GENRES)
    enrich_artists(warehouse, lookup or _build_landed_lookup(spark, data_dir))

    new_links = warehouse.added_after(ARTIST_GENRES, previous_load_no)
    links = union_by_name(
        [
            existing_links.withColumn("is_new", lit(False)),
            new_links.withColumn("is_new", lit(True)),
        ]
    )
    links_with_names = skew_join(links, warehouse.read(GENRES), "genre_id")
    return links_with_names.select("artist_id", "genre_id", "genre_name", "is_new")


def enrichment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending artists by the outcome of one enrichment pass, including failure reasons."""
    pending = artists_missing_genres(spark, data_dir)
    return audit.summarize_outcomes(
        artist_outcomes(
            pending, look_up(pending, _build_landed_lookup(spark, data_dir))
        )
    )


def enrichment_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs per pending artist until a lookup succeeds or the responses are exhausted."""
    return audit.retry_history(
        artists_missing_genres(spark, data_dir), Tables(spark, data_dir).tag_responses
    )


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly genre coverage of plays, breaking down unmatched plays by the missing link."""
    tables = Tables(spark, data_dir)
    return audit.genre_coverage(tables.plays, tables.credits, tables.artist_genres)


def enrichment_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays that would gain a genre for each pending artist, to prioritize manual tagging."""
    tables = Tables(spark, data_dir)
    return audit.lookup_priorities(
        tables.plays, tables.credits, tables.artists, tables.artist_genres
    )


def stale_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists whose stored genres differ from the tag service's latest usable response."""
    tables = Tables(spark, data_dir)
    return audit.find_stale_genres(
        tables.artists,
        tables.artist_genres,
        tables.genres,
        repartition_small_scan(tables.tag_responses),
    )


def _build_landed_lookup(spark: SparkSession, data_dir: str) -> TagLookup:
    return landed_lookup(Tables(spark, data_dir).tag_responses)
