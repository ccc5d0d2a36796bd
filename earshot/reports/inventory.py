"""Reports on warehouse contents: row counts, column profiles and plays with their dimension attributes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline_outer,
    isnull,
    lit,
    sort_array,
    struct,
)

from earshot.operators.bloom import apply_bloom_filter
from earshot.operators.joins import skew_join, union_by_name
from earshot.schema import ARTIST_GENRES, ARTISTS, CREDITS, GENRES, PLAYS, TRACKS, Table
from earshot.sources.warehouse import Batch, Warehouse
from earshot.star import count_by_track


def count_rows(
    spark: SparkSession, tables: Iterable[Table], **batches: Batch
) -> DataFrame:
    """Return row counts, with one row per table and one column per named batch."""
    dfs = []
    for table in tables:
        table_name_expr = f"'{table.name}' AS table_name"
        dfs.append(spark.sql(f"SELECT {table_name_expr}, '' AS batch"))
        for name, batch in batches.items():
            if table in batch:
                dfs.append(
                    batch[table].selectExpr(table_name_expr, f"'{name}' AS batch")
                )
    counts = (count_if(col("batch") == name).alias(name) for name in batches)
    return union_by_name(dfs).groupBy("table_name").agg(*counts)


def profile_columns(tables: Batch) -> DataFrame:
    """Return each column's position, data type, null count and table row count. Each table is scanned once."""

    def profile_table(table: Table, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(table.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(dtype).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_count"),
            )
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        )
        return df.agg(array(*column_stats).alias("columns")).select(
            inline_outer("columns")
        )

    return union_by_name(profile_table(table, df) for table, df in tables.items())


def with_play_details(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Enrich fact rows with track columns, plus ``artist_ids`` and ``artist_names`` sorted by artist id."""
    tracks, credits = (
        apply_bloom_filter(warehouse.read(table), fact, ["track_id"])
        for table in (TRACKS, CREDITS)
    )
    track_artists = (
        skew_join(credits, warehouse.read(ARTISTS), "artist_id")
        .groupBy("track_id")
        .agg(sort_array(collect_list(struct("artist_id", "artist_name"))).alias("cast"))
    )
    track_details = tracks.join(track_artists, "track_id", "left")
    return skew_join(fact, track_details, "track_id", "left").select(
        *PLAYS.columns,
        "track_name",
        "album_name",
        "duration_ms",
        coalesce("cast.artist_id", array()).alias("artist_ids"),
        coalesce("cast.artist_name", array()).alias("artist_names"),
    )


def with_link_counts(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Add the distinct artist and genre counts of each row's track."""
    credits = apply_bloom_filter(warehouse.read(CREDITS), fact, ["track_id"])
    counts = (
        skew_join(credits, warehouse.read(ARTIST_GENRES), "artist_id", "left")
        .groupBy("track_id")
        .agg(
            count_distinct("artist_id").alias("artist_count"),
            count_distinct("genre_id").alias("genre_count"),
        )
    )
    enriched = skew_join(fact, counts, "track_id", "left").fillna(
        0, ["artist_count", "genre_count"]
    )
    return enriched.select(*fact.columns, "artist_count", "genre_count")


def compute_genre_reach(warehouse: Warehouse) -> DataFrame:
    """Count the artists, tracks, plays and listeners of every genre in the genre dimension."""
    links = warehouse.read(ARTIST_GENRES)
    track_genres = (
        skew_join(warehouse.read(CREDITS), links, "artist_id")
        .select("track_id", "genre_id")
        .distinct()
    )
    listener_plays = (
        skew_join(
            count_by_track(warehouse.read(PLAYS), "listener_id"),
            track_genres,
            "track_id",
        )
        .groupBy("genre_id", "listener_id")
        .agg(F.sum("plays").alias("plays"))
    )
    return (
        union_by_name([warehouse.read(GENRES), links, track_genres, listener_plays])
        .groupBy("genre_id")
        .agg(
            count("artist_id").alias("artists"),
            count("track_id").alias("tracks"),
            coalesce(F.sum("plays"), lit(0)).alias("plays"),
            count("listener_id").alias("listeners"),
        )
        .join(warehouse.read(GENRES), "genre_id")
        .select("genre_name", "artists", "tracks", "plays", "listeners")
    )
