"""Merge crowdsourced genre tags that differ only in case, spaces or hyphens."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, lower, translate

from earshot.operators.joins import skew_join
from earshot.operators.keys import first_per_key


def get_canonical_spellings(genres: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Map each ``genre_id`` to its most used spelling (``main_id``, ``main_name``), preferring the oldest on ties."""
    usage_counts = artist_genres.groupBy("genre_id").count()
    spellings = genres.withColumn("folded", translate(lower("genre_name"), " -", ""))
    most_used_first = [-coalesce("count", lit(0)), "genre_id"]
    canonical = first_per_key(
        spellings.join(usage_counts, "genre_id", "left"),
        ["folded"],
        most_used_first,
        ["folded", "genre_id", "genre_name"],
    )
    matched = skew_join(
        spellings, canonical.toDF("folded", "main_id", "main_name"), "folded"
    )
    return matched.select("genre_id", "main_id", "main_name")


def merge_genre_links(genres: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Remap artist-genre links to their canonical spelling, counting the source links merged into each."""
    return (
        skew_join(
            artist_genres, get_canonical_spellings(genres, artist_genres), "genre_id"
        )
        .groupBy(
            "artist_id",
            col("main_id").alias("genre_id"),
            col("main_name").alias("genre_name"),
        )
        .agg(count("*").alias("merged_links"))
    )
