"""Artist collaborations and genre co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from earshot.execution import materialize
from earshot.functions.text import strip
from earshot.operators.joins import skew_join
from earshot.operators.pairs import explode_both_directions, generate_tiled_pairs
from earshot.star import count_by_track, filter_known_genre_links


def find_collaborations(
    credits: DataFrame, artists: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return each pair of co-credited artists, with their shared track count and total plays of those tracks.

    Pairs with the same name are treated as one artist with two ids and are excluded.
    """
    with_names = skew_join(
        credits,
        artists.select("artist_id", strip("artist_name").alias("name")),
        "artist_id",
    )
    with_plays = materialize(
        skew_join(with_names, count_by_track(plays), "track_id", "left")
    )
    return (
        generate_tiled_pairs(with_plays, "track_id", "artist_id")
        .filter(col("a.name") != col("b.name"))
        .groupBy(
            col("a.artist_id").alias("artist_a"), col("b.artist_id").alias("artist_b")
        )
        .agg(
            count("*").alias("shared_tracks"),
            coalesce(F.sum("a.plays"), lit(0)).alias("plays"),
        )
    )


def mine_genre_rules(
    artist_genres: DataFrame, genres: DataFrame, min_artists: int = 2
) -> DataFrame:
    """Return association rules, in both directions, for genre pairs shared by at least ``min_artists`` artists."""
    links = materialize(filter_known_genre_links(artist_genres, genres).distinct())
    num_tagged_artists = links.agg(count_distinct("artist_id")).scalar()
    genre_counts = links.groupBy("genre_id").count().join(genres, "genre_id")
    cooccurrences = (
        generate_tiled_pairs(links, "artist_id", "genre_id")
        .groupBy(col("a.genre_id").alias("a"), col("b.genre_id").alias("b"))
        .agg(count("*").alias("artists"))
        .filter(col("artists") >= min_artists)
        .select(explode_both_directions("genre_id", "other_id"), "artists")
    )
    with_counts = skew_join(cooccurrences, genre_counts, "genre_id")
    confidence = col("artists") / col("count")
    return skew_join(
        with_counts,
        genre_counts.toDF("other_id", "other_count", "other_genre_name"),
        "other_id",
    ).select(
        "genre_name",
        "other_genre_name",
        "artists",
        confidence.alias("confidence"),
        (confidence * num_tagged_artists / col("other_count")).alias("lift"),
    )
