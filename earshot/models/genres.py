"""Predict an artist's genre from the artists it shares listeners and tracks with."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from earshot.execution import materialize
from earshot.networks.scenes import build_listening_links
from earshot.operators.blocks import BLOCK, BlockPartitioner, join_in_blocks
from earshot.operators.joins import skew_join, union_by_name

HOLDOUT_FOLDS = 5
# Each link fans out to every genre of its listener or track, so a block holds several times as many sums as links.
LINKS_PER_BLOCK = 1_000_000


def predict_genres(
    artist_ids: DataFrame, known_genres: DataFrame, credits: DataFrame, fact: DataFrame
) -> DataFrame:
    """Add a ``genre_id`` and a ``confidence`` from 0 to 1 to each artist, using ``known_genres`` as training labels.

    Each listener and track (a ``witness``) has a genre profile: the share of its tagged artists in each
    genre. The prediction is the genre with the highest weighted mean share across the artist's linked profiles,
    and that mean is the confidence. Artists with no linked profile get the most common genre, with a confidence of 0.
    """
    links = materialize(
        union_by_name(
            [
                build_listening_links(fact, credits).withColumn(
                    "witness", concat(lit("listener "), "listener_id")
                ),
                credits.withColumns(
                    {"witness": concat(lit("track "), "track_id"), "weight": lit(1.0)}
                ),
            ]
        ).select("witness", "artist_id", "weight")
    )
    # Add a null-genre row per tagged artist; its totals are the denominators of the genre shares.
    labels = union_by_name(
        [known_genres.distinct(), known_genres.select("artist_id").distinct()]
    )
    profiles = (
        skew_join(links, labels, "artist_id")
        .groupBy("witness", "genre_id")
        .agg(F.sum("weight").alias("seen"))
        .groupBy("witness")
        .agg(
            sort_array(collect_list(struct("seen", "genre_id"))).alias("all"),
            F.max("seen").alias("all_seen"),
        )
        .select("witness", "all.genre_id", "all.seen", "all_seen")
    )
    blocks = BlockPartitioner.holding(
        links.sparkSession, links.count(), LINKS_PER_BLOCK
    )
    sort_key = struct(-F.round("support", 9), "genre_id", "support")
    predictions = (
        _compute_genre_support(
            skew_join(links, artist_ids, "artist_id", "left_semi"), profiles, blocks
        )
        .groupBy("artist_id", BLOCK)
        .agg(
            F.min(when(isnotnull("genre_id"), sort_key)).alias("best"),
            F.max("support").alias("possible"),
        )
    )
    fallback_genre = (
        known_genres.groupBy("genre_id")
        .count()
        .agg(F.min(struct(-col("count"), "genre_id"))["genre_id"])
    )
    return artist_ids.join(predictions, "artist_id", "left").select(
        *artist_ids.columns,
        coalesce("best.genre_id", fallback_genre.scalar()).alias("genre_id"),
        coalesce(F.round(col("best.support") / col("possible"), 6), lit(0.0)).alias(
            "confidence"
        ),
    )


def _compute_genre_support(
    links: DataFrame, profiles: DataFrame, blocks: BlockPartitioner
) -> DataFrame:
    """Compute ``support`` per artist and genre: the weighted sum of the genre's share across linked profiles.

    Each profile is shuffled as a single row and exploded only in the blocks that aggregate its artists.
    """
    routes = links.groupBy("witness").agg(blocks.route("artist_id"))
    return (
        join_in_blocks(
            blocks.place(links, "artist_id"),
            blocks.send(profiles.join(routes, "witness")),
            "witness",
        )
        .select(
            "artist_id",
            BLOCK,
            "weight",
            "all_seen",
            inline(arrays_zip("genre_id", "seen")),
        )
        .groupBy("artist_id", BLOCK, "genre_id")
        .agg(F.sum(col("weight") * (col("seen") / col("all_seen"))).alias("support"))
    )


def predict_with_holdout(
    artists: DataFrame, artist_genres: DataFrame, credits: DataFrame, fact: DataFrame
) -> DataFrame:
    """Predict genres for untagged artists and for a fifth of the tagged artists, which are held out from training.

    Compare the ``held_out`` rows with their stored genres to estimate the accuracy of the other predictions.
    """
    in_test_fold = crc32(col("artist_id").cast("binary")) % HOLDOUT_FOLDS == 0
    training = artist_genres.filter(~in_test_fold).join(
        artists, "artist_id", "left_semi"
    )
    tagged = (
        artist_genres.select("artist_id").distinct().withColumn("tagged", lit(True))
    )
    target_artists = (
        artists.join(tagged, "artist_id", "left")
        .select("artist_id", isnotnull("tagged").alias("held_out"))
        .filter(~col("held_out") | in_test_fold)
    )
    return predict_genres(target_artists, training, credits, fact)
