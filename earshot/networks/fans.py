"""Exact top-k artist similarity based on shared fans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, sqrt

from earshot.execution import materialize
from earshot.operators.joins import skew_join, union_by_name
from earshot.operators.keys import set_fingerprint
from earshot.operators.pairs import (
    TILE_SIZE,
    explode_both_directions,
    tiled_join,
    generate_tiled_pairs,
)
from earshot.operators.ranking import top_per_group
from earshot.star import count_by_artist, count_by_track

MIN_PLAYS_PER_FAN = 3
MIN_SHARED_FANS = 2
DECIMALS = 6


def similar_artists(
    plays: DataFrame, credits: DataFrame, k: int = 5, hub_breadth: int = TILE_SIZE
) -> DataFrame:
    """Return each artist's top ``k`` matches by cosine similarity of fan sets, requiring at least two shared fans.

    ``hub_breadth`` affects performance only; every listener is fully counted. A listener who is a fan of more
    artists than that is a hub, and a hub's artists are never expanded into all pairs. Artists with
    a single fan cannot qualify and are filtered out before pairing.
    """
    play_counts = count_by_artist(
        count_by_track(plays, "listener_id"), credits, "listener_id"
    )
    all_fans = materialize(
        play_counts.filter(col("plays") >= MIN_PLAYS_PER_FAN).drop("plays")
    )
    fan_counts = (
        all_fans.groupBy("artist_id")
        .agg(count("*").alias("fans"))
        .filter(col("fans") >= MIN_SHARED_FANS)
    )
    fans = materialize(skew_join(all_fans, fan_counts, "artist_id", "left_semi"))
    hubs = (
        fans.groupBy("listener_id")
        .agg((count("*") > hub_breadth).alias("is_hub"))
        .filter("is_hub")
    )

    if hubs.isEmpty():
        overlaps = _count_shared_fans(fans)
    else:
        non_hub_fans, hub_fans = (
            skew_join(fans, hubs, "listener_id", how)
            for how in ("left_anti", "left_semi")
        )
        overlaps = _with_hub_fans(
            _count_shared_fans(materialize(non_hub_fans)), hub_fans, fan_counts, k
        )
    return _rank_similar_artists(overlaps, fan_counts, k)


def _rank_similar_artists(
    overlaps: DataFrame, fan_counts: DataFrame, k: int
) -> DataFrame:
    with_counts = skew_join(overlaps, fan_counts, "artist_id")
    with_counts = skew_join(
        with_counts,
        fan_counts.toDF("similar_artist_id", "other_fans"),
        "similar_artist_id",
    )
    return _top_k_by_similarity(with_counts, ["artist_id"], k).select(
        "artist_id", "rank_no", "similar_artist_id", "shared_fans", "similarity"
    )


def _count_shared_fans(fans: DataFrame) -> DataFrame:
    return (
        generate_tiled_pairs(fans, "listener_id", "artist_id")
        .groupBy(col("a.artist_id").alias("a"), col("b.artist_id").alias("b"))
        .agg(count("*").alias("shared_fans"))
        .select(
            explode_both_directions("artist_id", "similar_artist_id"), "shared_fans"
        )
    )


def _top_k_by_similarity(
    overlaps: DataFrame, group_keys: list[str], k: int
) -> DataFrame:
    cosine = F.round(
        col("shared_fans") / sqrt(col("fans").cast("double") * col("other_fans")),
        DECIMALS,
    )
    scored = overlaps.filter(col("shared_fans") >= MIN_SHARED_FANS).withColumn(
        "similarity", cosine
    )
    return top_per_group(
        scored, group_keys, [desc("similarity"), "similar_artist_id"], k
    )


def _with_hub_fans(
    overlaps: DataFrame, hub_fans: DataFrame, fan_counts: DataFrame, k: int
) -> DataFrame:
    """Add shared hub counts to the overlaps, plus any pairs that could reach the top ``k`` through hubs alone.

    Artists with the same set of hubs form a hub group (``circle``), so shared hubs are counted per pair of groups.
    Considering hubs only, group members with the same fan count differ only by id. They all have
    the same top matches, and only those with the lowest ids can be a top match for another artist.
    """
    hub_groups = hub_fans.groupBy("artist_id").agg(
        set_fingerprint("listener_id").alias("circle"), count("*")
    )
    members = materialize(
        hub_groups.toDF("artist_id", "circle", "hubs").join(fan_counts, "artist_id")
    )
    hubs_by_group = materialize(
        skew_join(hub_fans, members, "artist_id")
        .select("listener_id", "circle")
        .distinct()
    )
    total_overlaps = materialize(
        _add_shared_hub_counts(overlaps, members, hubs_by_group)
    )

    eligible = members.filter(col("hubs") >= MIN_SHARED_FANS)
    query_artists = materialize(
        _find_hub_match_candidates(eligible, total_overlaps, fan_counts, k)
    )
    query_hubs, candidate_hubs = (
        skew_join(hubs_by_group, side, "circle", "left_semi")
        for side in _get_distinct_hub_groups(query_artists, eligible)
    )
    shared_hubs = (
        tiled_join(query_hubs, materialize(candidate_hubs), "listener_id", "circle")
        .groupBy(col("a.circle").alias("circle"), col("b.circle").alias("other_circle"))
        .agg(count("*").alias("shared_fans"))
    )

    # Keep k + 1 rows, since an artist may appear among its own group's matches.
    others = eligible.drop("hubs").toDF(
        "similar_artist_id", "other_circle", "other_fans"
    )
    representatives = top_per_group(
        others, ["other_circle", "other_fans"], ["similar_artist_id"], k + 1
    )
    candidates = skew_join(
        shared_hubs.filter(col("shared_fans") >= MIN_SHARED_FANS),
        representatives,
        "other_circle",
    )
    group_keys = ["circle", "fans"]
    top_matches = _top_k_by_similarity(
        skew_join(candidates, query_artists.select(group_keys).distinct(), "circle"),
        group_keys,
        k + 1,
    )
    hub_overlaps = skew_join(query_artists, top_matches, group_keys).filter(
        col("artist_id") != col("similar_artist_id")
    )
    return (
        union_by_name([total_overlaps, hub_overlaps])
        .groupBy("artist_id", "similar_artist_id")
        .agg(F.max("shared_fans").alias("shared_fans"))
    )


def _get_distinct_hub_groups(*memberships: DataFrame) -> list[DataFrame]:
    return [members.select("circle").distinct() for members in memberships]


def _add_shared_hub_counts(
    overlaps: DataFrame, members: DataFrame, hubs_by_group: DataFrame
) -> DataFrame:
    """Add shared hubs to ``shared_fans``, counting them only for the hub group pairs that occur in ``overlaps``."""
    hub_groups = members.select("artist_id", "circle")
    pair_keys = ["circle", "other_circle"]
    pairs = skew_join(overlaps, hub_groups, "artist_id", "left")
    pairs = skew_join(
        pairs,
        hub_groups.toDF("similar_artist_id", "other_circle"),
        "similar_artist_id",
        "left",
    )
    left_hubs = skew_join(
        pairs.select(pair_keys).dropna().distinct(), hubs_by_group, "circle"
    )
    shared_hubs = skew_join(
        left_hubs,
        hubs_by_group.toDF("listener_id", "other_circle"),
        ["listener_id", "other_circle"],
    )
    shared_fans = col("shared_fans") + coalesce("count", lit(0))
    return skew_join(
        pairs, shared_hubs.groupBy(pair_keys).count(), pair_keys, "left"
    ).select("artist_id", "similar_artist_id", shared_fans.alias("shared_fans"))


def _find_hub_match_candidates(
    members: DataFrame, overlaps: DataFrame, fan_counts: DataFrame, k: int
) -> DataFrame:
    """Return the members whose top ``k`` could still gain a match that shares only hubs.

    The cosine similarity of such a match is at most ``sqrt(hubs / fans)``.
    """
    thresholds = (
        _rank_similar_artists(overlaps, fan_counts, k)
        .filter(col("rank_no") == k)
        .select("artist_id", "similarity")
    )
    can_reach_top_k = (
        sqrt(col("hubs") / col("fans"))
        >= coalesce("similarity", lit(0.0)) - 10**-DECIMALS
    )
    return (
        members.join(thresholds, "artist_id", "left")
        .filter(can_reach_top_k)
        .drop("similarity")
    )
