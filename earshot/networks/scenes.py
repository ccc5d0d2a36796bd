"""Detect communities (scenes) of artists and the listeners they share.

Uses label propagation to optimise bipartite modularity (Barber and Clark, Physical Review E 2009).
It runs directly on the listener-artist links, so no artist pairs or listener pairs are generated.
"""

from collections.abc import Callable
from contextlib import ExitStack
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    struct,
    xxhash64,
)

from earshot.execution import materialize, materialize_job
from earshot.operators.blocks import BLOCK, BlockPartitioner, join_in_blocks, kept
from earshot.operators.joins import skew_join
from earshot.star import PLAY_KEY, filter_known_credits

SIDES = ("listener_id", "artist_id")
# Modularity ranges from -1 to 1. Gains below this threshold are floating-point error.
MIN_MODULARITY_GAIN = 1e-12
LINKS_PER_BLOCK = 5_000_000


class Communities(NamedTuple):
    """Each node's community (``scene``), total link ``weight`` and within-community share of it (``affinity``)."""

    artists: DataFrame
    listeners: DataFrame


class _BlockLayout(NamedTuple):
    """For each side of the graph, the ``links`` partitioned by its nodes and their ``routes`` to the other side."""

    blocks: BlockPartitioner
    links: dict[str, DataFrame]
    routes: dict[str, DataFrame]


def build_listening_links(fact: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one link per listener and played artist. ``weight`` is log-scaled so that repeat plays do not dominate.

    A play counts once per artist credited on any track referenced by its duplicate records.
    """
    artist_plays = (
        skew_join(fact, credits, "track_id").select(*PLAY_KEY, "artist_id").distinct()
    )
    return artist_plays.groupBy(*SIDES).agg(log1p(count("*")).alias("weight"))


def detect_communities(links: DataFrame) -> Communities:
    """Start with one community per artist, then alternately reassign listeners and artists to their best community.

    Stops when no artist moves or modularity stops increasing. No iteration can decrease it, so this always converges.
    ``links`` is read several times and should be materialized. It is shuffled once per side; iterations shuffle
    only community labels.
    """
    total_weight = links.agg(F.sum("weight")).first()[0] or 1.0
    with ExitStack() as caches:
        layout = _partition_links(
            links, lambda df, key: caches.enter_context(kept(df, key))
        )
        listeners, artists = (
            layout.links[side]
            .groupBy(side, BLOCK)
            .agg(F.sum("weight").alias("weight"))
            .drop(BLOCK)
            for side in SIDES
        )
        listeners = listeners.withColumn("scene", lit(None).cast("bigint"))
        artists = materialize(artists.withColumn("scene", xxhash64("artist_id")))
        modularity = -1.0
        while True:
            listeners = materialize(
                _assign_communities(links, listeners, artists, total_weight, layout)
            )
            artists = materialize(
                _assign_communities(links, artists, listeners, total_weight, layout)
            )
            num_moved, new_modularity = artists.agg(
                count_if("moved"), F.sum("surplus") / total_weight
            ).first()
            if not num_moved or new_modularity - modularity < MIN_MODULARITY_GAIN:
                return Communities(
                    *(side.drop("moved", "surplus") for side in (artists, listeners))
                )
            modularity = new_modularity


def _partition_links(
    links: DataFrame, cache_fn: Callable[[DataFrame, str], DataFrame] = lambda df, _: df
) -> _BlockLayout:
    """Partition the links into blocks. ``cache_fn`` is called with each resulting DataFrame and its join key."""
    blocks = BlockPartitioner.holding(
        links.sparkSession, links.count(), LINKS_PER_BLOCK
    )
    partitioned_links, routes = {}, {}
    for side, other_side in permutations(SIDES):
        partitioned_links[side] = cache_fn(blocks.place(links, side), other_side)
        routes[side] = cache_fn(
            partitioned_links[side].groupBy(side, BLOCK).agg(blocks.route(other_side)),
            side,
        )
    return _BlockLayout(blocks, partitioned_links, routes)


def _assign_communities(
    links: DataFrame,
    nodes: DataFrame,
    neighbours: DataFrame,
    total_weight: float,
    layout: _BlockLayout | None = None,
) -> DataFrame:
    """Assign each node to the community where its link weight most exceeds the weight expected by chance."""
    node_key, neighbour_key = SIDES if SIDES[0] in nodes.columns else reversed(SIDES)
    blocks, partitioned_links, routes = layout or _partition_links(links)
    volumes = neighbours.groupBy("scene").agg(F.sum("weight").alias("volume"))
    members = blocks.place(
        skew_join(neighbours.select(neighbour_key, "scene"), volumes, "scene"),
        neighbour_key,
    )
    # Sort by community so that repeated labels and volumes compress well in the shuffle.
    messages = blocks.send(
        join_in_blocks(
            members, routes[neighbour_key], neighbour_key
        ).sortWithinPartitions("scene")
    )
    community_weights = (
        join_in_blocks(partitioned_links[node_key], messages, neighbour_key)
        .groupBy(node_key, BLOCK, "scene")
        .agg(F.sum("weight").alias("tie"), F.max("volume").alias("volume"))
    )
    # Round so that run-to-run differences in floating-point sums do not affect the assignment.
    excess_weight = F.round(
        col("tie") - col("weight") * col("volume") / total_weight, 9
    )
    current_labels = blocks.place(
        nodes.select(node_key, "weight", col("scene").alias("before")), node_key
    )
    return (
        join_in_blocks(community_weights, current_labels, node_key)
        .groupBy(node_key, BLOCK)
        .agg(
            F.max(
                struct(
                    excess_weight.alias("surplus"), "scene", "tie", "weight", "before"
                )
            ).alias("best")
        )
        .select(node_key, "best.*")
        .withColumns(
            {
                "affinity": col("tie") / col("weight"),
                "moved": ~col("scene").eqNullSafe(col("before")),
            }
        )
        .drop("tie", "before")
    )


def find_artist_communities(
    fact: DataFrame, credits: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return every artist with its community, which is named after the artist with the highest link weight.

    ``affinity`` is the share of an artist's link weight that comes from listeners in its community. An
    artist with no plays forms a singleton community, with an affinity of 0.
    """

    def assign_artists() -> DataFrame:
        links = materialize(
            build_listening_links(fact, filter_known_credits(credits, artists))
        )
        return detect_communities(links).artists.join(artists, "artist_id")

    members = materialize_job(fact.sparkSession, assign_artists)
    top_artist = F.min(struct(-F.round("weight", 9), "artist_id", "artist_name"))
    communities = members.groupBy("scene").agg(
        top_artist.alias("leader"), count("*").alias("size")
    )
    artist_communities = skew_join(
        members.select("artist_id", "scene", "affinity"), communities, "scene"
    )
    return artists.join(artist_communities, "artist_id", "left").select(
        "artist_id",
        "artist_name",
        coalesce("leader.artist_id", "artist_id").alias("community_id"),
        coalesce("leader.artist_name", "artist_name").alias("community_name"),
        coalesce("size", lit(1)).alias("community_size"),
        coalesce(F.round("affinity", 6), lit(0.0)).alias("affinity"),
    )
