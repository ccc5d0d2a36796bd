"""The collaboration graph, in which artists are neighbours if they are credited on the same track.

A track with ``n`` artists implies ``n^2`` edges. These jobs pass messages through the track instead,
which takes ``n`` rows, and never enumerate an artist's neighbours on its largest track (its anchor track).
Artists with the same set of shared tracks form an equivalence group, whose neighbours are computed once,
for its representative.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, struct

from earshot.execution import materialize
from earshot.operators.components import connected_components
from earshot.operators.joins import skew_join, union_by_name
from earshot.operators.keys import exclude_existing_keys, first_per_key, set_fingerprint
from earshot.star import filter_known_credits

CHECKPOINT_INTERVAL = 5


def get_shared_credits(artists: DataFrame, credits: DataFrame) -> DataFrame:
    """Return known artists' credits on multi-artist tracks, with the track's artist count as ``cast_size``."""
    known_credits = filter_known_credits(credits, artists)
    artist_counts = known_credits.groupBy("track_id").agg(
        F.count("*").alias("cast_size")
    )
    return skew_join(
        known_credits, artist_counts.filter(col("cast_size") > 1), "track_id"
    )


def group_equivalent_artists(shared_credits: DataFrame) -> DataFrame:
    """Group artists by track set, adding the group's lowest id (``delegate_id``) and size (``troupe_size``)."""
    fingerprints = shared_credits.groupBy("artist_id").agg(
        set_fingerprint("track_id").alias("repertoire")
    )
    representatives = fingerprints.groupBy("repertoire").agg(
        F.min("artist_id").alias("delegate_id"), F.count("*").alias("troupe_size")
    )
    return skew_join(fingerprints, representatives, "repertoire").drop("repertoire")


def get_representative_credits(
    shared_credits: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the credits of the representatives from :func:`group_equivalent_artists`, with ``troupe_size``."""
    return skew_join(
        shared_credits,
        members.filter("artist_id = delegate_id").drop("delegate_id"),
        "artist_id",
    )


def get_anchor_tracks(shared_credits: DataFrame) -> DataFrame:
    """Return each artist's track with the most credited artists, as ``home_id`` and ``home_size``."""
    largest_track = F.max(
        struct(col("cast_size").alias("home_size"), col("track_id").alias("home_id"))
    )
    return (
        shared_credits.groupBy("artist_id")
        .agg(largest_track.alias("home"))
        .select("artist_id", "home.*")
    )


def find_external_neighbours(
    shared_credits: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Pair each ``artist_id`` with each ``neighbour_id`` not on its anchor track, plus the latter's ``troupe_size``."""
    other_credits = skew_join(
        shared_credits.drop("troupe_size"), anchors, "artist_id"
    ).filter(col("track_id") != col("home_id"))
    track_artists = shared_credits.select(
        "track_id", col("artist_id").alias("neighbour_id"), "troupe_size"
    )
    # Artists with the same anchor track have the same external neighbours on a given track, so compute these once.
    external = skew_join(
        other_credits.select("track_id", "home_id").distinct(),
        track_artists,
        "track_id",
    ).join(
        track_artists.withColumnRenamed("track_id", "home_id"),
        ["home_id", "neighbour_id"],
        "left_anti",
    )
    neighbours = skew_join(other_credits, external, ["track_id", "home_id"])
    return neighbours.select("artist_id", "neighbour_id", "troupe_size").distinct()


def components(artists: DataFrame, credits: DataFrame) -> DataFrame:
    """Return every artist with the id (lowest artist id) and size of its connected component."""
    known_credits = filter_known_credits(credits, artists)
    min_artist_ids = known_credits.groupBy("track_id").agg(
        F.min("artist_id").alias("a")
    )
    edges = skew_join(known_credits, min_artist_ids, "track_id").select(
        "a", col("artist_id").alias("b")
    )
    labels = connected_components(edges).withColumnRenamed("node", "artist_id")
    labelled = materialize(
        artists.join(labels, "artist_id", "left").select(
            "artist_id", coalesce("label", "artist_id").alias("label")
        )
    )
    summaries = labelled.groupBy("label").agg(
        F.min("artist_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(labelled, summaries, "label").drop("label")


def compute_pagerank(
    artists: DataFrame, credits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute every artist's neighbour count and PageRank ``score``, with edges weighted by shared tracks.

    Isolated artists (dangling nodes) distribute their score uniformly. They all have the same score, so
    their contribution is computed as a scalar and only connected artists are shuffled.
    """
    shared_credits = materialize(get_shared_credits(artists, credits))
    flows = materialize(_build_score_flows(shared_credits))
    anchors = get_anchor_tracks(shared_credits)
    num_artists = max(artists.count(), 1)
    num_isolated = num_artists - anchors.count()

    base_score = 1 / num_artists
    scores = anchors.select("artist_id", lit(base_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        base_score = (1 - damping + damping * num_isolated * base_score) / num_artists
        pools = (
            skew_join(flows, scores, "artist_id")
            .groupBy("pool_id")
            .agg(F.sum(col("score") * col("share")).alias("pooled"))
        )
        scores = (
            skew_join(flows, pools, "pool_id")
            .groupBy("artist_id")
            .agg(
                (base_score + damping * F.sum(col("pooled") * col("gain"))).alias(
                    "score"
                )
            )
        )

    members = materialize(group_equivalent_artists(shared_credits))
    external = find_external_neighbours(
        materialize(get_representative_credits(shared_credits, members)), anchors
    )
    group_counts = external.groupBy(col("artist_id").alias("delegate_id")).agg(
        F.sum("troupe_size").alias("outside")
    )
    external_counts = skew_join(members, group_counts, "delegate_id")
    return (
        artists.join(anchors, "artist_id", "left")
        .join(external_counts, "artist_id", "left")
        .join(scores, "artist_id", "left")
        .fillna({"home_size": 1, "outside": 0, "score": base_score})
        .select(
            "artist_id",
            (col("home_size") - 1 + col("outside")).alias("neighbours"),
            "score",
        )
    )


def _build_score_flows(shared_credits: DataFrame) -> DataFrame:
    """Build artist-pool edges: an artist contributes ``share`` of its score and receives ``gain`` times the pool's sum.

    Each track is a pool. This also returns an artist's own contribution once per track, so each
    artist has a separate pool with a negative gain that cancels these self-loops.
    """
    out_weights = shared_credits.groupBy("artist_id").agg(
        (1 / F.sum(col("cast_size") - 1)).alias("share"), F.count("*").alias("tracks")
    )
    track_pools = skew_join(shared_credits, out_weights, "artist_id").select(
        "artist_id",
        concat(lit("track "), "track_id").alias("pool_id"),
        "share",
        lit(1).alias("gain"),
    )
    correction_pools = out_weights.select(
        "artist_id",
        concat(lit("artist "), "artist_id").alias("pool_id"),
        "share",
        (-col("tracks")).alias("gain"),
    )
    return track_pools.unionByName(correction_pools)


def propagate_genre_labels(
    artists: DataFrame, credits: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Suggest a genre for each untagged artist by propagating labels from tagged artists.

    In each round, an unlabelled artist takes the most common genre among its labelled neighbours.
    Only artists labelled in the previous round (the frontier) can have unlabelled neighbours, so only they vote.
    ``round_no`` is the round in which an artist was labelled; all result columns are null for unreachable artists.
    """
    shared_credits = materialize(get_shared_credits(artists, credits))
    members = materialize(group_equivalent_artists(shared_credits))
    shared_credits = materialize(get_representative_credits(shared_credits, members))

    def count_by_group(df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = df.join(members, "artist_id").groupBy(
            col("delegate_id").alias("artist_id"), *extra_keys
        )
        return grouped.agg(F.count("*").alias("voices"))

    # Untagged artists in an equivalence group receive the same votes, so they are processed as a single node.
    untagged = exclude_existing_keys(
        artists.select("artist_id"), artist_genres, ["artist_id"]
    )
    pending = materialize(
        get_anchor_tracks(shared_credits)
        .join(count_by_group(untagged), "artist_id")
        .drop("home_size")
    )
    external = materialize(find_external_neighbours(shared_credits, pending))

    round_results = []
    frontier = count_by_group(artist_genres.distinct(), "genre_id")
    for round_no in count(1):
        labels = materialize(
            pending.join(
                _select_genres_by_vote(pending, frontier, shared_credits, external),
                "artist_id",
                "left",
            )
        )
        frontier = labels.dropna(subset="genre_id").drop("home_id")
        round_results.append(frontier.withColumn("round_no", lit(round_no)))
        if frontier.isEmpty():
            break
        pending = labels.filter(isnull("genre_id")).select(*pending.columns)
    assigned = skew_join(
        members,
        union_by_name(round_results).withColumnRenamed("artist_id", "delegate_id"),
        "delegate_id",
    )
    return untagged.join(assigned, "artist_id", "left").select(
        "artist_id", "genre_id", "round_no", "votes"
    )


def _select_genres_by_vote(
    pending: DataFrame,
    frontier: DataFrame,
    shared_credits: DataFrame,
    external_neighbours: DataFrame,
) -> DataFrame:
    """Return the top-voted ``genre_id`` and its ``votes`` for each pending artist adjacent to the frontier.

    A genre with no votes from external neighbours can win only if it ranks first on the artist's anchor track.
    """
    order_by = [-col("votes"), "genre_id"]
    votes = frontier.select("artist_id", "genre_id", "voices")
    anchor_votes = (
        skew_join(shared_credits, votes, "artist_id")
        .groupBy(col("track_id").alias("home_id"), "genre_id")
        .agg(F.sum("voices").alias("votes"))
    )
    external_votes = (
        skew_join(
            external_neighbours,
            votes.withColumnRenamed("artist_id", "neighbour_id"),
            "neighbour_id",
        )
        .groupBy("artist_id", "genre_id")
        .agg(F.sum("voices").alias("outside_votes"))
        .join(pending, "artist_id")
    )
    candidates = [
        skew_join(
            pending, first_per_key(anchor_votes, ["home_id"], order_by), "home_id"
        ),
        skew_join(
            external_votes, anchor_votes, ["home_id", "genre_id"], "left"
        ).withColumn("votes", coalesce("votes", lit(0)) + col("outside_votes")),
    ]
    return first_per_key(
        union_by_name(candidates),
        ["artist_id"],
        order_by,
        ["artist_id", "genre_id", "votes"],
    )
