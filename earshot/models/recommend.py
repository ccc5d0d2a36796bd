"""Recommend artists that are popular in a listener's community and that the listener has not played."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, floor, lit, sequence

from earshot.execution import materialize
from earshot.networks.scenes import SIDES, detect_communities, build_listening_links
from earshot.operators.blocks import BLOCK, BlockPartitioner, join_in_blocks
from earshot.operators.joins import skew_join, union_by_name
from earshot.operators.ranking import top_per_group, with_position

PAGE = ["chart", "page"]
PAGE_SIZE = 16
OVERALL_CHART = "overall"
# Each listener-artist link generates two or more candidates, all of which are sorted within the block.
LINKS_PER_BLOCK = 1_000_000


def recommend_artists(fact: DataFrame, credits: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unplayed artists for each listener.

    An artist's ``score`` is its listener count within the listener's community, plus a fraction
    below 1 that increases with its overall listener count. The top ``k`` are exact without scoring every
    listener-artist pair: for a listener who has played ``n`` artists, they must be among the
    first ``n + k`` entries of the community chart or the overall chart.
    """
    links = materialize(build_listening_links(fact, credits))
    communities = detect_communities(links).listeners
    members = communities.select(
        "listener_id", col("scene").cast("string").alias("chart")
    )

    ranked = with_position(
        materialize(_build_charts(links, members)), "chart", "score", "artist_id"
    )
    # Paginate the charts so that each page is replicated only to the blocks whose listeners need it.
    pages = ranked.select(
        "chart", floor(col("position") / PAGE_SIZE).alias("page"), "artist_id", "score"
    )
    last_page = floor((col("count") + k - 1) / PAGE_SIZE)
    required_pages = materialize(
        members.join(links.groupBy("listener_id").count(), "listener_id")
        .withColumn("chart", explode(array("chart", lit(OVERALL_CHART))))
        .select(
            "listener_id", "chart", explode(sequence(lit(0), last_page)).alias("page")
        )
    )
    blocks = BlockPartitioner.holding(
        links.sparkSession, links.count(), LINKS_PER_BLOCK
    )
    replicated_pages = blocks.send(
        pages.join(required_pages.groupBy(PAGE).agg(blocks.route("listener_id")), PAGE)
    )
    candidates = join_in_blocks(
        blocks.place(required_pages, "listener_id"), replicated_pages, *PAGE
    )
    scored = candidates.groupBy(*SIDES, BLOCK).agg(F.max("score").alias("score"))
    unplayed = join_in_blocks(
        scored, blocks.place(links, "listener_id"), *SIDES, how="left_anti"
    )
    top_k = top_per_group(
        unplayed, ["listener_id", BLOCK], [desc("score"), "artist_id"], k
    )
    return top_k.select("listener_id", "rank_no", "artist_id", "score")


def _build_charts(links: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each artist's ``score`` in the overall chart and in the chart of every community that plays it."""
    listener_count = count("*")
    overall = links.groupBy("artist_id").agg(
        (listener_count / (listener_count + 1)).alias("score")
    )
    counts = (
        skew_join(links, members, "listener_id").groupBy("chart", "artist_id").count()
    )
    per_community = skew_join(counts, overall, "artist_id").withColumn(
        "score", col("count") + col("score")
    )
    return union_by_name(
        [per_community.drop("count"), overall.withColumn("chart", lit(OVERALL_CHART))]
    )
