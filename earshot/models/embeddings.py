"""Track embeddings learned from play order by iterative neighbour averaging (Rychalska et al., ICONIP 2021).

Each track starts with a random vector, which is repeatedly replaced by the normalised mean of the tracks played
immediately before and after it. Track pairs are partitioned into blocks once and cached. Each iteration replicates
the vectors to the blocks that need them, where a join and an aggregation compute the updated vectors.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    lit,
    size,
    sqrt,
    when,
    xxhash64,
)

from earshot.execution import materialize
from earshot.operators.blocks import (
    BLOCK,
    ROUTE,
    BlockPartitioner,
    join_in_blocks,
    kept,
)
from earshot.operators.joins import union_by_name
from earshot.operators.pairs import explode_both_directions
from earshot.reports.habits import with_next_track

# Each play also counts as its own context, which damps oscillation and retains tracks with no neighbours.
SELF_CONTEXT_WEIGHT = 0.5
PLAYS_PER_BLOCK = 30_000_000


def train_track_embeddings(
    plays: DataFrame, dimensions: int = 32, passes: int = 5
) -> DataFrame:
    """Return a unit-length ``embedding`` per played track; the dot product of two is their cosine similarity."""
    timestamped_plays = plays.filter(isnotnull("played_at"))
    blocks = BlockPartitioner.holding(
        plays.sparkSession, timestamped_plays.count(), PLAYS_PER_BLOCK
    )
    # Shuffle hashes, which are much smaller than track ids. On a hash collision, retry with the next seed.
    for seed in count():
        with (
            kept(
                _count_cooccurrences(timestamped_plays, blocks, seed), "context"
            ) as cooccurrences,
            kept(_build_track_index(cooccurrences, blocks), "track") as track_index,
        ):
            if track_index.filter(size("ids") > 1).isEmpty():
                return materialize(
                    _compute_embeddings(
                        cooccurrences, track_index, blocks, dimensions, passes
                    )
                )


def _track_hash(seed: int) -> Column:
    return when(isnotnull("track_id"), xxhash64(lit(seed), "track_id"))


def _count_cooccurrences(
    plays: DataFrame, blocks: BlockPartitioner, seed: int
) -> DataFrame:
    """Count co-occurrences ``n`` per ``track`` and ``context``. Self-context rows also carry the ``track_id``."""
    transitions = (
        with_next_track(plays.withColumn("track_id", _track_hash(seed)))
        .dropna()
        .toDF("a", "b")
    )
    neighbours = transitions.select(
        explode_both_directions("track", "context"), lit(1.0).alias("n")
    )
    self_context = {
        "track": _track_hash(seed),
        "context": _track_hash(seed),
        "n": lit(SELF_CONTEXT_WEIGHT),
    }
    pairs = union_by_name(
        [neighbours, plays.select("track_id").dropna().withColumns(self_context)]
    )
    # Sorting makes adjacent rows similar, which improves shuffle compression.
    partitioned = blocks.place(pairs.sortWithinPartitions("track", "context"), "track")
    return partitioned.groupBy("context", "track", "track_id", BLOCK).agg(
        F.sum("n").alias("n")
    )


def _build_track_index(cooccurrences: DataFrame, blocks: BlockPartitioner) -> DataFrame:
    """Return each hash's ``ids``, ``total`` count and route. Co-occurrence is symmetric, so its own rows suffice."""
    return (
        cooccurrences.groupBy(
            "track", BLOCK, "track_id", blocks.home("context").alias("to")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("track", BLOCK)
        .agg(
            collect_list("track_id").alias("ids"),
            F.sum("n").alias("total"),
            collect_set("to").alias(ROUTE),
        )
    )


def _compute_embeddings(
    cooccurrences: DataFrame,
    track_index: DataFrame,
    blocks: BlockPartitioner,
    dimensions: int,
    passes: int,
) -> DataFrame:
    def send_messages(senders: DataFrame, value: Column | str) -> DataFrame:
        return blocks.send(
            senders.select(col("track").alias("context"), "total", value, ROUTE)
        )

    track_id = col("ids")[0]
    # Use one expression per dimension, since higher-order array functions do not support code generation.
    axes = range(dimensions)
    norm = sqrt(expr(" + ".join(f"vector[{axis}] * vector[{axis}]" for axis in axes)))
    messages = send_messages(track_index, track_id.alias("context_id")).withColumn(
        "norm", lit(1)
    )
    coordinates = [f"xxhash64(context_id, 'x{axis}') / power(2, 63)" for axis in axes]
    for _ in range(passes):
        # Down-weight popular tracks, which co-occur with almost everything.
        weighted = join_in_blocks(cooccurrences, messages, "context").withColumn(
            "weight", col("n") / sqrt("total")
        )
        sums = (
            expr(f"float(sum({coordinate} * weight / norm))")
            for coordinate in coordinates
        )
        vectors = join_in_blocks(
            weighted.groupBy("track", BLOCK).agg(array(*sums).alias("vector")),
            track_index,
            "track",
        )
        messages = send_messages(vectors, "vector").withColumn("norm", norm)
        coordinates = [f"vector[{axis}]" for axis in axes]
    unit_vector = array(
        *(expr(f"float({coordinate} / norm)") for coordinate in coordinates)
    )
    return vectors.withColumn("norm", norm).select(
        track_id.alias("track_id"), unit_vector.alias("embedding")
    )
