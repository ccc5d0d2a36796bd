"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from earshot.execution import materialize
from earshot.operators.joins import skew_join

HOPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` in the undirected edge list ``(a, b)``.

    Each pass contracts every node into the minimum-hash node within a few hops. This shrinks any graph,
    including long chains and hubs, by a constant factor on average, so the number of passes is
    logarithmic and the first is the most expensive. Nodes that only have self-loops are excluded.
    """
    label_mappings = []
    for pass_no in count():
        edges = materialize(_normalize_edges(edges))
        if edges.isEmpty():
            break
        label_mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=f"pass {pass_no}"))
        )
        edges = _relabel(
            _relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: str) -> DataFrame:
    """Label each node with the minimum-hash node within ``HOPS_PER_PASS`` hops, including itself."""
    endpoints = edges.select(array("a", "b").alias("hearers")).withColumn(
        "node", explode("hearers")
    )
    outgoing = endpoints.withColumn(
        "ticket", struct(xxhash64(lit(seed), "node"), "node")
    )
    for _ in range(HOPS_PER_PASS):
        incoming = outgoing.select(explode("hearers").alias("node"), "ticket")
        min_hashes = incoming.groupBy("node").agg(F.min("ticket").alias("ticket"))
        outgoing = skew_join(endpoints, min_hashes, "node")
    return min_hashes.select("node", col("ticket.node").alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = skew_join(df, mapping, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
