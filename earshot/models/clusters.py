"""Cluster listeners by genre profile with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from earshot.execution import materialize
from earshot.operators.joins import skew_join
from earshot.operators.keys import with_ids

# Effectively unlimited: each k-means iteration lowers the cost, so the centroids always converge.
MAX_ITERATIONS = 2**31 - 1
# A small bucket count keeps genre indices nearly contiguous, which keeps the centroid vectors short.
FEATURE_ID_BUCKETS = 16


def cluster_listeners(profiles: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Return each listener's ``cluster_no`` and Euclidean ``distance`` from that cluster's centroid.

    ``profiles`` has one ``genre_share`` for each listener and ``genre_id`` they have played.
    """
    # Round so that floating-point differences from summation order don't produce distinct points.
    shares = materialize(
        profiles.select(
            "listener_id", "genre_id", F.round("genre_share", 12).alias("share")
        )
    )
    genre_indices = with_ids(
        shares.select("genre_id").distinct(),
        "axis",
        ["genre_id"],
        lanes=FEATURE_ID_BUCKETS,
    )
    max_index = genre_indices.agg(F.max("axis")).first()[0]
    if max_index is None:
        return shares.select(
            "listener_id", lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )

    features = materialize(
        skew_join(shares, genre_indices, "genre_id")
        .groupBy("listener_id")
        .agg(sort_array(collect_list(struct("axis", "share"))).alias("entries"))
        .select(
            "listener_id",
            _sparse_vector(max_index + 1, col("entries.axis"), col("entries.share")),
        )
    )
    # The block solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, solver="row", predictionCol="cluster_no"
    ).fit(features)
    return _compute_centroid_distances(
        shares, model.transform(features).select("listener_id", "cluster_no")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from its JSON form, the only way to do so without leaving the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(column.alias(name) for name, column in fields.items()))
    as_json = to_json(struct(vector.alias("features")))
    return from_json(as_json, StructType().add("features", VectorUDT()))[
        "features"
    ].alias("features")


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the distance from each listener's profile p to their cluster centroid m.

    Uses |p - m|^2 = |m|^2 + sum(p * (p - 2m)), which needs only the genres the listener has played.
    """
    clustered_shares = shares.join(assignments, "listener_id")
    sums = clustered_shares.groupBy("cluster_no", "genre_id").agg(
        F.sum("share").alias("total")
    )
    centroids = (
        sums.join(assignments.groupBy("cluster_no").count(), "cluster_no")
        .select("cluster_no", "genre_id", (col("total") / col("count")).alias("mean"))
        .withColumn(
            "mean_norm", F.sum(col("mean") ** 2).over(Window.partitionBy("cluster_no"))
        )
    )
    squared_distance = F.max("mean_norm") + F.sum(
        col("share") * (col("share") - 2 * col("mean"))
    )
    return (
        skew_join(clustered_shares, centroids, ["cluster_no", "genre_id"])
        .groupBy("listener_id", "cluster_no")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
