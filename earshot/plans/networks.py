"""Graph and similarity queries over artists, genres and listeners."""

from pyspark.sql import DataFrame, SparkSession

from earshot.networks import credits, fans, lookalikes, overlap, scenes
from earshot.sources.tables import Tables


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of artists credited together, with their shared tracks and plays."""
    tables = Tables(spark, data_dir)
    return overlap.find_collaborations(tables.credits, tables.artists, tables.plays)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between genres that co-occur on the same artists."""
    tables = Tables(spark, data_dir)
    return overlap.mine_genre_rules(tables.artist_genres, tables.genres)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's five most similar artists by fan overlap."""
    tables = Tables(spark, data_dir)
    return fans.similar_artists(tables.plays, tables.credits)


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listener pairs whose sets of played artists have a Jaccard similarity of at least 0.5."""
    tables = Tables(spark, data_dir)
    return lookalikes.similar_listeners(tables.fact, tables.credits)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, which links artists by shared credits."""
    tables = Tables(spark, data_dir)
    return credits.components(tables.artists, tables.credits)


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    tables = Tables(spark, data_dir)
    return credits.compute_pagerank(tables.artists, tables.credits)


def propagate_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest genres for untagged artists using label propagation over the collaboration graph."""
    tables = Tables(spark, data_dir)
    return credits.propagate_genre_labels(
        tables.artists, tables.credits, tables.artist_genres
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that share listeners, without using tags."""
    tables = Tables(spark, data_dir)
    return scenes.find_artist_communities(tables.fact, tables.credits, tables.artists)
