"""Queries that train models on listening history. Predictive models hold out part of the data for testing."""

from pyspark.sql import DataFrame, SparkSession

from earshot.models import clusters, embeddings, forecast, genres, recommend
from earshot.models.holdout import PERIOD_DAYS, exclude_holdout_period
from earshot.reports.listeners import taste_profiles
from earshot.sources.tables import Tables


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists to each listener, holding out the last four weeks from training."""
    tables = Tables(spark, data_dir)
    return recommend.recommend_artists(
        exclude_holdout_period(tables.fact), tables.credits
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from listeners and collaborators, for untagged artists and a 20% holdout of tagged artists."""
    tables = Tables(spark, data_dir)
    return genres.predict_with_holdout(
        tables.artists, tables.artist_genres, tables.credits, tables.fact
    )


def listener_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into eight clusters by the genres they play."""
    tables = Tables(spark, data_dir)
    return clusters.cluster_listeners(
        taste_profiles(
            tables.plays, tables.credits, tables.artist_genres, tables.genres
        )
    )


def forecast_listener_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each listener's plays for the last four weeks from earlier history, alongside the actual count."""
    return forecast.forecast_plays(Tables(spark, data_dir).fact, days_ago=PERIOD_DAYS)


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a unit-length embedding per track, so that tracks played in similar contexts have similar vectors."""
    return embeddings.train_track_embeddings(Tables(spark, data_dir).plays)
