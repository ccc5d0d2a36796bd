"""Test the models against baselines on held-out data, and on very small datasets."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr

from earshot import Tables
from earshot.models import clusters, embeddings, forecast, genres
from earshot.models.holdout import exclude_holdout_period, with_age
from earshot.plans import models, sql
from earshot.schema import PLAYS
from tests.support import (
    assert_same,
    parse_utc,
    make_df,
    collect_rows,
    run_sql,
    sorted_rows,
)

PLAYS_WITH_AGE_SQL = f"(SELECT *, max(utc::DATE) OVER () - utc::DATE AS age FROM ({sql.statement('distinct_plays')}))"


def query_sets_by_key(data_dir: str, statement: str) -> dict[object, set]:
    values_by_key = defaultdict(set)
    for key, value in collect_rows(run_sql(data_dir, statement)):
        values_by_key[key].add(value)
    return values_by_key


def get_artists_by_listener(data_dir: str, predicate: str) -> dict[int, set[str]]:
    pairs_sql = f"""
        SELECT listener_id, artist_id
        FROM fact_recently_played JOIN bridge_track_artists USING (track_id)
        JOIN {PLAYS_WITH_AGE_SQL} USING (listener_id, played_at) WHERE {predicate}
    """
    return query_sets_by_key(data_dir, pairs_sql)


def get_validated_recommendations(spark, data_dir: str) -> dict[int, set[str]]:
    """Return each listener's recommended artists, asserting that they are unheard, ranked and complete."""
    train_artists = get_artists_by_listener(data_dir, "age >= 28")
    all_artists = set().union(*train_artists.values())
    recommendations = defaultdict(list)
    for listener, *entry in sorted_rows(models.recommend_artists(spark, data_dir)):
        recommendations[listener].append(entry)
    assert recommendations.keys() == {
        listener for listener, heard in train_artists.items() if heard != all_artists
    }
    for listener, entries in recommendations.items():
        ranks, artists, scores = map(list, zip(*entries))
        unheard = all_artists - train_artists[listener]
        assert ranks == list(range(1, min(10, len(unheard)) + 1))
        assert len(set(artists) & unheard) == len(artists)
        assert scores == sorted(scores, reverse=True)
    return {
        listener: {artist for _, artist, _ in entries}
        for listener, entries in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train = get_artists_by_listener(sample_dir, "age >= 28")
    holdout = get_artists_by_listener(sample_dir, "age < 28")
    listener_counts = Counter(artist for heard in train.values() for artist in heard)
    ranking = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        listener: set([artist for artist in ranking if artist not in heard][:10])
        for listener, heard in train.items()
    }

    def count_hits(recommended: dict[int, set[str]]) -> int:
        return sum(
            len(artists & holdout[listener])
            for listener, artists in recommended.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, sample_dir)
    ) > 1.2 * count_hits(baseline)


def test_recommendations_are_complete_with_few_unheard_artists(spark, awkward_dir):
    assert any(
        len(artists) < 10
        for artists in get_validated_recommendations(spark, awkward_dir).values()
    )


def test_predicted_genres_beat_most_frequent_genre_baseline(spark, sample_dir):
    labels = query_sets_by_key(
        sample_dir,
        "SELECT * FROM bridge_artist_genres SEMI JOIN dim_artists USING (artist_id)",
    )
    held_out = {artist for artist in labels if crc32(artist.encode()) % 5 == 0}
    [(top_genre, _)] = Counter(
        genre for artist in labels.keys() - held_out for genre in labels[artist]
    ).most_common(1)
    untagged = {
        row[0]
        for row in collect_rows(
            run_sql(sample_dir, sql.statement("artists_missing_genres"))
        )
    }

    predictions = models.predict_missing_genres(spark, sample_dir).collect()
    assert sorted(row.artist_id for row in predictions) == sorted(held_out | untagged)
    assert all(
        0 <= row.confidence <= 1 and row.held_out == (row.artist_id in held_out)
        for row in predictions
    )
    accuracy = np.mean(
        [row.genre_id in labels[row.artist_id] for row in predictions if row.held_out]
    )
    assert (
        accuracy > np.mean([top_genre in labels[artist] for artist in held_out]) + 0.3
    )


def test_held_out_genres_do_not_leak_into_predictions(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)

    def predict(artist_genres_df):
        return genres.predict_with_holdout(
            tables.artists, artist_genres_df, tables.credits, tables.fact
        )

    masked_genre_id = expr("if(crc32(artist_id) % 5 = 0, 999, genre_id)")
    assert_same(
        predict(tables.artist_genres.withColumn("genre_id", masked_genre_id)),
        predict(tables.artist_genres),
    )


def test_equal_profiles_share_cluster_with_fewer_profiles_than_clusters(spark):
    shares = [(1, 5, 0.1 + 0.2), (1, 6, 0.7), (2, 5, 0.3), (2, 6, 0.7), (3, 9, 1.0)]
    profiles_df = spark.createDataFrame(
        shares, "listener_id long, genre_id long, genre_share double"
    )
    (_, first, _), (_, second, _), (_, third, distance) = sorted_rows(
        clusters.cluster_listeners(profiles_df)
    )
    assert first == second != third
    assert distance == pytest.approx(0, abs=1e-7)


def test_forecast_beats_previous_period_baselines(spark, sample_dir):
    counts_sql = f"""
        SELECT listener_id, count(*) FILTER (age BETWEEN 28 AND 55) AS previous_plays,
               count(*) FILTER (age < 28) AS actual_plays
        FROM {PLAYS_WITH_AGE_SQL} GROUP BY ALL HAVING max(age) >= 28
    """
    result = models.forecast_listener_plays(spark, sample_dir).toArrow()
    assert_same(result.drop_columns("predicted_plays"), run_sql(sample_dir, counts_sql))

    previous, actual, predicted = (
        result[name].to_numpy() for name in result.column_names[1:]
    )
    assert (predicted >= 0).all()
    assert abs(predicted - actual).mean() < min(
        abs(baseline - actual).mean() for baseline in (previous, previous.mean())
    )


def test_holdout_period_does_not_leak_into_forecast(spark, sample_dir):
    fact_df = Tables(spark, sample_dir).fact
    filtered_df = with_age(fact_df).filter("age = 0 OR age >= 28").drop("age")
    assert filtered_df.count() < fact_df.count()
    assert_same(
        *(
            forecast.forecast_plays(df, days_ago=28).drop("actual_plays")
            for df in (fact_df, filtered_df)
        )
    )


def test_forecast_trains_on_full_history(spark):
    def predict_plays(old_play_count: int) -> float:
        days = [
            *(f"2024-{month:02}-15" for month in range(1, 13)),
            *["2023-12-15"] * old_play_count,
        ]
        fact_df = make_df(
            spark,
            PLAYS,
            [(n, 1, parse_utc(f"{day} 10:{n:02}"), None) for n, day in enumerate(days)],
        )
        return forecast.forecast_plays(fact_df).first().predicted_plays

    assert predict_plays(1) != predict_plays(40)


def test_consecutive_holdout_tracks_are_more_similar_than_random_pairs(
    spark, sample_dir
):
    embeddings_df = embeddings.train_track_embeddings(
        exclude_holdout_period(Tables(spark, sample_dir).plays)
    )
    vectors = {track: np.array(vector) for track, vector in collect_rows(embeddings_df)}
    train_tracks_sql = f"SELECT DISTINCT track_id FROM {PLAYS_WITH_AGE_SQL} WHERE age >= 28 AND track_id IS NOT NULL"
    assert vectors.keys() == {
        track for (track,) in collect_rows(run_sql(sample_dir, train_tracks_sql))
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    holdout_sql = f"""
        SELECT track_id, lead(track_id) OVER (PARTITION BY listener_id, age ORDER BY utc)
        FROM {PLAYS_WITH_AGE_SQL} WHERE age < 28 ORDER BY play_id
    """
    pairs = [
        (a, b)
        for a, b in collect_rows(run_sql(sample_dir, holdout_sql))
        if a != b and a in vectors and b in vectors
    ]
    first, second = (
        np.array([vectors[track] for track in side]) for side in zip(*pairs)
    )
    shuffled = np.random.default_rng(0).permutation(second)
    assert np.mean((first * second).sum(axis=1) > (first * shuffled).sum(axis=1)) > 0.68
