"""Test how many rows the graph jobs and models shuffle when no table is small enough to broadcast.

All listeners, artists and plays in these tests are synthetic.
"""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from earshot.execution import materialize
from earshot.models import embeddings, genres, recommend
from earshot.networks import scenes
from earshot.schema import ARTIST_GENRES, CREDITS, PLAYS
from tests.support import (
    assert_same,
    parse_utc,
    make_df,
    collect_rows,
    count_shuffled_rows,
    shuffles_of_steps,
    sorted_rows,
)


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_single_artist_track_star(spark, histories: dict[int, list[str]]):
    """Build fact and credits DataFrames with one play per minute and one track per artist, sharing its ID."""
    plays = [
        (listener, artist)
        for listener, history in histories.items()
        for artist in history
    ]
    rows = [
        (n, listener, parse_utc("2024-01-01") + timedelta(minutes=n), track)
        for n, (listener, track) in enumerate(plays)
    ]
    return make_df(spark, PLAYS, rows), make_df(
        spark, CREDITS, {(artist, artist) for _, artist in plays}
    )


def test_embedding_pass_averages_all_contexts_without_shuffling_them(spark):
    rng = Random(1)
    tracks = [f"t{number}" for number in range(100)]
    histories = {listener: rng.choices(tracks, k=500) for listener in range(20)}
    plays_df = make_single_artist_track_star(spark, histories)[0].drop("play_id")
    with shuffles_of_steps() as one_pass_counts:
        before = dict(
            collect_rows(
                embeddings.train_track_embeddings(plays_df, dimensions=4, passes=1)
            )
        )
    with shuffles_of_steps() as two_pass_counts:
        after = dict(
            collect_rows(
                embeddings.train_track_embeddings(plays_df, dimensions=4, passes=2)
            )
        )

    cooccurrences = np.zeros((len(tracks), len(tracks)))
    for session in histories.values():
        indices = [tracks.index(track) for track in session]
        np.add.at(cooccurrences, (indices, indices), embeddings.SELF_CONTEXT_WEIGHT)
        for a, b in pairwise(indices):
            np.add.at(cooccurrences, ([a, b], [b, a]), 1)
    sums = (
        cooccurrences
        / np.sqrt(cooccurrences.sum(axis=0))
        @ np.array([before[track] for track in tracks])
    )
    expected = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    assert np.array([after[track] for track in tracks]) == pytest.approx(
        expected, abs=1e-6
    )
    assert sum(two_pass_counts) - sum(one_pass_counts) < np.count_nonzero(cooccurrences)


def test_track_hash_collisions_do_not_affect_embeddings(spark):
    plays_df = make_single_artist_track_star(
        spark, {1: ["a", "b", "c"], 2: ["c", "d"]}
    )[0].drop("play_id")
    original_hash = embeddings._track_hash
    with patch.object(
        embeddings, "_track_hash", lambda seed: original_hash(seed) if seed else lit(0)
    ):
        result_df = embeddings.train_track_embeddings(plays_df, dimensions=4, passes=1)
    assert_same(
        result_df, embeddings.train_track_embeddings(plays_df, dimensions=4, passes=1)
    )


def make_two_listener_communities() -> dict[int, list[str]]:
    """Split listeners into two communities by ID parity, each listener playing 100 of their community's artists."""
    rng = Random(4)
    return {
        n: [f"s{n % 2}-{artist:03}" for artist in rng.sample(range(120), 100)]
        for n in range(200)
    }


def test_community_detection_iterations_do_not_shuffle_edges(spark):
    edges_df = materialize(
        scenes.build_listening_links(
            *make_single_artist_track_star(spark, make_two_listener_communities())
        )
    )
    with shuffles_of_steps() as shuffled_row_counts:
        result = scenes.detect_communities(edges_df)
    assert sorted(
        Counter(
            (row.scene, row.artist_id[:2]) for row in result.artists.collect()
        ).values()
    ) == [120, 120]
    assert max(shuffled_row_counts) < edges_df.count()


def test_recommendations_are_exact_without_shuffling_heard_artists_as_candidates(spark):
    histories = make_two_listener_communities()
    popularity = Counter(artist for history in histories.values() for artist in history)
    ranking = sorted(popularity, key=lambda artist: (-popularity[artist], artist))
    result_df = recommend.recommend_artists(
        *make_single_artist_track_star(spark, histories)
    )
    assert count_shuffled_rows(result_df) < 2 * popularity.total()

    scores = defaultdict(list)
    for listener, _, artist, score in sorted_rows(result_df):
        assert artist not in histories[listener]
        scores[listener].append(score)
    for listener, history in histories.items():
        top_counts = [
            popularity[artist]
            for artist in ranking
            if artist[:2] == history[0][:2] and artist not in history
        ][:10]
        assert scores[listener] == pytest.approx(
            [count + count / (count + 1) for count in top_counts]
        )


def test_genre_votes_are_aggregated_per_artist_without_shuffling_each_sum(spark):
    rng = Random(5)
    tagged, untagged = (
        [f"{prefix}{number}" for number in range(size)]
        for prefix, size in (("t", 40), ("u", 300))
    )
    labels = {artist: rng.sample(range(200), 10) for artist in tagged}
    tagged_histories = {listener: rng.sample(tagged, 30) for listener in range(10)}
    histories = {
        listener: history + untagged[listener % 5 :: 5]
        for listener, history in tagged_histories.items()
    }
    fact_df, credits_df = make_single_artist_track_star(spark, histories)
    labels_df = make_df(
        spark,
        ARTIST_GENRES,
        [(artist, genre) for artist in tagged for genre in labels[artist]],
    )
    result_df = genres.predict_genres(
        credits_df.select("artist_id").filter("artist_id LIKE 'u%'"),
        labels_df,
        credits_df,
        fact_df,
    )
    shuffled_row_count = count_shuffled_rows(result_df)

    votes = {artist: Counter() for artist in untagged}
    for listener, history in tagged_histories.items():
        for artist in untagged[listener % 5 :: 5]:
            votes[artist].update(
                genre for tagged_artist in history for genre in labels[tagged_artist]
            )
    top_genres = {
        artist: max(sorted(counts), key=counts.get) for artist, counts in votes.items()
    }
    assert sorted_rows(result_df) == sorted(
        (a, genre, round(votes[a][genre] / 60, 6)) for a, genre in top_genres.items()
    )
    assert shuffled_row_count < sum(map(len, votes.values())) / 2
