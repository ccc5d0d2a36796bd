"""Test the graph jobs against brute-force results and on synthetic graphs with known structure."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from math import log1p
from random import Random
from unittest.mock import patch

import pytest

from earshot import Tables
from earshot.execution import materialize
from earshot.networks import credits as credit_network
from earshot.networks import fans, scenes
from earshot.networks.fans import similar_artists
from earshot.plans import networks, sql
from earshot.schema import ARTIST_GENRES, ARTISTS, CREDITS, PLAYS
from tests.support import (
    assert_same,
    parse_utc,
    make_df,
    collect_rows,
    run_sql,
    sorted_rows,
    write_export,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a skewed export with two large overlapping artist cliques, a chain of duets and two hub listeners."""
    rng = Random(3)
    artists = [f"a{number:03}" for number in range(130)]
    credits = [("choir1", artist) for artist in artists[:70]] + [
        ("choir2", artist) for artist in artists[50:110]
    ]
    credits += [
        (f"duet{number}", artists[number + offset])
        for number in range(109, 123)
        for offset in (0, 1)
    ]
    credits += [(f"solo-{artist}", artist) for artist in artists]
    histories = {1: artists, 2: artists[:100]} | {
        number: rng.sample(artists, 8) for number in range(3, 30)
    }
    plays = [
        (listener, f"solo-{artist}")
        for listener, history in histories.items()
        for artist in history
    ] * 3
    tables = {
        ARTISTS: [(artist, artist.upper()) for artist in artists],
        CREDITS: credits,
        ARTIST_GENRES: [
            (artist, rng.randrange(3)) for artist in rng.sample(artists[:105], 9)
        ],
        PLAYS: make_play_rows(plays),
    }
    return write_export(tmp_path_factory.mktemp("crowded"), tables)


def make_play_rows(plays: list[tuple[int, str]]) -> list[tuple]:
    return [
        (n, listener, parse_utc("2024-01-01") + timedelta(minutes=n), track)
        for n, (listener, track) in enumerate(plays)
    ]


def propagate_genres_brute_force(data_dir: str) -> list[tuple]:
    neighbours = defaultdict(set)
    labels = defaultdict(set)
    for artist, neighbour, _ in collect_rows(
        run_sql(data_dir, sql.statement("credit_neighbours"))
    ):
        neighbours[artist].add(neighbour)
    for artist, genre in collect_rows(
        run_sql(data_dir, "SELECT * FROM bridge_artist_genres")
    ):
        labels[artist].add(genre)
    all_artists = [
        artist
        for artist, _ in collect_rows(run_sql(data_dir, "SELECT * FROM dim_artists"))
    ]
    results = {
        artist: (None, None, None) for artist in all_artists if not labels[artist]
    }

    for iteration in count(1):
        untagged = [artist for artist in results if not labels[artist]]
        votes_by_artist = {
            artist: Counter(
                genre for other in neighbours[artist] for genre in labels[other]
            )
            for artist in untagged
        }
        if not any(votes_by_artist.values()):
            return [(artist, *results[artist]) for artist in sorted(results)]
        for artist, votes in votes_by_artist.items():
            if votes:
                top_genre = max(sorted(votes), key=votes.get)
                labels[artist], results[artist] = {top_genre}, (
                    top_genre,
                    iteration,
                    votes[top_genre],
                )


@pytest.mark.parametrize("export", ["awkward_dir", "sample_dir", "crowded_dir"])
def test_genre_propagation_matches_brute_force(spark, request, export):
    data_dir = request.getfixturevalue(export)
    assert sorted_rows(
        networks.propagate_genres(spark, data_dir)
    ) == propagate_genres_brute_force(data_dir)


@pytest.mark.parametrize(
    "export, hub_breadth", [("crowded_dir", 50), ("sample_dir", 25)]
)
def test_similar_artists_are_independent_of_hub_threshold(
    spark, request, export, hub_breadth
):
    data_dir = request.getfixturevalue(export)
    tables = Tables(spark, data_dir)
    result_df = similar_artists(tables.plays, tables.credits, hub_breadth=hub_breadth)
    assert_same(result_df, run_sql(data_dir, sql.statement("similar_artists")))


def write_single_artist_track_export(
    output_dir, histories: dict[int, list[str]], repeats: int = 1
) -> str:
    """Write an export in which each artist has one track, whose ID equals the artist ID."""
    artists = sorted({artist for history in histories.values() for artist in history})
    plays = [
        (listener, artist)
        for listener, history in histories.items()
        for artist in history
    ] * repeats
    return write_export(
        output_dir,
        {
            CREDITS: [(artist, artist) for artist in artists],
            PLAYS: make_play_rows(plays),
        },
    )


def test_hub_join_prunes_pairs_without_changing_results(spark, tmp_path):
    rng = Random(2)
    artists = [f"a{number:03}" for number in range(124)]
    hub_histories = {hub: rng.sample(artists, 20) for hub in range(50)}
    non_hub_histories = {
        100 + n: artists[n % 20 * 6 : n % 20 * 6 + 6] for n in range(600)
    }
    data_dir = write_single_artist_track_export(
        tmp_path, hub_histories | non_hub_histories, repeats=3
    )
    tables = Tables(spark, data_dir)

    with patch.object(fans, "tiled_join", wraps=fans.tiled_join) as hub_join_spy:
        result_df = similar_artists(tables.plays, tables.credits, hub_breadth=10)
    assert_same(result_df, run_sql(data_dir, sql.statement("similar_artists")))
    assert (
        0 < fans.tiled_join(*hub_join_spy.call_args.args).count() < 50 * 20 * 19 / 2 / 5
    )


def test_grouping_equivalent_artists_avoids_join_explosion(spark, crowded_dir):
    tables = Tables(spark, crowded_dir)
    shared_df = credit_network.get_shared_credits(tables.artists, tables.credits)
    representatives_df = credit_network.get_representative_credits(
        shared_df, credit_network.group_equivalent_artists(shared_df)
    )
    # Without grouping, each of the 20 artists on both choir tracks would pair with the 40 only on the second.
    assert (
        credit_network.find_external_neighbours(
            representatives_df, credit_network.get_anchor_tracks(shared_df)
        ).count()
        < 30
    )


def test_duplicate_play_with_different_tracks_counts_once_per_artist(spark):
    fact_df = make_df(
        spark,
        PLAYS,
        [(1, 1, parse_utc("2024-01-01"), "t1"), (2, 1, parse_utc("2024-01-01"), "t2")],
    )
    credits_df = make_df(spark, CREDITS, [("t1", "a"), ("t2", "a"), ("t2", "b")])
    assert sorted_rows(scenes.build_listening_links(fact_df, credits_df)) == [
        (1, "a", log1p(1)),
        (1, "b", log1p(1)),
    ]


def test_community_detection_converges(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    edges_df = materialize(scenes.build_listening_links(tables.fact, tables.credits))
    result = scenes.detect_communities(edges_df)
    total_weight = sum(weight for _, _, weight in collect_rows(edges_df))
    listeners_df = materialize(
        scenes._assign_communities(
            edges_df, result.listeners, result.artists, total_weight
        )
    )
    assert (
        scenes._assign_communities(edges_df, result.artists, listeners_df, total_weight)
        .filter("moved")
        .isEmpty()
    )


def test_detects_known_communities_despite_universally_played_artist(spark, tmp_path):
    rng = Random(5)
    expected = [
        {f"s{community}-{number}" for number in range(6)} for community in range(4)
    ]
    artists = [*sorted(set().union(*expected)), "hit", "unplayed"]
    histories = {
        listener: ["hit", *rng.sample(sorted(expected[listener % 4]), 5)]
        for listener in range(60)
    }
    plays = [
        (listener, artist)
        for listener, history in histories.items()
        for artist in history
    ]
    tables = {
        ARTISTS: [(artist, artist) for artist in artists],
        CREDITS: [(artist, artist) for artist in artists],
        PLAYS: make_play_rows(plays),
    }
    assignments = networks.artist_communities(
        spark, write_export(tmp_path, tables)
    ).collect()

    communities = defaultdict(set)
    for row in assignments:
        communities[row.community_id].add(row.artist_id)
    actual = sorted(sorted(members - {"hit"}) for members in communities.values())
    assert actual == [*map(sorted, expected), ["unplayed"]]
    assert all(
        row.community_size == len(communities[row.community_id]) for row in assignments
    )
    assert all(
        row.affinity == 1 for row in assignments if row.artist_id.startswith("s")
    )
