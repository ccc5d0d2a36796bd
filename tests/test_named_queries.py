"""Test the named queries against their reference SQL on realistic and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot import plans
from earshot.plans import sql
from tests.support import assert_same, collect_rows, run_sql

QUERIES = plans.catalog()

# Generated ID values are unspecified, so map each query to (reference SQL for the other columns, ID column).
QUERIES_WITH_GENERATED_IDS = {
    "load_history": ("described_inserted_plays", "play_id"),
    "load_against_recent_plays": ("plays_of_two_runs", "play_id"),
    "load_plays_append": ("appended_plays", "play_id"),
    "migrate_legacy_history": ("described_migrated_plays", "play_id"),
    "enrich_artist_genres": ("enriched_links", "genre_id"),
    "stream_enrich_artists": ("first_usable_links", "genre_id"),
}
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]
ORDERED_QUERIES = [
    "daily_listening_totals",
    "hourly_playback_totals",
    "top_artists",
    "top_tracks",
    "top_genres",
    "star_top_artists",
    "star_top_tracks",
]

parametrize_exports = pytest.mark.parametrize("export", ["awkward", "sample"])


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir) -> dict[str, str]:
    return {"awkward": awkward_dir, "sample": sample_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_params = (
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    )
    cases = dict.fromkeys(
        (params["name"], params["export"]) for params in selected_params
    )

    def run_query(name: str, export: str):
        return QUERIES[name](spark, folders[export]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@parametrize_exports
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(results, folders, name, export):
    result = results[name, export].result()
    expected = run_sql(folders[export], sql.statement(name))
    assert expected.num_rows > 0
    assert_same(result, expected)
    if name in ORDERED_QUERIES:
        assert collect_rows(result) == collect_rows(expected)


@parametrize_exports
@pytest.mark.parametrize("name", QUERIES_WITH_GENERATED_IDS)
def test_result_matches_reference_sql_ignoring_generated_ids(
    results, folders, name, export
):
    statement_name, id_column = QUERIES_WITH_GENERATED_IDS[name]
    result = results[name, export].result()
    assert_same(
        result.drop_columns(id_column),
        run_sql(folders[export], sql.statement(statement_name)),
    )


@parametrize_exports
@pytest.mark.parametrize("name", ["load_history", "load_plays_append"])
def test_new_play_ids_are_unique_and_above_existing_max(results, folders, name, export):
    play_ids = results[name, export].result()["play_id"].to_pylist()
    [(max_play_id,)] = collect_rows(
        run_sql(folders[export], "SELECT max(play_id) FROM fact_recently_played")
    )
    assert len(set(play_ids)) == len(play_ids)
    assert min(play_ids) > max_play_id


@parametrize_exports
@pytest.mark.parametrize("name", ["enrich_artist_genres", "stream_enrich_artists"])
def test_existing_genre_ids_are_preserved_and_new_ids_are_higher(
    results, folders, name, export
):
    existing_ids = dict(
        collect_rows(
            run_sql(folders[export], "SELECT genre_name, genre_id FROM dim_genres")
        )
    )
    assigned = set(
        collect_rows(results[name, export].result().select(["genre_name", "genre_id"]))
    )
    assert (
        len(assigned)
        == len({genre for genre, _ in assigned})
        == len({genre_id for _, genre_id in assigned})
    )
    assert any(genre not in existing_ids for genre, _ in assigned)
    for genre, genre_id in assigned:
        assert (
            genre_id == existing_ids[genre]
            if genre in existing_ids
            else genre_id > max(existing_ids.values())
        )
