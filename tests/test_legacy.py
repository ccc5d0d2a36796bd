"""Test legacy table reports and migration against hand-computed results."""

from datetime import date

import pytest

from earshot.legacy.migrate import QUARANTINED_ROWS, migrate
from earshot.maintenance.credits import count_plays_per_artist_name
from earshot.plans.legacy import strict_bulk_append
from earshot.reports import flat
from earshot.schema import ARTISTS, CREDITS, LEGACY, PLAYS, TRACKS
from tests.support import parse_utc, make_df, collect_rows, sorted_rows, write_export

LEGACY_ROWS = [
    (1, 1, "t1", "Alpha", "Ana, Bo", "One", 200, parse_utc("2024-03-01 10:15")),
    (2, 1, "t1", "Alpha", "Ana, Bo", "Deluxe", 201, parse_utc("2024-03-01 23:59:59")),
    (3, 1, "t2", "Alpha", "Ana, Bo", "Two", 100, parse_utc("2024-03-01 23:30")),
    (4, 1, "t3", "Gamma", "Cy,Cy,", "Two", 61, parse_utc("2024-03-02 00:00")),
    (5, 1, "t4", "Delta", "\tAna", None, None, parse_utc("2024-03-02 10:00")),
    (6, 1, "t5", "Eps", "", "Three", None, parse_utc("2024-03-03 10:30")),
    (7, 1, "t6", "Zeta", None, "Three", 30, None),
]


@pytest.fixture(scope="module")
def legacy(spark):
    return make_df(spark, LEGACY, LEGACY_ROWS)


def test_daily_minutes(legacy):
    expected = [
        (None, 0.5),
        (date(2024, 3, 3), None),
        (date(2024, 3, 2), 1.02),
        (date(2024, 3, 1), 8.35),
    ]
    assert collect_rows(flat.compute_daily_minutes(legacy)) == expected


def test_hourly_plays_in_utc_and_custom_time_zone(legacy):
    assert collect_rows(flat.count_hourly_plays(legacy)) == [
        (0, 1),
        (10, 3),
        (23, 2),
        (None, 1),
    ]
    assert collect_rows(flat.count_hourly_plays(legacy, "Europe/Berlin")) == [
        (0, 2),
        (1, 1),
        (11, 3),
        (None, 1),
    ]


def test_top_credited_names_counts_empty_and_duplicate_credits_and_preserves_tabs(
    legacy,
):
    assert collect_rows(flat.get_top_credited_names(legacy)) == [
        ("Ana", 3),
        ("Bo", 3),
        ("Cy", 2),
        ("", 1),
        ("\tAna", 1),
    ]


def test_top_tracks_distinguishes_identical_titles_by_track_id(legacy):
    expected = [
        ("Alpha", "Ana, Bo", 2),
        ("Alpha", "Ana, Bo", 1),
        ("Gamma", "Cy,Cy,", 1),
    ]
    assert collect_rows(flat.top_tracks(legacy, k=3)) == expected


def test_migration_quarantines_invalid_rows_and_is_idempotent(legacy, warehouse):
    migrate(warehouse, legacy)
    assert not any(df.count() for df in migrate(warehouse, legacy).written.values())

    assert sorted_rows(warehouse.read(ARTISTS)) == [
        (name, name) for name in ("", "Ana", "Bo", "Cy")
    ]
    assert sorted_rows(warehouse.read(TRACKS))[0] == ("t1", "Alpha", "One", 200_000)
    assert [warehouse.read(table).count() for table in (TRACKS, CREDITS, PLAYS)] == [
        5,
        8,
        6,
    ]
    assert collect_rows(warehouse.read(QUARANTINED_ROWS)) == [
        (*LEGACY_ROWS[6], ["null_artist", "null_played_at"])
    ]

    flat_df = flat.build_flat_view(
        *map(warehouse.read, (PLAYS, TRACKS, CREDITS, ARTISTS))
    )
    assert collect_rows(flat.get_top_credited_names(flat_df, k=2)) == [
        ("Ana", 4),
        ("Bo", 3),
    ]


def test_strict_bulk_append_is_all_or_nothing(spark, warehouse, tmp_path):
    def get_row_counts() -> list[int]:
        return [warehouse.read(table).count() for table in (TRACKS, ARTISTS, CREDITS)]

    conflicting_export = write_export(
        tmp_path / "clashing", {LEGACY: LEGACY_ROWS, ARTISTS: [("Bo", "Another name")]}
    )
    assert collect_rows(
        strict_bulk_append(spark, conflicting_export, warehouse.root)
    ) == [("dim_artists", None, "Bo")]
    assert get_row_counts() == [0, 0, 0]

    conflict_free_export = write_export(
        tmp_path / "free", {LEGACY: LEGACY_ROWS, ARTISTS: [("bo", "Bo")]}
    )
    assert (
        collect_rows(strict_bulk_append(spark, conflict_free_export, warehouse.root))
        == []
    )
    assert get_row_counts() == [5, 4, 8]


def test_artist_names_use_leftmost_longest_match(spark):
    artists_df = make_df(
        spark, ARTISTS, [("1", "A, B"), ("2", "A, B, C"), ("3", "C, D"), ("4", "D")]
    )
    credit_strings = ["A,B, C ,D", "A, ,B,A, B", "B,C,D,"]
    legacy_df = spark.createDataFrame(
        [(value,) for value in credit_strings], "artist string"
    )
    assert sorted_rows(count_plays_per_artist_name(legacy_df, artists_df)) == [
        ("A, B", 1, True),
        ("A, B, C", 1, True),
        ("B", 1, False),
        ("C, D", 1, True),
        ("D", 1, True),
    ]
