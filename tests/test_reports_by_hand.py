"""Test report boundary conditions on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from earshot.plans import genres, history, reports
from earshot.schema import ARTIST_GENRES, ARTISTS, CREDITS, GENRES, PLAYS, POLLS, TRACKS
from tests.support import (
    parse_utc,
    item,
    poll_body,
    collect_rows,
    sorted_rows,
    write_export,
)

CATALOG = {
    TRACKS: [
        ("x", "Ex", "One", 120_000),
        ("y", "Why", "Two", 240_000),
        ("z", "Zed", None, None),
    ],
    ARTISTS: [("a", "Ana"), ("b", "Bo")],
    CREDITS: [("x", "a"), ("x", "b"), ("y", "b")],
    GENRES: [(1, "pop")],
    ARTIST_GENRES: [("a", 1)],
}


@pytest.fixture
def export(tmp_path):
    """Return a function that writes the catalog, one listener's (time, track) plays and any extra tables."""

    def write(*plays: tuple, tables: dict | None = None) -> str:
        parsed_plays = (
            (parse_utc(time) if isinstance(time, str) else time, track)
            for time, track in plays
        )
        fact_rows = [
            (play_id, 1, time, track)
            for play_id, (time, track) in enumerate(parsed_plays)
        ]
        return write_export(tmp_path, CATALOG | {PLAYS: fact_rows} | (tables or {}))

    return write


def make_plays_per_minute(start: str, tracks: str) -> list[tuple]:
    return [
        (parse_utc(start) + timedelta(minutes=n), track)
        for n, track in enumerate(tracks)
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(spark, export):
    times = [
        "2024-01-01 23:45",
        "2024-01-02 00:15",
        "2024-01-02 00:16",
        "2024-01-02 00:46:00.000001",
    ]
    data_dir = export(*zip(times, "xyxz"), (times[0], "z"))
    assert sorted_rows(reports.listening_sessions(spark, data_dir)) == [
        (1, 1, parse_utc(times[0]), parse_utc(times[2]), 3, 2, 480_000),
        (1, 2, parse_utc(times[3]), parse_utc(times[3]), 1, 1, None),
    ]
    assert sorted_rows(reports.track_transitions(spark, data_dir)) == [
        ("x", 1, "y", 1, 1.0),
        ("y", 1, "x", 1, 1.0),
    ]


def test_playing_exactly_half_a_track_is_not_a_skip(spark, export):
    times = ["2024-01-01 10:00", "2024-01-01 10:01", "2024-01-01 10:01:59.999"]
    rates_df = reports.track_skip_rates(spark, export(*zip(times, "xxx")))
    assert collect_rows(rates_df.select("track_id", "plays", "skips", "heard_ms")) == [
        ("x", 3, 1, 60_000 + 59_999 + 120_000)
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark, export):
    streaks_df = reports.listening_streaks(
        spark, export(*((f"2024-01-0{day}", "x") for day in (1, 2, 4, 5, 7)))
    )
    assert collect_rows(streaks_df) == [(1, 5, 3, 2, date(2024, 1, 1), 1)]


def test_trend_fills_missing_days_and_uses_seven_day_window(spark, export):
    trend = sorted_rows(
        reports.listening_trend(spark, export(("2024-01-01", "y"), ("2024-01-08", "x")))
    )
    assert [row[2:] for row in (trend[0], trend[1], trend[7])] == [
        (4, 4, 4),
        (0, 2, 2),
        (2, 2 / 7, 6 / 8),
    ]


def test_recap_breaks_ties_by_lowest_value(spark, export):
    recap_df = reports.listener_recap(
        spark, export(("2023-12-31 23:00", "y"), ("2023-12-30 09:00", "x"))
    )
    assert collect_rows(recap_df) == [
        (1, 2023, 2, 360_000, 2, 2, 2, "x", "One", "pop", 9)
    ]


def test_rollup_counts_distinct_listeners_and_tracks_per_subtotal(spark, export):
    rollup_df = reports.listening_rollup(
        spark, export(("2024-01-01 10:00", "x"), ("2024-01-02 10:00", None))
    )
    metrics_by_group = {row[:3]: row[3:] for row in collect_rows(rollup_df)}
    assert len(metrics_by_group) == 12
    assert (
        metrics_by_group[None, None, None]
        == metrics_by_group[date(2024, 1, 1), None, 10]
        == (2, 1, 1, 120_000)
    )
    assert metrics_by_group[None, 2, None] == (1, 1, 0, None)


def test_weekly_chart_includes_previous_rank_outside_top_n(spark, export):
    data_dir = export(
        *make_plays_per_minute("2024-01-07 23:00", "abcdefx"),
        *make_plays_per_minute("2024-01-08", "xxaz"),
    )
    week_2_df = (
        reports.weekly_track_chart(spark, data_dir)
        .filter("week_start = '2024-01-08'")
        .drop("week_start")
    )
    assert sorted_rows(week_2_df) == [
        (1, "x", "Ex", 2, 7, 1),
        (2, "a", None, 1, 1, 2),
        (3, "z", "Zed", 1, None, 1),
    ]


def test_previous_share_is_zero_for_genre_unplayed_in_previous_month(spark, export):
    data_dir = export(
        *make_plays_per_minute("2024-01-10", "xy"),
        ("2024-02-10", "y"),
        ("2024-03-10", "x"),
    )
    assert sorted_rows(reports.genre_monthly_trend(spark, data_dir)) == [
        ("pop", date(2024, 1, 1), 1, 1, 0.5, None),
        ("pop", date(2024, 3, 1), 1, 1, 1.0, 0.0),
    ]


def test_top_tracks_and_enrichment_priorities(spark, export):
    data_dir = export(
        *make_plays_per_minute("2024-01-01", "xxyyyz"), ("2024-01-02", None)
    )
    top_tracks = [
        ("y", "Why", "Bo", 3),
        ("x", "Ex", "Ana, Bo", 2),
        ("z", "Zed", None, 1),
    ]
    assert collect_rows(reports.star_top_tracks(spark, data_dir)) == top_tracks
    assert collect_rows(genres.enrichment_priorities(spark, data_dir)) == [
        ("b", "Bo", 5, 3)
    ]


def test_exactly_fifty_plays_between_polls_cause_no_data_loss(spark, export):
    losses_df = history.poll_schedule_losses(
        spark, export(*make_plays_per_minute("2024-01-01 00:10", "x" * 52))
    )
    assert sorted_rows(losses_df)[:2] == [(1, 0, 0, 0, 0.0), (2, 1, 1, 2, 2 / 52)]


def test_detects_gaps_only_for_polls_at_item_limit(spark, export):
    def make_poll(poll_id: int, day: str, item_count: int) -> tuple:
        times = (
            time.isoformat() for time, _ in make_plays_per_minute(day, "x" * item_count)
        )
        return poll_id, 1, parse_utc(f"{day} 12:00"), poll_body(*map(item, times))

    data_dir = export(
        ("2024-01-01", "x"),
        tables={
            POLLS: [make_poll(1, "2024-01-02", 49), make_poll(2, "2024-01-03", 50)]
        },
    )
    expected_gap = (
        2,
        1,
        parse_utc("2024-01-02 00:48"),
        parse_utc("2024-01-03"),
        86_400 - 48 * 60,
    )
    assert collect_rows(history.poll_gap_detection(spark, data_dir)) == [expected_gap]


def test_load_ledger_and_metadata_drift_across_two_runs(spark, export):
    existing_item = item(
        "2024-01-01T00:00:00Z",
        [("a", "Ana")],
        id="x",
        name="Renamed",
        duration_ms=120_000,
    )
    on_time_item = item("2024-01-02T06:00:00Z")
    late_item = item("2024-01-02T05:59:59Z")
    polls = [
        (1, 1, parse_utc("2024-01-03 05:59"), poll_body(existing_item)),
        (
            2,
            1,
            parse_utc("2024-01-03 06:00"),
            poll_body(on_time_item, late_item, existing_item, existing_item),
        ),
        (3, 1, parse_utc("2024-01-03 11:59"), None),
    ]
    data_dir = export(("2024-01-01", "x"), tables={POLLS: polls})
    assert sorted_rows(history.load_run_ledger(spark, data_dir)) == [
        (parse_utc("2024-01-03 00:00"), 1, 0, 1, 0, 0, 0, 0),
        (parse_utc("2024-01-03 06:00"), 2, 1, 4, 2, 1, 1, 1),
    ]
    expected_drift = (
        "track_name",
        "x",
        "Renamed",
        "Ex",
        2,
        parse_utc("2024-01-03 05:59"),
        parse_utc("2024-01-03 06:00"),
    )
    assert collect_rows(history.metadata_drift(spark, data_dir)) == [expected_drift]
