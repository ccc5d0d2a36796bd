"""Tests for streaming jobs with late-arriving data, duplicates and mid-batch failures."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from earshot.plans import sql, streams
from earshot.schema import (
    ARTIST_GENRES,
    ARTISTS,
    CREDITS,
    GENRES,
    LEGACY,
    PLAYS,
    POLLS,
    TAG_RESPONSES,
    Table,
)
from earshot.sources.landing import LandingFolder, ResponseFolder
from earshot.sources.revisions import KeyedTable
from earshot.streaming.job import StreamJob
from earshot.streaming.plays import RecentPlays, UniquePlays
from earshot.streaming.replay import split_into_ranges
from earshot.streaming.sessions import Sessions
from earshot.streaming.totals import DailyArtistChart, DailyMinutes, HourlyPlays
from earshot.streaming.warehouse import EnrichmentStream
from tests.support import (
    assert_same,
    parse_utc,
    make_df,
    item,
    poll_body,
    collect_rows,
    run_sql,
    sorted_rows,
    stop_before_writing,
    tag_body,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing folder and runs a job on the available data.

    If ``fail_on_table`` is set, the job first fails before writing that table and is then retried.
    """

    def land_and_process(
        job: StreamJob,
        table: Table,
        rows: list[tuple],
        fail_on_table: str | None = None,
    ):
        landing = LandingFolder(spark, str(tmp_path / "landing"), table)
        landing.land(make_df(spark, table, rows))
        if fail_on_table:
            with stop_before_writing(fail_on_table), pytest.raises(
                StreamingQueryException
            ):
                job.catch_up(landing.stream())
        job.catch_up(landing.stream())

    return land_and_process


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def plays(*times: str, track_id: str = "t1") -> list[tuple]:
    return [(0, 1, parse_utc(time), track_id) for time in times]


def make_poll_row(
    poll_id: int,
    fetched_at: str,
    *times: str,
    listener_id: int = 1,
    track_id: str = "t1",
) -> tuple:
    return (
        poll_id,
        listener_id,
        parse_utc(fetched_at),
        poll_body(*(item(parse_utc(time).isoformat(), id=track_id) for time in times)),
    )


def test_split_ranges_are_contiguous_and_complete_with_identical_timestamps(spark):
    polls_df = make_df(
        spark, POLLS, [(i % 30, 1, parse_utc("2024-03-01"), None) for i in range(60)]
    )
    splits = [
        sorted_rows(df.select("poll_id"))
        for df in split_into_ranges(polls_df, ["fetched_at", "poll_id"], 3)
    ]
    assert [len(split) for split in splits] == [20, 20, 20]
    assert [row for split in splits for row in split] == sorted_rows(
        polls_df.select("poll_id")
    )


def test_late_play_merges_two_sessions_and_deletes_originals(spark, deliver, folder):
    job = Sessions(spark, folder)
    deliver(
        job, PLAYS, plays("2024-01-31 23:30", "2024-02-01 00:30", "2024-02-01 09:00")
    )
    assert job.sessions().count() == 3

    deliver(
        job,
        PLAYS,
        plays("2024-02-01 00:00", "2024-02-01 00:30"),
        fail_on_table="sessions",
    )
    deliver(job, PLAYS, plays("2024-01-31 23:45"))
    assert sorted_rows(job.sessions()) == [
        (1, parse_utc("2024-01-31 23:30"), parse_utc("2024-02-01 00:30"), 4),
        (1, parse_utc("2024-02-01 09:00"), parse_utc("2024-02-01 09:00"), 1),
    ]


def test_hourly_counts_recover_from_failure_between_table_writes(
    spark, deliver, folder
):
    job = HourlyPlays(spark, folder)
    deliver(
        job,
        POLLS,
        [
            make_poll_row(1, "2024-03-02", "2024-03-01 10:00"),
            (2, 1, parse_utc("2024-03-02"), None),
        ],
    )
    late_polls = [
        make_poll_row(3, "2024-09-01", "2024-03-01 10:00", "2024-03-01 10:59"),
        make_poll_row(4, "2024-09-01", "2024-03-01 10:00", listener_id=2),
    ]
    deliver(job, POLLS, late_polls, fail_on_table="hour_totals")
    assert collect_rows(job.totals()) == [(parse_utc("2024-03-01 10:00"), 3, 2)]


def test_hourly_counts_are_independent_of_batch_count(spark, awkward_dir, folder):
    multi_batch_df = streams.stream_hourly_totals(
        spark, awkward_dir, folder, deliveries=6
    )
    assert_same(
        multi_batch_df, run_sql(awkward_dir, sql.statement("stream_hourly_totals"))
    )
    with pytest.raises(FileExistsError, match="second backfill"):
        streams.stream_hourly_totals(spark, awkward_dir, folder)


def test_artist_outside_top_k_retains_count_and_can_enter_chart(spark, deliver, folder):
    credits_df = make_df(spark, CREDITS, [("t1", "a"), ("t2", "b"), ("t2", "unknown")])
    job = DailyArtistChart(
        spark,
        folder,
        credits_df,
        make_df(spark, ARTISTS, [("a", "Ana"), ("b", "Bo")]),
        k=1,
    )
    deliver(
        job, PLAYS, plays("2024-03-01 10:00") + plays("2024-03-01 11:00", track_id="t2")
    )
    assert collect_rows(job.chart()) == [(date(2024, 3, 1), 1, "a", "Ana", 1)]

    deliver(
        job,
        PLAYS,
        plays("2024-03-01 11:00", "2024-03-01 12:00", track_id="t2"),
        fail_on_table="artist_chart",
    )
    assert collect_rows(job.chart()) == [(date(2024, 3, 1), 1, "b", "Bo", 2)]


def test_recent_plays_keep_latest_k_and_prefer_earliest_poll_even_if_it_arrives_late(
    spark, deliver, folder
):
    job = RecentPlays(spark, folder, k=2)
    deliver(
        job,
        POLLS,
        [
            make_poll_row(
                1,
                "2024-03-03",
                "2024-03-01 10:00",
                "2024-03-01 11:00",
                "2024-03-01 12:00",
            )
        ],
    )
    deliver(
        job,
        POLLS,
        [
            make_poll_row(
                2, "2024-03-02", "2024-03-01 10:00", "2024-03-01 11:00", track_id="t2"
            )
        ],
    )
    assert sorted_rows(job.plays()) == [
        (1, 1, parse_utc("2024-03-01 12:00"), "t1"),
        (1, 2, parse_utc("2024-03-01 11:00"), "t2"),
    ]


def test_unique_plays_enforce_seven_day_boundary_and_process_late_polls_without_data_loss(
    spark, deliver, folder
):
    job = UniquePlays(spark, folder)
    deliver(job, POLLS, [make_poll_row(1, "2024-03-08", "2024-03-08")])
    deliver(
        job,
        POLLS,
        [
            make_poll_row(
                2,
                "2024-03-08",
                "2024-03-08",
                "2024-03-01",
                "2024-02-29 23:59:59.999999",
                "2024-03-09",
            )
        ],
    )
    deliver(job, POLLS, [make_poll_row(3, "2024-04-01", "2024-04-01", "2024-03-08")])

    assert sorted_rows(job.plays()) == [
        (1, parse_utc(day), "t1") for day in ("2024-03-01", "2024-03-08", "2024-04-01")
    ]
    assert sorted_rows(job.untimely_items().select("poll_id")) == [(2,), (2,), (3,)]

    late_poll = make_poll_row(4, "2024-03-09", "2024-03-08", "2024-03-04", "2024-01-01")
    deliver(
        job,
        POLLS,
        [late_poll, make_poll_row(3, "2024-04-01", "2024-04-01", "2024-03-08")],
        fail_on_table="untimely_items",
    )
    assert [f"{day:%m-%d}" for _, day, _ in sorted_rows(job.plays())] == [
        "03-01",
        "03-04",
        "03-08",
        "04-01",
    ]
    assert sorted_rows(job.untimely_items().select("poll_id")) == [
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_daily_minutes_count_retried_batch_exactly_once(spark, deliver, folder):
    job = DailyMinutes(spark, folder)
    row = (1, 1, "t", "Alpha", "Ana", None, 90, parse_utc("2024-03-01"))
    deliver(job, LEGACY, [row])
    deliver(job, LEGACY, [row], fail_on_table="day_totals")
    assert collect_rows(job.totals()) == [(1, date(2024, 3, 1), 2, 3.0)]


def test_enrichment_recovers_from_failure_between_genre_and_bridge_table_writes(
    spark, deliver, warehouse
):
    warehouse.append({ARTISTS: make_df(spark, ARTISTS, [("a1", "Ana")])})
    response = (1, "Ana", parse_utc("2024-03-01"), tag_body("Pop", "Soul"), None)
    deliver(
        EnrichmentStream(warehouse),
        TAG_RESPONSES,
        [response],
        fail_on_table=ARTIST_GENRES.name,
    )
    assert [warehouse.read(table).count() for table in (GENRES, ARTIST_GENRES)] == [
        2,
        2,
    ]


def test_stream_reads_files_with_old_modification_times(spark, folder, tmp_path):
    job = RecentPlays(spark, folder)
    landing_dir = tmp_path / "responses" / "listener_id=1"
    landing_dir.mkdir(parents=True)
    for day in ("2024-03-01", "2009-03-01"):
        (landing_dir / day).write_text(poll_body(item(parse_utc(day).isoformat())))
        os.utime(landing_dir / day, (parse_utc(day).timestamp(),) * 2)
        job.catch_up(ResponseFolder(spark, str(landing_dir.parent)).stream())
    assert job.plays().count() == 2


def test_per_batch_io_stays_bounded_as_history_grows(spark, tmp_path, settings):
    def make_times(day: int) -> list:
        return [
            parse_utc("2024-03-01") + timedelta(days=day, hours=hours)
            for hours in (-1, 3, 9)
        ]

    def make_plays_df(day: int):
        return make_df(
            spark,
            PLAYS,
            [
                (0, listener, time, "t1")
                for listener in range(5)
                for time in make_times(day)
            ],
        )

    def make_legacy_df(day: int):
        return make_df(
            spark,
            LEGACY,
            [
                (0, n, "t1", "", "", "", 60, time)
                for n in range(5)
                for time in make_times(day)
            ],
        )

    def make_polls_df(day: int):
        rows = [
            make_poll_row(
                2 * day + n,
                "2024-05-01",
                *map(str, make_times(day)),
                listener_id=day + n,
            )
            for n in (0, 1)
        ]
        return make_df(spark, POLLS, rows)

    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    credits_df = make_df(spark, CREDITS, [("t1", "a")])
    artists_df = make_df(spark, ARTISTS, [("a", "Ana")])
    batch_factories = {
        DailyMinutes(spark, f"{tmp_path}/minutes"): make_legacy_df,
        DailyArtistChart(
            spark, f"{tmp_path}/chart", credits_df, artists_df
        ): make_plays_df,
        Sessions(spark, f"{tmp_path}/sessions"): make_plays_df,
        RecentPlays(spark, f"{tmp_path}/recent"): make_polls_df,
    }
    reads_by_thread = {}
    original_current = KeyedTable._current

    def spy_on_current(table, versions):
        reads_by_thread[threading.get_ident()].append(versions)
        return original_current(table, versions)

    def measure_batch_io(job) -> dict[int, tuple[int, int]]:
        row_counts = {}
        for day in range(30):
            reads_by_thread[threading.get_ident()] = read_dfs = []
            job.apply(batch_factories[job](day), day)
            if day in (2, 29):
                output_files = Path(job.folder).glob(f"*/revision={day}/**/*.parquet")
                row_counts[day] = sum(df.count() for df in read_dfs), sum(
                    pq.read_metadata(f).num_rows for f in output_files
                )
        return row_counts

    with patch.object(
        KeyedTable, "_current", spy_on_current
    ), ThreadPoolExecutor() as pool:
        for row_counts in pool.map(measure_batch_io, batch_factories):
            assert all(
                0 < final <= 1.5 * baseline
                for baseline, final in zip(row_counts[2], row_counts[29])
            ), row_counts
