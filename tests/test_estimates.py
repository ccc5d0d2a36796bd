"""Test sketch-based reports against exact results."""

import pytest
from pyspark.sql.functions import lit

from earshot.plans import reports, sql
from earshot.reports import estimates
from earshot.schema import CREDITS
from tests.support import make_df, collect_rows, run_sql, sorted_rows

PLAYS = f"({sql.statement('distinct_plays')})"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate 200,000 plays by distinct listeners over two dates, exceeding every sketch's capacity.

    Track ``hit<n>`` has ``100 * n`` plays for ``n`` from 1 to 5. Every other track has one play.
    """
    return spark.range(200_000).selectExpr(
        "id AS play_id",
        "id AS listener_id",
        "timestamp_seconds(id % 2 * 86400) AS played_at",
        "if(id % 400 < 5 AND id div 400 < 100 * (id % 400 + 1), concat('hit', id % 400 + 1), string(id)) AS track_id",
    )


def test_artist_listener_estimates_are_within_tolerance(spark, data_dir):
    statement = """
        SELECT artist_id, count(DISTINCT listener_id)
        FROM fact_recently_played JOIN bridge_track_artists USING (track_id) GROUP BY ALL
    """
    exact = dict(collect_rows(run_sql(data_dir, statement)))
    estimated = dict(collect_rows(reports.approx_artist_listeners(spark, data_dir)))
    assert estimated.keys() == exact.keys()
    assert all(is_near(estimated[artist_id], exact[artist_id]) for artist_id in exact)


def test_active_listener_estimates_are_within_tolerance_for_every_date(spark, data_dir):
    statement = f"""
        WITH active AS (SELECT DISTINCT listener_id, utc::DATE AS active_on FROM {PLAYS}),
        calendar AS (
          SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS d FROM active
        )
        SELECT d, count(DISTINCT listener_id) FILTER (active_on = d),
               count(DISTINCT listener_id) FILTER (active_on > d - 7), count(DISTINCT listener_id)
        FROM calendar LEFT JOIN active ON active_on BETWEEN d - 27 AND d GROUP BY d
    """
    exact = sorted_rows(run_sql(data_dir, statement))
    estimated = sorted_rows(reports.approx_active_listeners(spark, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    assert all(
        all(map(is_near, actual[1:], expected[1:]))
        for actual, expected in zip(estimated, exact)
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"""
        SELECT date_trunc('month', d)::DATE, list(ms / 60000 ORDER BY ms) FROM (
          SELECT utc::DATE AS d, sum(duration_ms) AS ms
          FROM {PLAYS} JOIN dim_tracks USING (track_id) GROUP BY listener_id, d HAVING ms IS NOT NULL
        ) GROUP BY ALL
    """
    minutes_by_month = dict(collect_rows(run_sql(data_dir, statement)))
    actual = sorted_rows(reports.approx_daily_minutes_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (month, pct)
        for month in sorted(minutes_by_month)
        for pct in (25, 50, 75, 90, 99)
    ]
    for month, percentile, listener_days, value in actual:
        assert listener_days == len(minutes_by_month[month])
        ranks = [
            rank
            for rank, minutes in enumerate(minutes_by_month[month], start=1)
            if minutes == value
        ]
        assert (
            min(abs(rank - listener_days * percentile / 100) for rank in ranks)
            <= 0.005 * listener_days + 1
        )


def test_heavy_hitters_include_all_frequent_and_no_rare_tracks(spark, data_dir):
    statement = f"""
        SELECT date_trunc('month', utc)::DATE AS m, track_id, count(*), (sum(count(*)) OVER (PARTITION BY m))::BIGINT
        FROM {PLAYS} WHERE track_id IS NOT NULL GROUP BY m, track_id
    """
    estimated = {
        (month, track_id): plays
        for month, track_id, plays in collect_rows(
            reports.approx_heavy_tracks(spark, data_dir)
        )
    }
    for month, track_id, plays, monthly_total in collect_rows(
        run_sql(data_dir, statement)
    ):
        if (month, track_id) in estimated:
            assert plays >= 0.001 * monthly_total
            assert (
                abs(estimated.pop((month, track_id)) - plays) <= 0.001 * monthly_total
            )
        else:
            assert plays < 0.002 * monthly_total
    assert not estimated


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark, crowd):
    heavy_hitters = dict(
        collect_rows(estimates.find_frequent_tracks(crowd).select("track_id", "plays"))
    )
    assert {"hit4", "hit5"} <= heavy_hitters.keys() <= {"hit2", "hit3", "hit4", "hit5"}
    assert all(
        abs(plays - 100 * int(track_id[-1])) <= 200
        for track_id, plays in heavy_hitters.items()
    )

    active_listeners = sorted_rows(
        estimates.estimate_active_listeners(estimates.build_daily_sketches(crowd))
    )
    assert all(map(is_near, active_listeners[1][1:], (100_000, 200_000, 200_000)))

    single_track_df = crowd.withColumn("track_id", lit("t"))
    [(_, listener_count)] = collect_rows(
        estimates.estimate_artist_listeners(
            single_track_df, make_df(spark, CREDITS, [("t", "a")])
        )
    )
    assert is_near(listener_count, 200_000)
