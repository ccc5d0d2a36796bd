"""Test the physical plan properties that the reports rely on at scale."""

import re

import pytest

from earshot import Tables, plans
from earshot.schema import PLAYS
from tests.support import get_executed_plan, get_physical_plan

REPORTS = [
    name
    for name, query in plans.catalog().items()
    if query.__module__ == plans.reports.__name__
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_udfs_forced_broadcasts_and_global_sorts(
    spark, awkward_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(plans.catalog()[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("daily_listening_totals", "duration_s:int,played_at:timestamp"),
        ("hourly_playback_totals", "played_at:timestamp"),
        ("top_artists", "artist:string"),
        ("top_tracks", "track_id:string,track_name:string,artist:string"),
    ],
)
def test_legacy_reports_prune_unused_columns(spark, awkward_dir, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        plans.catalog()[name](spark, awkward_dir)
    )


def test_time_range_filter_is_pushed_down_to_export_scan(spark, awkward_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    tables = Tables(spark, awkward_dir)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(played_at",
        get_physical_plan(tables.fact_during(tables.legacy)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "listener_top_artists",
        "track_skip_rates",
        "track_transitions",
        "genre_monthly_trend",
        "listening_sessions",
        "listening_rollup",
    ],
)
def test_multi_branch_reports_scan_fact_table_once(spark, awkward_dir, name):
    plan = get_executed_plan(plans.catalog()[name](spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*played_at", plan)) == 1
