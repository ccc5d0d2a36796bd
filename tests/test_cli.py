"""End-to-end tests for the command-line interface."""

import pytest

from earshot import plans
from earshot.cli import main
from earshot.schema import LEGACY, PLAYS, POLLS, TAG_RESPONSES, TRACKS
from tests.support import parse_utc, write_export


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(plans.catalog())
    assert all(line.endswith(".") for line in lines)


def test_enrich_requires_tag_source(warehouse, monkeypatch):
    monkeypatch.delenv("EARSHOT_TAG_URL", raising=False)
    with pytest.raises(SystemExit, match="--tag-responses"):
        main(["enrich", "--warehouse", warehouse.root])


def test_refresh_reports_missing_warehouse_tables(warehouse):
    with pytest.raises(SystemExit, match="lacks dim_artists"):
        main(["refresh", "--warehouse", warehouse.root])


def test_merge_reassigns_play_ids_and_result_is_queryable_with_sql(
    spark, warehouse, tmp_path, capsys
):
    def write_star_export(listener_id: int, track_name: str) -> str:
        plays = [
            (play_id, listener_id, parse_utc("2024-03-01"), "t1") for play_id in (1, 2)
        ]
        return write_export(
            tmp_path / track_name,
            {TRACKS: [("t1", track_name, None, None)], PLAYS: plays},
        )

    main(
        [
            "merge",
            "--warehouse",
            warehouse.root,
            "--base",
            write_star_export(1, "Alpha"),
            "--export",
            write_star_export(2, "Renamed"),
        ]
    )
    statement = """
        SELECT concat_ws(' ', track_name, count(DISTINCT play_id), (SELECT count(*) FROM plays)) AS summary
        FROM fact_recently_played JOIN dim_tracks USING (track_id) GROUP BY track_name
    """
    main(["sql", statement, "--data", warehouse.root])
    assert "Alpha 3 2" in capsys.readouterr().out
