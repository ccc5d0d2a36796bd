"""Test the output tables of repair, erasure and validation jobs."""

import pytest

from earshot import Tables
from earshot.history.polls import QUARANTINED_POLLS
from earshot.maintenance import erasure
from earshot.plans import history
from earshot.schema import (
    ARTIST_GENRES,
    ARTISTS,
    CREDITS,
    GENRES,
    LEGACY,
    LISTENERS,
    PLAYS,
    POLLS,
    TRACKS,
)
from tests.support import parse_utc, item, poll_body, sorted_rows, write_export

DIRTY_STAR_TABLES = {
    ARTISTS: [("a", " Ana"), ("Ana", "Ana"), ("Bo", "Bo")],
    TRACKS: [
        ("t1", "Alpha", None, 100_000),
        ("t2", "alpha ", "Live", 102_000),
        ("t3", "Alpha", None, 104_001),
    ],
    GENRES: [(1, "hip hop"), (2, "hip-hop")],
    CREDITS: [("t1", "a"), ("t1", "Ana"), ("t2", "Ana"), ("t3", "a")],
    ARTIST_GENRES: [("a", 2), ("Ana", 2), ("Bo", 1)],
    PLAYS: [
        (1, 1, parse_utc("2024-01-01"), "t2"),
        (2, 1, parse_utc("2024-01-01"), "t3"),
        (3, 1, parse_utc("2024-01-02"), "unknown"),
    ],
}
PERSONAL_DATA_TABLES = {
    LISTENERS: [(1, "UTC"), (2, None), (3, None), (4, None)],
    POLLS: [
        (1, 1, parse_utc("2024-03-31"), None),
        (2, 3, parse_utc("2023-06-01"), None),
        (2, 3, parse_utc("2023-06-01"), None),
    ],
    PLAYS: [
        (1, 2, parse_utc("2024-01-01"), "t"),
        (2, 2, parse_utc("2024-01-01"), "t"),
        (3, 3, parse_utc("2023-12-31 23:59:59"), None),
    ],
    LEGACY: [(1, 3, *[None] * 6), (2, 4, *[None] * 6)],
}


def written(spark, output_dir, tables) -> dict:
    return {
        table: sorted_rows(Tables(spark, str(output_dir)).read(table))
        for table in tables
    }


def test_validation_quarantines_each_rejected_poll_once_with_its_body(spark, tmp_path):
    valid_poll = (1, 1, parse_utc("2024-03-02"), poll_body(item()))
    invalid_poll = (2, 1, parse_utc("2024-03-02"), "<html>")
    history.poll_validation(
        spark,
        write_export(
            tmp_path / "old", {POLLS: [valid_poll, invalid_poll, invalid_poll]}
        ),
        f"{tmp_path}/new",
    )
    assert written(spark, tmp_path / "new", [QUARANTINED_POLLS]) == {
        QUARANTINED_POLLS: [(*invalid_poll, "bad_json")]
    }
