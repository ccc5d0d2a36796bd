"""Test that results are the same with an externally created SparkSession."""

import pyarrow.parquet as pq
import pytest

from earshot import Warehouse
from earshot.history.polls import parse_polls
from earshot.schema import PLAYS, POLLS, TAG_RESPONSES
from tests.support import parse_utc, make_df, item, poll_body, collect_rows


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's defaults for the settings the library needs to override."""
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    return session


def add_duplicate_key(body: str) -> str:
    return '{"unread": 1, "unread": 2, ' + body[1:]


def test_accepts_polls_with_duplicate_json_keys(plain_session):
    polls = [
        (1, 1, parse_utc("2024-03-02"), add_duplicate_key(poll_body(item(name=name))))
        for name in ("Alpha", "1999")
    ]
    assert (
        collect_rows(
            parse_polls(make_df(plain_session, POLLS, polls)).select("verdict")
        )
        == [("accepted",)] * 2
    )


def test_timestamps_are_written_with_parquet_statistics(plain_session, tmp_path):
    plays_df = make_df(plain_session, PLAYS, [(1, 1, parse_utc("2024-03-01"), "t")])
    Warehouse(plain_session, str(tmp_path)).append({PLAYS: plays_df})
    [file] = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(2).statistics.min == parse_utc(
        "2024-03-01"
    )
