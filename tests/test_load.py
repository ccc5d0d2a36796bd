"""Test poll ingestion with overlaps, replays, malformed polls and interruptions."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from earshot import Tables
from earshot.plans.history import scheduled_run
from earshot.schema import (
    ALL_TABLES,
    ARTIST_GENRES,
    ARTISTS,
    CREDITS,
    PLAYS,
    POLLS,
    TAG_RESPONSES,
    TRACKS,
    Table,
)
from earshot.sources import files, parquet
from tests.support import (
    parse_utc,
    item,
    poll_body,
    count_shuffled_rows,
    write_export,
)

TWO_ARTISTS = [("a1", "Ana"), ("a2", "Bo, Jr.")]
FIRST_POLL_BODY = poll_body(
    item("2024-03-02T00:00:01Z", TWO_ARTISTS),
    item("2024-03-01T23:59:59Z", id="t2", name="Beta", album=None, duration_ms=90_000),
    item("2024-02-01T10:15:00.123Z", TWO_ARTISTS),
)
SECOND_POLL_BODY = poll_body(
    item("2024-03-02T10:00:00Z", [], id="t3", name="Gamma"),
    item("2024-03-02T02:00:01+02:00", TWO_ARTISTS, name="A New Title"),
)
FIRST_POLL = (9, 1, parse_utc("2024-03-02 06:00"), FIRST_POLL_BODY)
SECOND_POLL = (3, 1, parse_utc("2024-03-02 12:00"), SECOND_POLL_BODY)


def fail_before_publish(table: Table):
    """Return a patch that raises ``InterruptedError`` before staged rows are published to the table."""
    original_rename = files.rename

    def rename_or_raise(spark, source: str, target: str) -> None:
        if table.name in target:
            raise InterruptedError(f"Stopped before {table.name}.")
        original_rename(spark, source, target)

    return patch.object(files, "rename", rename_or_raise)


def test_load_shuffle_volume_is_independent_of_stored_play_count(
    spark, warehouse, settings
):
    def make_plays_df(start: int, end: int):
        played_at = timestamp_seconds(1_700_000_000 + col("id") * 7_919 % 1_000_003)
        df = spark.range(start, end).select("id", col("id") % 5, played_at, lit("t1"))
        return df.toDF(*PLAYS.columns)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    incoming_df = make_plays_df(-50, 50)
    shuffle_counts = []
    for start, end in [(0, 1_000), (1_000, 200_000)]:
        warehouse.append({PLAYS: make_plays_df(start, end)})
        shuffle_counts.append(count_shuffled_rows(warehouse.absent(PLAYS, incoming_df)))
    incoming_count = 100
    filter_word_count = 100
    matched_count = 50
    assert shuffle_counts == [incoming_count + filter_word_count + matched_count] * 2
    assert warehouse.absent(PLAYS, incoming_df).count() == 50


@pytest.mark.parametrize("layout", ["files", "folders"])
def test_load_into_export_dir_is_rejected_before_any_write(spark, tmp_path, layout):
    export_dir = write_export(
        tmp_path / "files",
        {POLLS: [FIRST_POLL], PLAYS: [(1, 1, parse_utc("2023-01-01"), None)]},
    )
    for table in ALL_TABLES if layout == "folders" else ():
        Tables(spark, export_dir).read(table).write.parquet(
            f"{tmp_path}/folders/{table.name}.parquet"
        )
    data_dir = str(tmp_path / layout)
    initial_paths = set(tmp_path.rglob("*"))

    with pytest.raises(FileExistsError, match="holds an export"):
        scheduled_run(spark, data_dir, data_dir)
    assert set(tmp_path.rglob("*")) == initial_paths
    assert Tables(spark, data_dir).plays.count() == 1
