"""Tests for warehouse storage, constraint validation and keyed tables."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from earshot import Tables, Warehouse
from earshot.maintenance.integrity import append_strict, validate_and_insert
from earshot.operators.constraints import ConstraintError
from earshot.schema import ARTIST_GENRES, ARTISTS, CREDITS, GENRES, PLAYS, STAR, TRACKS
from earshot.sources import files, revisions
from earshot.sources.parquet import find_period, read_table
from earshot.sources.revisions import KeyedTable
from earshot.streaming.totals import DAY_TOTALS
from tests.support import (
    assert_same,
    parse_utc,
    make_df,
    collect_rows,
    sorted_rows,
    write_export,
)


def test_create_persists_schemas_and_preserves_existing_data(spark, warehouse):
    warehouse.create()
    warehouse.append(
        {PLAYS: make_df(spark, PLAYS, [(1, 1, parse_utc("2024-03-01"), None)])}
    )
    warehouse.create()
    for table in STAR:
        actual_dtypes = spark.read.parquet(
            f"{warehouse.root}/{table.name}.parquet"
        ).dtypes
        assert actual_dtypes[: len(table.columns)] == list(table.columns.items())
    assert collect_rows(read_table(spark, warehouse.root, PLAYS)) == [
        (1, 1, parse_utc("2024-03-01"), None)
    ]


def test_missing_base_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), base=str(tmp_path / "misspelt"))


def test_warehouse_persists_base_path_and_rejects_different_base(spark, tmp_path):
    base = write_export(tmp_path / "base", {ARTISTS: [("a", "Ana")]})
    root = str(tmp_path / "root")
    Warehouse(spark, root, base).insert_absent(
        {ARTISTS: make_df(spark, ARTISTS, [("a", "Renamed"), ("b", "Bo")])}
    )

    assert sorted_rows(Tables(spark, root).artists) == [("a", "Ana"), ("b", "Bo")]
    assert collect_rows(Tables(spark, base).artists) == [("a", "Ana")]
    with pytest.raises(ValueError, match="stands on"):
        Warehouse(spark, root, base=str(tmp_path))


def test_new_surrogate_keys_exceed_appended_ids_and_orphaned_foreign_keys(
    spark, warehouse
):
    def insert_genre(name: str) -> int:
        genre_df = spark.createDataFrame([(name,)], "genre_name string")
        return warehouse.insert_absent({GENRES: genre_df})[GENRES].first().genre_id

    first_id = insert_genre("pop")
    warehouse.append({GENRES: make_df(spark, GENRES, [(10**12, "imported")])})
    assert 0 < first_id < 10**12 < insert_genre("rock") < insert_genre("soul")
    warehouse.append({ARTIST_GENRES: make_df(spark, ARTIST_GENRES, [("a", 10**13)])})
    assert insert_genre("jazz") > 10**13


def test_write_adds_no_rows_on_concurrent_write_conflict(spark, warehouse):
    batch = {
        ARTISTS: make_df(spark, ARTISTS, [("a", "Ana")]),
        CREDITS: make_df(spark, CREDITS, [("t", "a")]),
    }

    def get_rows_with_concurrent_write(table):
        if table is CREDITS:
            Warehouse(spark, warehouse.root).insert_absent({CREDITS: batch[CREDITS]})
        return batch[table]

    with pytest.raises(FileExistsError, match="bridge_track_artists"):
        warehouse.write(batch, get_rows_with_concurrent_write)
    assert [warehouse.read(table).count() for table in batch] == [0, 1]


def test_period_read_prunes_other_month_partitions(spark, warehouse):
    plays_df = make_df(
        spark,
        PLAYS,
        [(month, 1, parse_utc(f"2024-0{month}-15"), "t") for month in (1, 2, 3)],
    )
    warehouse.append({PLAYS: plays_df})
    # February's file is corrupted on purpose, so the read fails if it is opened.
    [february_file] = Path(warehouse.root).rglob("month_no=202402/*.parquet")
    february_file.write_text("not parquet")
    period = find_period(PLAYS, plays_df.filter("play_id <> 2"))
    assert sorted_rows(warehouse.read(PLAYS, period).select("play_id")) == [(1,), (3,)]


def test_write_new_does_not_overwrite_existing_tables(spark, warehouse):
    warehouse.create([ARTISTS])
    with pytest.raises(FileExistsError, match="dim_artists"):
        warehouse.write_new({ARTISTS: make_df(spark, ARTISTS, [])})


def test_invalid_batch_writes_nothing_and_reports_all_constraint_violations(
    spark, warehouse
):
    warehouse.append({ARTISTS: make_df(spark, ARTISTS, [("stored", "Ana")])})
    batch = {
        ARTISTS: make_df(
            spark,
            ARTISTS,
            [("a" * 51, "Bo"), ("a" * 50, None), ("twice", "Cy"), ("twice", "Di")],
        ),
        TRACKS: make_df(spark, TRACKS, [("t1", "Alpha", None, None)]).withColumn(
            "duration_ms", lit(2**31)
        ),
        CREDITS: make_df(
            spark, CREDITS, [("t1", "stored"), ("t1", "twice"), ("t1", "nobody")]
        ),
        PLAYS: make_df(spark, PLAYS, [(None, 1, parse_utc("2024-03-01"), None)]).drop(
            "play_id"
        ),
    }
    with pytest.raises(ConstraintError) as exc_info:
        validate_and_insert(warehouse, batch)
    assert [warehouse.read(table).count() for table in batch] == [1, 0, 0, 0]
    assert sorted(exc_info.value.violations) == [
        ("bridge_track_artists", "foreign_key", "artist_id", 1),
        ("dim_artists", "max_length", "artist_id", 1),
        ("dim_artists", "not_null", "artist_name", 1),
        ("dim_artists", "unique", "artist_id", 1),
        ("dim_tracks", "int_range", "duration_ms", 1),
    ]


def test_append_strict_optionally_drops_exact_duplicates_but_rejects_key_conflicts(
    spark, warehouse
):
    duplicates_df = make_df(spark, ARTISTS, [("a", "Ana"), ("a", "Ana")])
    with pytest.raises(ConstraintError):
        append_strict(warehouse, {ARTISTS: duplicates_df})
    with pytest.raises(ConstraintError):
        append_strict(
            warehouse,
            {ARTISTS: make_df(spark, ARTISTS, [("a", "Ana"), ("a", "Bo")])},
            allow_copies=True,
        )
    assert not warehouse.has(ARTISTS)

    append_strict(warehouse, {ARTISTS: duplicates_df}, allow_copies=True)
    assert_same(warehouse.read(ARTISTS), duplicates_df.distinct())


def test_keyed_table_applies_each_revision_once_and_ignores_uncommitted_revisions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), DAY_TOTALS)
    listen_date = date(2024, 3, 1)
    increments_df = spark.createDataFrame(
        [(1, listen_date, 1, None), (1, None, 2, 60)], DAY_TOTALS.ddl
    )
    table.add(increments_df, 0)

    with patch.object(files, "touch", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        table.add(increments_df, 1)
    assert_same(table.read(), increments_df)

    table.add(increments_df, 1)
    table.add(increments_df, 1)
    assert sorted_rows(table.read()) == [(1, None, 4, 120), (1, listen_date, 2, None)]

    table.put(
        increments_df.filter("listen_date IS NULL").withColumn("removed", lit(True)), 2
    )
    assert collect_rows(table.read()) == [(1, listen_date, 2, None)]


def test_keyed_table_compaction_preserves_read_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "FOLD_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), ARTISTS)
    snapshots = [{}]
    for step, (artist_id, removed) in enumerate(
        zip("abacbcadb", [0, 0, 1, 0, 0, 1, 0, 0, 1])
    ):
        table.put(
            make_df(spark, ARTISTS, [(artist_id, str(step))]).withColumn(
                "removed", lit(bool(removed))
            ),
            3 * step,
        )
        upserted = snapshots[-1] | {artist_id: str(step)}
        snapshots.append(
            {
                key: name
                for key, name in upserted.items()
                if not (removed and key == artist_id)
            }
        )
    for num_steps in (3, 6, 7, 9):
        assert (
            dict(collect_rows(table.read(before=3 * num_steps))) == snapshots[num_steps]
        )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
