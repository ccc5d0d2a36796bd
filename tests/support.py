"""Test helpers for building small tables, querying Parquet files with SQL, and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earshot import execution
from earshot.schema import ALL_TABLES, Table
from earshot.sources import parquet

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def item(
    played_at="2024-03-01T10:00:00Z", artists=(("a1", "Ana"),), album="One", **track
) -> dict:
    """Build a poll item. Extra keyword arguments override the default track fields."""
    artist_records = [{"id": artist_id, "name": name} for artist_id, name in artists]
    defaults = {
        "id": "t1",
        "name": "Alpha",
        "duration_ms": 200_500,
        "album": {"name": album},
        "artists": artist_records,
    }
    return {"played_at": played_at, "track": defaults | track}


def poll_body(*items) -> str:
    """Build a history service JSON response containing the given items."""
    return json.dumps({"items": list(items), "limit": 50})


def tag_body(*names) -> str:
    """Build a tag service JSON response containing the given tag names."""
    return json.dumps({"artist": {"tags": {"tag": [{"name": name} for name in names]}}})


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(_arrow_table(table, rows))


def write_export(export_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written with no rows."""
    export_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            _arrow_table(table, rows_by_table.get(table, [])),
            export_dir / f"{table.name}.parquet",
        )
    return str(export_dir)


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Patch the Parquet writer to raise ``InterruptedError`` before writing to the given table."""
    original_write = parquet.write

    def write_or_raise(table: Table, df: DataFrame, folder: str) -> None:
        if table.name == table_name:
            raise InterruptedError(f"Stopped before {table_name}.")
        original_write(table, df, folder)

    with patch.object(parquet, "write", write_or_raise):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without running the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [node.children().apply(i) for i in range(node.children().size())]
        subplans = [node.plan()] if "QueryStage" in node.nodeName() else children
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, subplans)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def shuffles_of_steps() -> Iterator[list[int]]:
    """Record the shuffled row count of each DataFrame materialized within this context."""
    original_store, counts = execution._stored, []

    def count_and_store(df: DataFrame, folder: str) -> DataFrame:
        counts.append(count_shuffled_rows(df))
        return original_store(df, folder)

    with patch.object(execution, "_stored", count_and_store):
        yield counts


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(result),
        key=lambda row: [(value is not None, _sort_key(value)) for value in row],
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(value):
    if isinstance(value, float):
        return round(value, 9)
    return value.timestamp() if isinstance(value, datetime) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
