"""Read and write Parquet tables, partitioned by month if they have a time column."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    lit,
    month,
    timestamp_seconds,
    unix_date,
    year,
)

from earshot.functions.dates import SECONDS_PER_DAY, utc_date
from earshot.schema import Table

MONTH = "month_no"


class Period(NamedTuple):
    """A date range used to prune scans, with months as yyyyMM and days counted from the Unix epoch.

    Rows with a null time column match every period. Without ``months`` and ``last_day``, the period is open-ended.
    """

    first_day: int
    last_day: int | None = None
    months: Sequence[int] | None = None


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table in an export or a warehouse."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: Table, period: Period | None = None
) -> DataFrame:
    """Read a table from an export or a warehouse with its declared schema."""
    return scan(spark, table, table_path(folder, table), period=period)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def find_period(table: Table, rows: DataFrame) -> Period | None:
    """Return the period covered by ``rows``, or None if ``table`` has no time column."""
    if table.time_column is None:
        return None
    day = unix_date(_date_column(table))
    months, first_day, last_day = rows.agg(
        collect_set(_month_key(_date_column(table))), F.min(day), F.max(day)
    ).first()
    return Period(first_day or 0, last_day or 0, months)


def scan(
    spark: SparkSession,
    table: Table,
    root: str,
    folders: Sequence[str] = (),
    period: Period | None = None,
) -> DataFrame:
    """Read the table at ``root``, or only the given ``folders``, optionally filtered to ``period``."""
    reader = spark.read.schema(f"{table.ddl}, {MONTH} int" if period else table.ddl)
    rows = (
        reader.option("basePath", root).parquet(*folders)
        if folders
        else reader.parquet(root)
    )
    return (rows.filter(_period_filter(table, period)) if period else rows).selectExpr(
        *table.columns
    )


def write(table: Table, rows: DataFrame, folder: str) -> None:
    """Write rows to a new folder, failing if it already exists.

    Rows with a time column are clustered by day to produce few files with narrow min/max statistics.
    AQE splits any day that is too large for one task.
    """
    typed_df = rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items())
    )
    if table.time_column is None:
        typed_df.write.parquet(folder)
        return
    by_day = (
        typed_df.withColumn("_day", _date_column(table))
        .hint("rebalance", "_day")
        .drop("_day")
    )
    sorted_df = by_day.withColumn(
        MONTH, _month_key(_date_column(table))
    ).sortWithinPartitions(MONTH, table.time_column)
    sorted_df.write.partitionBy(MONTH).parquet(folder)


def write_schema(spark: SparkSession, table: Table, folder: str) -> None:
    """Write a file with no rows so that any Parquet reader can infer the table's schema."""
    create_empty_df(spark, table).write.parquet(
        f"{folder}/{MONTH}=0" if table.time_column else folder
    )


def _has_date_time_column(table: Table) -> bool:
    return table.columns[table.time_column] == "date"


def _date_column(table: Table) -> Column:
    return (
        col(table.time_column)
        if _has_date_time_column(table)
        else utc_date(table.time_column)
    )


def _month_key(date: Column) -> Column:
    return year(date) * 100 + month(date)


def _period_filter(table: Table, period: Period) -> Column:
    def get_day_start(epoch_day: int) -> Column:
        if _has_date_time_column(table):
            return date_from_unix_date(lit(epoch_day))
        return timestamp_seconds(lit(epoch_day * SECONDS_PER_DAY))

    time_col = col(table.time_column)
    month_col = col(MONTH)
    in_range = time_col >= get_day_start(period.first_day)
    if period.months is None:
        in_months = month_col >= _month_key(date_from_unix_date(lit(period.first_day)))
    else:
        in_months = month_col.isin(*period.months)
        in_range = in_range & (time_col < get_day_start(period.last_day + 1))
    # Exports are not partitioned by month, so they rely on the range filter to skip files by their statistics.
    return (month_col.isNull() | in_months) & (in_range | time_col.isNull())
