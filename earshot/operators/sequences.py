"""Skew-resistant window operators that avoid sorting all rows of a key in one task.

A window partitioned only by listener sends a listener's entire history to one task. These operators
process short time buckets first and pass at most two rows per bucket to the per-key step, so the
input to that step is bounded by the time range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lead,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from earshot.functions.dates import MICROS_PER_HOUR, floor_to_hours

# Smaller buckets spread a hot key over more tasks, but leave more boundary rows for the per-key step.
TIME_BUCKET_HOURS = 3


def with_next(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the key's next row, or null for its last row.

    ``time_col`` must be unique within a key.
    """
    next_row = lead(struct(*columns))
    bucket_window = Window.partitionBy(key, _time_bucket(time_col)).orderBy(time_col)
    with_lead = df.withColumns(
        {
            "next": next_row.over(bucket_window),
            "_is_first": row_number().over(bucket_window) == 1,
        }
    )

    is_last = col("next").isNull()
    bucket_last_rows = (
        with_lead.filter(is_last | col("_is_first"))
        .withColumn("_later", next_row.over(Window.partitionBy(key).orderBy(time_col)))
        .filter(is_last)
        .select(*df.columns, col("_later").alias("next"))
    )
    return with_lead.filter(~is_last).drop("_is_first").unionByName(bucket_last_rows)


def with_next_within(
    df: DataFrame, key: str, time_col: str, value_col: str, max_gap_micros: int
) -> DataFrame:
    """Add ``next``: ``value_col`` from the key's next row if it is within ``max_gap_micros``, otherwise null.

    This is cheaper than :func:`with_next`, since each bucket only needs to overlap the start of the next.
    """
    if max_gap_micros > TIME_BUCKET_HOURS * MICROS_PER_HOUR:
        raise ValueError(
            f"Use with_next for gaps of more than {TIME_BUCKET_HOURS} hours."
        )
    micros = unix_micros(time_col)
    bucket = _time_bucket(time_col)
    lookback_bucket = _time_bucket(timestamp_micros(micros - max_gap_micros))
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(time_col)
    is_within_gap = lead(micros).over(bucket_window) - micros <= max_gap_micros
    return (
        df.withColumn(
            "_stretch",
            explode(
                when(
                    lookback_bucket < bucket, array(lookback_bucket, bucket)
                ).otherwise(array(bucket))
            ),
        )
        .withColumn("next", when(is_within_gap, lead(value_col).over(bucket_window)))
        .filter(col("_stretch") == bucket)
        .drop("_stretch")
    )


def with_earlier_max(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Add ``earlier_max``: the maximum of ``value_col`` over the key's preceding rows, or null for its first row."""
    bucketed = df.withColumn("_stretch", _time_bucket(time_col))
    preceding = (Window.unboundedPreceding, -1)
    prior_buckets_window = (
        Window.partitionBy(key).orderBy("_stretch").rowsBetween(*preceding)
    )
    prior_rows_window = (
        Window.partitionBy(key, "_stretch")
        .orderBy(time_col, tiebreak_col)
        .rowsBetween(*preceding)
    )
    prior_buckets_max = (
        bucketed.groupBy(key, "_stretch")
        .agg(F.max(value_col).alias("_max"))
        .select(
            key, "_stretch", F.max("_max").over(prior_buckets_window).alias("_carried")
        )
    )
    earlier_max = greatest("_carried", F.max(value_col).over(prior_rows_window))
    return bucketed.join(prior_buckets_max, [key, "_stretch"]).select(
        *df.columns, earlier_max.alias("earlier_max")
    )


def slot_of(position: Column, max_gap: int) -> Column:
    """Bucket an integer position into a ``slot``. Positions in the same slot are at most ``max_gap`` apart."""
    position_long = position.cast("bigint")
    return (position_long - pmod(position_long, max_gap + 1)).alias("slot")


def aggregate_slot_spans(
    df: DataFrame,
    key: Sequence[str],
    position: Column,
    max_gap: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate rows into one span per key and slot, with ``low``, ``high``, ``members`` and ``extra_aggs``.

    A run cannot split within a slot, so :func:`number_runs` finds the same runs in the spans as in the rows.
    """
    position_long = position.cast("bigint")
    return df.groupBy(*key, slot_of(position, max_gap)).agg(
        F.min(position_long).alias("low"),
        F.max(position_long).alias("high"),
        count("*").alias("members"),
        *extra_aggs,
    )


def number_runs(spans: DataFrame, key: Sequence[str], max_gap: int) -> DataFrame:
    """Group spans into runs (gaps and islands) by adding ``run_no``, starting at 1 for each key.

    A new run starts when a span's ``low`` exceeds the maximum preceding ``high`` by more than ``max_gap``.
    """
    key_window = Window.partitionBy(*key).orderBy("low", "high")
    prior_max_high = F.max("high").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens_run", when(col("low") - prior_max_high <= max_gap, 0).otherwise(1)
    )
    return flagged.withColumn("run_no", F.sum("_opens_run").over(key_window)).drop(
        "_opens_run"
    )


def merge_spans(spans: DataFrame, key: Sequence[str], max_gap: int) -> DataFrame:
    """Merge spans into one row per run, with ``run_no``, ``low``, ``high`` and ``members``."""
    return (
        number_runs(spans, key, max_gap)
        .groupBy(*key, "run_no")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("members").alias("members"),
        )
    )


def run_window(key: Sequence[str]) -> WindowSpec:
    """Return a window over all spans of a run, for use after :func:`number_runs`. It adds no shuffle."""
    return Window.partitionBy(*key, "run_no")


def _time_bucket(time_col: Column | str) -> Column:
    return floor_to_hours(time_col, TIME_BUCKET_HOURS)
