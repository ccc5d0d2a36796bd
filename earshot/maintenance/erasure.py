"""Erase the personal data of listeners who have been inactive for longer than the retention period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, unix_micros

from earshot.execution import materialize
from earshot.functions.dates import MICROS_PER_HOUR
from earshot.operators.joins import skew_join, union_by_name
from earshot.schema import LEGACY, LISTENERS, PLAYS, POLLS
from earshot.sources.warehouse import Batch, Warehouse

RETENTION_DAYS = 90
# Tables that record listener activity, mapped to (timestamp column, row count alias).
ACTIVITY_TABLES = {
    PLAYS: ("played_at", "fact_rows"),
    LEGACY: ("played_at", "legacy_rows"),
    POLLS: ("fetched_at", "poll_rows"),
}
PERSONAL_DATA_TABLES = (LISTENERS, *ACTIVITY_TABLES)


class ErasureError(RuntimeError):
    """Raised when the written tables still contain rows for a listener who should have been erased."""


def find_inactive_listeners(
    batch: Batch, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return listeners whose ``last_seen`` is more than ``retention_days`` before the latest activity overall.

    Includes their row count in each activity table. Listeners with no known timestamp are not considered inactive.
    """
    per_table = (
        batch[table]
        .groupBy("listener_id")
        .agg(F.max(time_col).alias("last_seen"), count("*").alias(count_col))
        for table, (time_col, count_col) in ACTIVITY_TABLES.items()
    )
    counts = (
        coalesce(F.sum(count_col), lit(0)).alias(count_col)
        for _, count_col in ACTIVITY_TABLES.values()
    )
    activity = materialize(
        union_by_name(per_table)
        .groupBy("listener_id")
        .agg(F.max("last_seen").alias("last_seen"), *counts)
    )
    latest_micros = activity.agg(unix_micros(F.max("last_seen"))).first()[0] or 0
    return activity.filter(
        latest_micros - unix_micros("last_seen") > retention_days * 24 * MICROS_PER_HOUR
    )


def erase_inactive_listeners(
    batch: Batch, target: Warehouse, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Write the personal data tables to ``target``, excluding listeners found by :func:`find_inactive_listeners`.

    ``target`` must not contain these tables yet. All other rows are preserved, including duplicates. Returns the
    erased listeners. The source tables are not modified: delete them once the new tables have replaced them.

    Raises:
        ErasureError: An erased listener is found when the written tables are read back.
    """
    inactive = find_inactive_listeners(batch, retention_days)
    retained = {
        table: skew_join(batch[table], inactive, "listener_id", "left_anti")
        for table in PERSONAL_DATA_TABLES
    }
    target.write_new(retained, free_of_copies=False)

    written_ids = union_by_name(
        target.read(table).select("listener_id") for table in PERSONAL_DATA_TABLES
    ).distinct()
    if not written_ids.join(inactive, "listener_id", "left_semi").isEmpty():
        raise ErasureError(f"Erased listeners remain in {target.root}.")
    return inactive
