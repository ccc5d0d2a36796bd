"""Queries that migrate the legacy table and validate the migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot.legacy.audit import migration_progress
from earshot.legacy.migrate import migrate, get_rejected_rows, build_star_batch
from earshot.maintenance.integrity import DuplicateKeyError, append_strict
from earshot.plans.places import open_warehouse
from earshot.reports import inventory
from earshot.schema import CREDITS, PLAYS
from earshot.sources.parquet import create_empty_df
from earshot.sources.tables import Tables


def legacy_migration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the migration: list the legacy rows that it would quarantine, with rejection reasons."""
    return get_rejected_rows(Tables(spark, data_dir).legacy).select(
        "id", "listener_id", "reasons"
    )


def migrate_legacy_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy table into an empty star schema and return the plays with their stored details."""
    warehouse = open_warehouse(spark, warehouse_dir)
    migrate(warehouse, Tables(spark, data_dir).legacy)
    return inventory.with_play_details(warehouse, warehouse.read(PLAYS)).drop(
        "artist_names"
    )


def migrate_into_live_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Finish migrating into the existing star schema and count candidate, skipped and inserted rows per table."""
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    candidates, inserted = migrate(warehouse, Tables(spark, data_dir).legacy)

    after = {table: warehouse.read(table) for table in candidates}
    counts = inventory.count_rows(
        spark,
        candidates,
        rows_offered=candidates,
        rows_inserted=inserted,
        rows_after=after,
    )
    skipped = col("rows_offered") - col("rows_inserted")
    return counts.select(
        "table_name",
        "rows_offered",
        skipped.alias("rows_skipped"),
        "rows_inserted",
        "rows_after",
    )


def strict_bulk_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the migrated tracks, artists and credits only if no key already exists; return any conflicting keys."""
    batch = build_star_batch(Tables(spark, data_dir).legacy)
    del batch[PLAYS]
    try:
        append_strict(open_warehouse(spark, warehouse_dir, base=data_dir), batch)
    except DuplicateKeyError as exc:
        return exc.clashes
    return create_empty_df(spark, CREDITS).select(
        lit(CREDITS.name).alias("table_name"), *CREDITS.key
    )


def migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile legacy plays with the fact table, counting migrated, mismatched and missing plays per listener."""
    tables = Tables(spark, data_dir)
    return migration_progress(tables.legacy, tables.fact_during(tables.legacy))
