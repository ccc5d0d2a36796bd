"""Warehouse constraint checks for auditing stored rows and validating incoming ones."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from earshot.execution import materialize
from earshot.functions.durations import seconds_to_ms
from earshot.legacy.migrate import REQUIRED_COLUMNS
from earshot.operators.constraints import (
    ConstraintError,
    check_foreign_key,
    check_rows,
    check_unique,
    enforce,
    int_range,
    max_length,
    not_null,
)
from earshot.operators.joins import union_by_name
from earshot.schema import (
    ARTISTS,
    GENRES,
    ID_COLUMNS,
    LEGACY,
    MAX_ID_LENGTH,
    PLAYS,
    STAR,
    TRACKS,
    Table,
)
from earshot.sources.warehouse import Batch, Warehouse

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when an append conflicts with existing keys. ``clashes`` lists each conflict's ``table_name`` and key."""

    def __init__(self, conflicts: DataFrame):
        super().__init__("Some keys are stored already; nothing was appended.")
        self.clashes = conflicts


def audit_constraints(batch: Batch) -> DataFrame:
    """Count the violations of every constraint in the star schema and in the legacy rows awaiting migration."""
    legacy_rules = [
        *map(not_null, REQUIRED_COLUMNS),
        max_length("track_id", MAX_ID_LENGTH),
        int_range("duration_s", seconds_to_ms(col("duration_s"))),
    ]
    checks = [
        check_rows(LEGACY.name, batch[LEGACY], legacy_rules),
        check_foreign_key(LEGACY.name, batch[LEGACY], "track_id", batch[TRACKS]),
    ]
    for table in (ARTISTS, TRACKS):
        checks.append(
            check_rows(
                table.name, batch[table], [max_length(table.key[0], MAX_ID_LENGTH)]
            )
        )
    for table in (ARTISTS, TRACKS, GENRES):
        checks.append(check_unique(table.name, batch[table], table.identity))
    for table in (LEGACY, PLAYS):
        checks.append(
            check_unique(table.name, batch[table], ["listener_id", "played_at"])
        )
    for table in STAR:
        for column, parent in table.parents.items():
            checks.append(
                check_foreign_key(table.name, batch[table], column, batch[parent])
            )
    return union_by_name(checks)


def validate_and_insert(warehouse: Warehouse, batch: Batch) -> Batch:
    """Validate a batch from any source, then insert the rows that do not exist yet.

    A foreign key may reference an existing row or a row in the same batch.

    Raises:
        ConstraintError: A row violates a constraint. Nothing was written to any table.
    """
    enforce([*_key_checks(batch), *_value_checks(warehouse, batch)])
    return warehouse.insert_absent(batch)


def append_strict(
    warehouse: Warehouse, batch: Batch, allow_copies: bool = False
) -> Batch:
    """Append a batch of complete rows, all or nothing, and return the rows as written.

    Foreign keys are not checked, since tables exported separately may lack referential integrity.
    With ``allow_copies``, identical rows are deduplicated and a warning is logged.

    Raises:
        ConstraintError: A required value is null, or the batch contains a duplicate primary key.
        DuplicateKeyError: A primary key already exists in the warehouse.
    """
    try:
        enforce(_key_checks(batch))
    except ConstraintError as error:
        if not allow_copies:
            raise
        failed_tables = {violation.table_name for violation in error.violations}
        deduplicated = {
            table: df.distinct()
            for table, df in batch.items()
            if table.name in failed_tables
        }
        enforce(_key_checks(deduplicated))
        log.warning("Appending exact copies of rows once: %s", error)
        batch = batch | deduplicated
    if populated := [table for table in batch if not warehouse.is_blank(table)]:
        conflicts = materialize(
            union_by_name(
                _find_conflicting_keys(warehouse, table, batch[table])
                for table in populated
            )
        )
        if not conflicts.isEmpty():
            raise DuplicateKeyError(conflicts)
    return warehouse.append(batch)


def _find_conflicting_keys(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    conflicts = df.join(warehouse.read(table), list(table.key), "left_semi")
    return conflicts.select(lit(table.name).alias("table_name"), *table.key)


def _key_checks(batch: Batch) -> Iterator[DataFrame]:
    """Yield not-null and uniqueness checks. Rows with no surrogate key yet must have a unique natural key."""
    for table, df in batch.items():
        key = table.key if table.generated_id in df.columns else table.identity
        required_cols = [
            name
            for name in table.never_null
            if name in key or name != table.generated_id
        ]
        yield check_rows(table.name, df, map(not_null, required_cols))
        yield check_unique(table.name, df, key)


def _value_checks(warehouse: Warehouse, batch: Batch) -> Iterator[DataFrame]:
    """Yield id length, integer range and foreign key checks."""
    for table, df in batch.items():
        rules = [
            max_length(name, MAX_ID_LENGTH)
            for name in table.columns
            if name in ID_COLUMNS
        ]
        rules += [
            int_range(name, col(name))
            for name, dtype in table.columns.items()
            if dtype == "int"
        ]
        if rules:
            yield check_rows(table.name, df, rules)
        for column, parent in table.parents.items():
            parent_dfs = (
                [warehouse.read(parent), batch[parent]]
                if parent in batch
                else [warehouse.read(parent)]
            )
            yield check_foreign_key(table.name, df, column, union_by_name(parent_dfs))
