"""Mutable derived tables, stored as numbered Parquet revisions.

Parquet files cannot be updated, and overwriting a partition loses rows if the job fails midway.
These tables are therefore append-only. A revision is committed once its marker file exists and is never
rewritten, so a stream that uses its batch id as the revision applies each batch exactly once.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from earshot.operators.bloom import apply_bloom_filter
from earshot.operators.joins import union_by_name
from earshot.schema import Table
from earshot.sources import files, parquet
from earshot.sources.parquet import Period

MARKER_PREFIX = "_complete_"
FOLD_EVERY = 4


@dataclass(frozen=True)
class Revisions:
    """The numbered, immutable revisions of a table under ``folder``."""

    spark: SparkSession
    folder: str
    table: Table

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed revision numbers in ascending order, optionally only those below ``before``."""
        return sorted(self._complete(before))

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed revision number, optionally the latest below ``before``."""
        return max(self._complete(before), default=None)

    def write(self, df: DataFrame, revision: int) -> DataFrame:
        """Write ``df`` as a revision unless it is already committed, and return the stored rows."""
        if revision not in self._complete():
            attempt_id = f"a{uuid.uuid4().hex}"
            parquet.write(self.table, df, self._attempt_folder(revision, attempt_id))
            files.touch(
                self.spark, f"{self._root}/{MARKER_PREFIX}{revision}_{attempt_id}"
            )
        return self.read_latest(before=revision + 1)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed revision, optionally the latest below ``before``."""
        committed_paths = self._complete(before)
        if not committed_paths:
            return parquet.create_empty_df(self.spark, self.table)
        return parquet.scan(
            self.spark, self.table, committed_paths[max(committed_paths)]
        )

    def read_some(
        self, revisions: Collection[int], period: Period | None = None
    ) -> DataFrame:
        """Read the given revisions, including the ``revision`` partition column."""
        versioned_table = replace(
            self.table, columns={**self.table.columns, "revision": "bigint"}
        )
        paths = [
            path for revision, path in self._complete().items() if revision in revisions
        ]
        if not paths:
            return parquet.create_empty_df(self.spark, versioned_table)
        return parquet.scan(self.spark, versioned_table, self._root, paths, period)

    @property
    def _root(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.table.name}"

    def _attempt_folder(self, revision: int, attempt_id: str) -> str:
        return f"{self._root}/revision={revision}/attempt={attempt_id}"

    def _complete(self, before: int | None = None) -> dict[int, str]:
        markers = (
            name.split("_")
            for name in files.list_entry_suffixes(self.spark, self._root, MARKER_PREFIX)
        )
        return {
            int(revision): self._attempt_folder(int(revision), attempt_id)
            for revision, attempt_id in markers
            if before is None or int(revision) < before
        }


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key. Each revision stores only changed rows.

    Every 4th revision is compacted with the previous 3, every 16th with the previous 15, and so on. A read thus
    opens at most 3 segments per level, and a row is rewritten only each time the table's history quadruples.
    The table's time column must be part of its key, so that an update reads only the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.table = table
        self._key = list(table.key)
        self._values = [name for name in table.columns if name not in table.key]
        changelog_table = replace(
            table, columns={**table.columns, "removed": "boolean"}
        )
        self._changes = Revisions(spark, folder, changelog_table)
        self._folds = Revisions(
            spark, folder, replace(changelog_table, name=f"{table.name}_folded")
        )

    def latest_revision(self) -> int | None:
        """Return the latest revision number, or None if nothing has been committed."""
        return self._changes.latest()

    def read(
        self, period: Period | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding revision ``before``."""
        return self._current(self._versions(self._changes.numbers(before), period))

    def near(
        self,
        df: DataFrame,
        before: int,
        on: Sequence[str] = (),
        period: Period | None = None,
    ) -> DataFrame:
        """Look up rows prior to revision ``before`` that match ``df`` on the key, or on its subset ``on``.

        A Bloom filter prunes rows before the shuffle, so the result may include a few false positives.
        Only ``period`` is read, which defaults to the period covered by ``df``.
        """
        revisions = self._changes.numbers(before)
        if not revisions:
            return parquet.create_empty_df(df.sparkSession, self.table)
        versions_df = self._versions(
            revisions, period or parquet.find_period(self.table, df)
        )
        return self._current(apply_bloom_filter(versions_df, df, on or self._key))

    def put(self, df: DataFrame, revision: int) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the upserted rows as written.

        A row whose optional ``removed`` column is true is a tombstone that deletes its key instead.
        """
        changes_df = (
            df if "removed" in df.columns else df.withColumn("removed", lit(False))
        )
        written_df = self._changes.write(changes_df, revision)
        revisions = self._changes.numbers(before=revision + 1)
        if (span := _compaction_span(len(revisions))) > 1:
            self._folds.write(
                self._newest(self._versions(revisions, skip=len(revisions) - span)),
                revision,
            )
        return written_df.filter(~col("removed")).drop("removed")

    def insert_absent(self, df: DataFrame, revision: int) -> DataFrame:
        """Insert and return the rows whose key does not exist before ``revision``. Expects one row per key."""
        return self.put(
            df.join(self.near(df, revision), self._key, "left_anti"), revision
        )

    def add(
        self, deltas_df: DataFrame, revision: int, period: Period | None = None
    ) -> DataFrame:
        """Add deltas, one row per key, to the stored values and return the updated totals. Nulls are ignored.

        If the deltas are expensive to compute, pass their ``period`` to avoid an extra evaluation.
        """
        combined_df = union_by_name(
            [
                deltas_df.withColumn("_changed", lit(True)),
                self.near(deltas_df, revision, period=period),
            ]
        )
        sum_exprs = (F.sum(name).alias(name) for name in self._values)
        totals_df = combined_df.groupBy(*self._key).agg(
            F.max("_changed").alias("_changed"), *sum_exprs
        )
        return self.put(totals_df.filter("_changed"), revision)

    def _versions(
        self, revisions: Sequence[int], period: Period | None = None, skip: int = 0
    ) -> DataFrame:
        """Read the row versions in ``revisions[skip:]``, using the largest compacted segments available."""
        compacted_revisions = set(self._folds.numbers())
        segments = {False: [], True: []}
        remaining = len(revisions)
        while remaining > skip:
            revision = revisions[remaining - 1]
            segments[revision in compacted_revisions].append(revision)
            remaining -= (
                _compaction_span(remaining) if revision in compacted_revisions else 1
            )
        changes_df = self._changes.read_some(segments[False], period)
        return (
            changes_df.unionByName(self._folds.read_some(segments[True], period))
            if segments[True]
            else changes_df
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_exprs = (
            max_by(name, "revision").alias(name) for name in (*self._values, "removed")
        )
        return versions_df.groupBy(*self._key).agg(*latest_exprs)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._newest(versions_df)
            .filter(~col("removed"))
            .select(*self.table.columns)
        )


def _compaction_span(num_revisions: int) -> int:
    """Return how many revisions to compact: the highest power of :data:`FOLD_EVERY` dividing ``num_revisions``."""
    return (
        FOLD_EVERY * _compaction_span(num_revisions // FOLD_EVERY)
        if num_revisions % FOLD_EVERY == 0
        else 1
    )
