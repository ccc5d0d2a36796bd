"""A folder of append-only Parquet tables.

::

    <root>/<table>.parquet/load_no=<n>/[month_no=<yyyyMM>/]part-*.parquet

Each append writes its own numbered partition, so downstream jobs can read new loads incrementally.
Names that start with an underscore are warehouse metadata, which Parquet readers ignore.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from earshot.execution import run_concurrently
from earshot.operators.bloom import apply_bloom_filter
from earshot.operators.joins import union_by_name
from earshot.operators.keys import first_per_key, with_ids
from earshot.schema import ALL_TABLES, STAR, Table
from earshot.session import apply_required_settings
from earshot.sources import files, parquet
from earshot.sources.parquet import Period, table_path

Batch = dict[Table, DataFrame]

LOAD_PREFIX = "load_no="
STAGING = "_staging"
BASE_MARKER = "_base"
MAX_ID_MARKER_PREFIX = "_highest_id_"
NO_DUPLICATES_MARKER = "_no_copies_so_far"


class Warehouse:
    """The tables under ``root``. Supports a single writer and any number of concurrent readers.

    A warehouse can be layered on an immutable export in ``base``, whose path is persisted on the first write.
    The export's rows count as existing rows but are never copied or modified. An export in ``root`` itself is
    read-only, because after an append Parquet readers would see the new partitions instead of its files.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = apply_required_settings(spark)
        self.root = root.rstrip("/")
        self.base = self._settle_base(base)

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return bool(self._folders_with(table))

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``period``. A missing table yields an empty DataFrame."""
        dfs = [
            parquet.read_table(self.spark, folder, table, period)
            for folder in self._folders_with(table)
        ]
        return union_by_name(dfs) if dfs else parquet.create_empty_df(self.spark, table)

    def latest_load(self, table: Table) -> int:
        """Return the table's latest load number, or 0 if nothing has been appended."""
        return max(self._loads(table), default=0)

    def added_after(self, table: Table, load_no: int) -> DataFrame:
        """Read the rows appended after load ``load_no``."""
        paths = [
            self._load_folder(table, number)
            for number in self._loads(table)
            if number > load_no
        ]
        if not paths:
            return parquet.create_empty_df(self.spark, table)
        return parquet.scan(self.spark, table, self._path(table), paths)

    def is_blank(self, table: Table) -> bool:
        """Return whether the table is known to be empty without scanning it."""
        return (
            self._folders_with(table) in ([], [self.root])
            and not self.latest_load(table)
            and not self._is_export
        )

    def is_free_of_copies(self, table: Table) -> bool:
        """Return whether all rows were written to this warehouse and the latest load has the no-duplicates marker."""
        marker_path = f"{self._load_folder(table, self.latest_load(table))}/{NO_DUPLICATES_MARKER}"
        return files.exists(self.spark, marker_path) and self._folders_with(table) == [
            self.root
        ]

    def absent(
        self,
        table: Table,
        df: DataFrame,
        order_by: Sequence[str] = (),
        period: Period | None = None,
    ) -> DataFrame:
        """Return the first row by ``order_by`` for each key (``table.identity``) in ``df`` that is not yet stored.

        Incoming rows and existing keys go through a single aggregation, which collapses duplicates on either
        side before the shuffle. For a time-partitioned table, only the incoming rows' ``period`` is read,
        and it is pruned with a Bloom filter of the incoming keys.
        """
        key_columns = list(table.identity)
        columns = [name for name in table.columns if name != table.generated_id]
        existing_df = parquet.create_empty_df(self.spark, table)
        if not self.is_blank(table):
            existing_df = self.read(table, period or parquet.find_period(table, df))
            existing_df = (
                apply_bloom_filter(existing_df, df, key_columns)
                if table.time_column
                else existing_df
            )
        combined_df = union_by_name(
            [
                df.withColumn("_new", lit(True)),
                existing_df.select(*key_columns, lit(False).alias("_new")),
            ]
        )
        if set(columns) == set(key_columns):
            deduplicated_df = combined_df.groupBy(*columns).agg(
                F.min("_new").alias("_new")
            )
        else:
            deduplicated_df = first_per_key(
                combined_df, key_columns, ["_new", *order_by], [*columns, "_new"]
            )
        return deduplicated_df.filter("_new").drop("_new")

    def with_fresh_ids(
        self, table: Table, df: DataFrame, key_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Assign surrogate keys above the current maximum. ``key_columns`` must uniquely identify each row."""
        return with_ids(
            df,
            table.generated_id,
            key_columns or table.identity,
            above=self._highest_id(table),
        )

    def create(self, tables: Iterable[Table] = STAR) -> None:
        """Create the given tables if they do not exist."""

        def create_table(table: Table) -> None:
            parquet.write_schema(self.spark, table, self._load_folder(table, 0))

        self._prepare_to_write()
        run_concurrently(
            self.spark, create_table, [table for table in tables if not self.has(table)]
        )

    def insert_absent(
        self, batch: Batch, orders: Mapping[Table, Sequence[str]] | None = None
    ) -> Batch:
        """Insert the rows that do not exist yet, and return them as written.

        If rows with the same key can differ, the table needs an entry in ``orders``. Surrogate keys are reassigned.
        Existing rows take precedence, so the insert is idempotent: a retry adds only the rows still missing.
        """

        def get_new_rows(table: Table) -> DataFrame:
            new_df = self.absent(table, batch[table], (orders or {}).get(table, ()))
            return self.with_fresh_ids(table, new_df) if table.generated_id else new_df

        return self.write(batch, get_new_rows, all_absent=True)

    def append(self, batch: Batch) -> Batch:
        """Append complete rows without checking for duplicates, and return them as written."""
        return self.write(batch, batch.get)

    def write_new(self, batch: Batch, free_of_copies: bool = True) -> Batch:
        """Write tables that must not exist yet and return them as written. Keys are assumed unique by default."""
        if existing_tables := [table.name for table in batch if self.has(table)]:
            raise FileExistsError(
                f"The warehouse at {self.root} already has {', '.join(existing_tables)}."
            )
        return self.write(batch, batch.get, all_absent=free_of_copies)

    def write(
        self,
        tables: Iterable[Table],
        get_rows: Callable[[Table], DataFrame],
        all_absent: bool = False,
    ) -> Batch:
        """Append rows to several tables, and return them as written.

        All tables are first written concurrently to hidden staging folders. Once staging succeeds, each is
        committed with a single rename: dimensions, then bridges, then plays. A staging failure therefore
        commits nothing, and even a crash between two renames leaves no orphaned rows.

        With ``all_absent``, the caller guarantees that the incoming keys are unique and not already stored.

        Raises:
            FileExistsError: The root contains an export, or another job appended to one of the tables
                concurrently, so these rows may no longer be new.
        """

        def stage_table(table: Table) -> str:
            staging_path = f"{self.root}/{STAGING}/{table.name}-{uuid.uuid4().hex}"
            parquet.write(table, get_rows(table), staging_path)
            if all_absent and (self.is_free_of_copies(table) or self.is_blank(table)):
                files.touch(self.spark, f"{staging_path}/{NO_DUPLICATES_MARKER}")
            return staging_path

        self._prepare_to_write()
        commit_order = sorted(tables, key=lambda table: table.tier)
        target_paths = {
            table: self._load_folder(table, self.latest_load(table) + 1)
            for table in commit_order
        }
        staging_paths = run_concurrently(self.spark, stage_table, target_paths)

        if conflicts := [
            table.name
            for table, path in target_paths.items()
            if files.exists(self.spark, path)
        ]:
            raise FileExistsError(
                f"Another job wrote to {', '.join(conflicts)} meanwhile; run this one again."
            )
        for table, path in target_paths.items():
            files.rename(self.spark, staging_paths[table], path)
        return {
            table: parquet.scan(self.spark, table, path)
            for table, path in target_paths.items()
        }

    def _highest_id(self, table: Table) -> int:
        """Return the maximum id, including foreign keys so that a dangling reference never matches a new row."""
        tables_with_id = [
            table,
            *(child for child in STAR if table in child.parents.values()),
        ]
        return max(
            run_concurrently(
                self.spark,
                partial(self._highest_in, table.generated_id),
                tables_with_id,
            ).values()
        )

    def _highest_in(self, id_column: str, table: Table) -> int:
        """Return one table's maximum id, saving it in a marker so that the next call scans only later loads."""
        if self.is_blank(table):
            return 0
        latest_load = self.latest_load(table)
        markers = files.list_entry_suffixes(
            self.spark, self._path(table), MAX_ID_MARKER_PREFIX
        )
        last_scanned_load, max_id = max(
            (tuple(map(int, marker.split("_"))) for marker in markers), default=(-1, 0)
        )
        if last_scanned_load < latest_load:
            unscanned_df = (
                self.added_after(table, last_scanned_load)
                if markers
                else self.read(table)
            )
            max_row = (
                unscanned_df.select(id_column).dropna().orderBy(desc(id_column)).first()
            )
            max_id = max(max_id, max_row[0] if max_row else 0)
            files.touch(
                self.spark,
                self._path(table, f"{MAX_ID_MARKER_PREFIX}{latest_load}_{max_id}"),
            )
        return max_id

    def _settle_base(self, requested_base: str | None) -> str | None:
        marker_path = f"{self.root}/{BASE_MARKER}"
        saved_base = (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else None
        )
        use_saved_base = requested_base is None or files.qualify_path(
            self.spark, requested_base
        ) == files.qualify_path(self.spark, self.root)
        base = (
            saved_base
            if use_saved_base
            else files.qualify_path(self.spark, requested_base)
        )
        if saved_base not in (None, base):
            raise ValueError(
                f"The warehouse at {self.root} stands on {saved_base}, not on {requested_base}."
            )
        if base is not None and not files.exists(self.spark, base):
            raise FileNotFoundError(f"The warehouse's base {base} does not exist.")
        return base

    @cached_property
    def _is_export(self) -> bool:
        """Whether any table in the root has data outside the numbered load partitions."""
        names = (
            name
            for table in ALL_TABLES
            for name in files.list_entry_suffixes(self.spark, self._path(table), "")
        )
        return any(not name.startswith((LOAD_PREFIX, "_", ".")) for name in names)

    def _prepare_to_write(self) -> None:
        if self._is_export:
            raise FileExistsError(
                f"{self.root} holds an export; write to a new folder that has it as its base."
            )
        marker_path = f"{self.root}/{BASE_MARKER}"
        if self.base and not files.exists(self.spark, marker_path):
            files.write_text(self.spark, marker_path, self.base)

    def _folders_with(self, table: Table) -> list[str]:
        base_folders = (
            Warehouse(self.spark, self.base)._folders_with(table) if self.base else []
        )
        return (
            [*base_folders, self.root]
            if files.exists(self.spark, self._path(table))
            else base_folders
        )

    def _loads(self, table: Table) -> list[int]:
        return [
            int(number)
            for number in files.list_entry_suffixes(
                self.spark, self._path(table), LOAD_PREFIX
            )
        ]

    def _load_folder(self, table: Table, load_no: int) -> str:
        return self._path(table, f"{LOAD_PREFIX}{load_no}")

    def _path(self, table: Table, *parts: str) -> str:
        return "/".join([table_path(self.root, table), *parts])
