"""Read access to an export or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from earshot import schema
from earshot.execution import repartition_small_scan
from earshot.sources.parquet import Period, find_period
from earshot.sources.warehouse import Warehouse
from earshot.star import distinct_plays


def _table_property(table: schema.Table) -> property:
    return property(
        lambda tables: tables.read(table), doc=f"The rows of ``{table.name}``."
    )


class Tables:
    """Exposes each ``<table>.parquet`` in a folder as a lazily evaluated DataFrame."""

    tag_responses = _table_property(schema.TAG_RESPONSES)
    listeners = _table_property(schema.LISTENERS)
    legacy = _table_property(schema.LEGACY)
    artists = _table_property(schema.ARTISTS)
    tracks = _table_property(schema.TRACKS)
    genres = _table_property(schema.GENRES)
    credits = _table_property(schema.CREDITS)
    artist_genres = _table_property(schema.ARTIST_GENRES)
    fact = _table_property(schema.PLAYS)

    def __init__(self, spark: SparkSession, folder: str):
        self._stored = Warehouse(spark, folder)

    def read(self, table: schema.Table, period: Period | None = None) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it does not exist."""
        if not self._stored.has(table):
            raise FileNotFoundError(f"There is no {table.name} in {self._stored.root}.")
        return self._stored.read(table, period)

    @property
    def polls(self) -> DataFrame:
        """The raw polls. JSON parsing is expensive even for a small file, so it is repartitioned across all cores."""
        return repartition_small_scan(self.read(schema.POLLS))

    @property
    def plays(self) -> DataFrame:
        """The deduplicated fact table, with one row per play.

        Deduplication shuffles the whole fact table, which dominates the cost of most reports. It is
        skipped when the warehouse has marked the table as duplicate-free.
        """
        if self._stored.is_free_of_copies(schema.PLAYS):
            return self.fact.drop("play_id")
        return distinct_plays(self.fact)

    def create_views(self) -> None:
        """Register each existing table as a temp view under its own name, and :attr:`plays` as ``plays``."""
        for table in filter(self._stored.has, schema.ALL_TABLES):
            self.read(table).createOrReplaceTempView(table.name)
        if self._stored.has(schema.PLAYS):
            self.plays.createOrReplaceTempView("plays")

    def fact_during(self, df: DataFrame) -> DataFrame:
        """Read the fact rows for the period covered by the plays in ``df``."""
        return self.read(schema.PLAYS, find_period(schema.PLAYS, df))
