"""Materialized daily totals per listener, refreshed incrementally from warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from earshot.functions.dates import utc_date
from earshot.operators.joins import skew_join
from earshot.schema import PLAYS, TRACKS, Table
from earshot.sources.parquet import find_period
from earshot.sources.revisions import KeyedTable
from earshot.sources.warehouse import Warehouse
from earshot.star import distinct_plays, aggregate_listener_days

LISTENER_DAY_KEY = ["listener_id", "listen_date"]
TOTALS = Table(
    "listener_day_totals",
    {
        "listener_id": "bigint",
        "listen_date": "date",
        "plays": "bigint",
        "total_ms": "bigint",
        "added_plays": "bigint",
    },
    key=(*LISTENER_DAY_KEY,),
    time_column="listen_date",
)
PENDING_TRACKS = Table(
    "awaited_tracks",
    {"listener_id": "bigint", "listen_date": "date", "track_id": "string"},
    key=(*LISTENER_DAY_KEY, "track_id"),
)


class DailyTotals:
    """Play counts and listening time per listener and UTC date, stored under the warehouse root.

    A day is recomputed when it receives a new play, however late, or when one of its plays references a
    late-arriving row in the track dimension. Missing tracks are recorded during the initial build,
    so a refresh can detect both cases without scanning the fact table.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._totals = KeyedTable(warehouse.spark, warehouse.root, TOTALS)
        self._awaited = KeyedTable(warehouse.spark, warehouse.root, PENDING_TRACKS)

    def read(self) -> DataFrame:
        """Return the totals as of the last refresh. ``added_plays`` counts plays added since the initial build."""
        return self._totals.read()

    def refresh(self) -> None:
        """Build the table on the first call; afterwards, recompute only the days affected by new loads."""
        last_processed_load = self._totals.latest_revision()
        latest_load = self._warehouse.latest_load(PLAYS)
        if last_processed_load is None:
            self._build(latest_load)
        elif last_processed_load < latest_load:
            self._update(last_processed_load, latest_load)

    def _build(self, load_no: int) -> None:
        fact = self._warehouse.read(PLAYS)
        tracks = self._warehouse.read(TRACKS)
        orphan_plays = skew_join(
            fact.dropna(subset="track_id"), tracks, "track_id", "left_anti"
        )
        self._awaited.put(
            _with_listen_date(orphan_plays).select(*PENDING_TRACKS.key).distinct(),
            load_no,
        )
        self._totals.put(
            aggregate_listener_days(distinct_plays(fact), tracks).withColumn(
                "added_plays", lit(0)
            ),
            load_no,
        )

    def _update(self, last_processed_load: int, load_no: int) -> None:
        tracks = self._warehouse.read(TRACKS)
        resolved_tracks = skew_join(
            self._awaited.read(), tracks, "track_id", "left_semi"
        )
        new_plays = _with_listen_date(
            self._warehouse.added_after(PLAYS, last_processed_load)
        )
        affected_days = (
            new_plays.select(*LISTENER_DAY_KEY)
            .union(resolved_tracks.select(*LISTENER_DAY_KEY))
            .distinct()
        )
        period = find_period(TOTALS, affected_days)

        affected_plays = skew_join(
            _with_listen_date(self._warehouse.read(PLAYS, period)),
            affected_days,
            LISTENER_DAY_KEY,
            "left_semi",
        )
        baseline = self._totals.read(period).select(
            *LISTENER_DAY_KEY, (col("plays") - col("added_plays")).alias("at_first")
        )
        recomputed = (
            aggregate_listener_days(distinct_plays(affected_plays), tracks)
            .join(baseline, LISTENER_DAY_KEY, "left")
            .withColumn("added_plays", col("plays") - coalesce("at_first", lit(0)))
        )
        self._totals.put(recomputed, load_no)
        self._awaited.put(resolved_tracks.withColumn("removed", lit(True)), load_no)


def _with_listen_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("listen_date", utc_date("played_at"))
