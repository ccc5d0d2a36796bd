"""Streaming jobs that extract deduplicated plays from overlapping polls."""

from pyspark.sql import DataFrame, SparkSession

from earshot.execution import cached, run_concurrently
from earshot.functions.dates import MICROS_PER_HOUR, micros_between
from earshot.history.normalize import LOAD_ORDER, PLAY_COLUMNS
from earshot.history.polls import POLL_LIMIT, parse_polls, explode_poll_items
from earshot.operators.joins import union_by_name
from earshot.operators.keys import first_per_key
from earshot.schema import Table
from earshot.sources.revisions import KeyedTable
from earshot.star import PLAY_KEY, get_latest_plays
from earshot.streaming.job import MicroBatchJob

MAX_LATENESS_HOURS = 168

PLAY_SCHEMA = {"listener_id": "bigint", "played_at": "timestamp", "track_id": "string"}
POLL_ITEM_SCHEMA = {
    **PLAY_SCHEMA,
    "fetched_at": "timestamp",
    "poll_id": "bigint",
    "item_no": "int",
}
TIMELY_PLAYS = Table(
    "timely_plays", PLAY_SCHEMA, key=PLAY_COLUMNS, time_column="played_at"
)
UNTIMELY_ITEMS = Table(
    "untimely_items", POLL_ITEM_SCHEMA, key=LOAD_ORDER, time_column="fetched_at"
)
RECENT_PLAYS = Table(
    "recent_plays",
    {**POLL_ITEM_SCHEMA, "recency": "int"},
    key=("listener_id", "recency"),
)


class UniquePlays(MicroBatchJob):
    """Appends deduplicated on-time plays to ``timely_plays`` and quarantines all other items in ``untimely_items``.

    An item is on time if it was played within the seven days before its poll was fetched. The job keeps no state
    in memory: each batch deduplicates against only those seven days of output, so older plays effectively expire.
    Unlike a watermark, this never drops data from a late-arriving poll, regardless of the delay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._timely = KeyedTable(spark, folder, TIMELY_PLAYS)
        self._untimely = KeyedTable(spark, folder, UNTIMELY_ITEMS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route the batch's items to the two output tables, inserting only new rows."""
        is_on_time = micros_between("played_at", "fetched_at").between(
            0, MAX_LATENESS_HOURS * MICROS_PER_HOUR
        )
        with cached(_extract_poll_items(batch_df)) as items:
            rows_by_table = {
                self._timely: items.filter(is_on_time).select(*PLAY_SCHEMA),
                self._untimely: items.filter(~is_on_time),
            }
            run_concurrently(
                self.spark,
                lambda table: table.insert_absent(
                    rows_by_table[table].distinct(), batch_id
                ),
                rows_by_table,
            )

    def plays(self) -> DataFrame:
        """Return the distinct on-time plays processed so far."""
        return self._timely.read()

    def untimely_items(self) -> DataFrame:
        """Return the quarantined items, each with its source poll."""
        return self._untimely.read()


class RecentPlays(MicroBatchJob):
    """Maintains each listener's latest plays, which are the only state carried between batches.

    Each play records the poll item that supplied its track, so an earlier poll takes precedence even if it
    arrives out of order.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = POLL_LIMIT):
        super().__init__(spark, folder)
        self.k = k
        self._lists = KeyedTable(spark, folder, RECENT_PLAYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's items into each listener's recent plays, and upsert the rows that changed."""
        with cached(_extract_poll_items(batch_df)) as items:
            existing_plays = self._lists.near(items, batch_id, ["listener_id"])
            plays = first_per_key(
                union_by_name([existing_plays.drop("recency"), items]),
                PLAY_KEY,
                LOAD_ORDER,
            )
            self._lists.put(
                get_latest_plays(plays, self.k).join(
                    existing_plays, existing_plays.columns, "left_anti"
                ),
                batch_id,
            )

    def plays(self) -> DataFrame:
        """Return every listener's latest plays."""
        return self._lists.read().select(
            "listener_id", "recency", "played_at", "track_id"
        )


def _extract_poll_items(polls: DataFrame) -> DataFrame:
    return explode_poll_items(parse_polls(polls)).select(*POLL_ITEM_SCHEMA)
