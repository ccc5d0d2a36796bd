"""A streaming job that incrementally sessionizes plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, timestamp_micros, unix_micros

from earshot.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from earshot.operators.joins import union_by_name
from earshot.operators.sequences import merge_spans, aggregate_slot_spans
from earshot.reports.habits import SESSION_GAP_MICROS
from earshot.schema import Table
from earshot.sources.parquet import Period
from earshot.sources.revisions import KeyedTable
from earshot.star import PLAY_KEY
from earshot.streaming.job import MicroBatchJob
from earshot.streaming.totals import SEEN_PLAYS

# Both bounds are epoch microseconds. Sessions are partitioned by end time, because a play that affects
# a session is never more than the session gap past its end.
SESSIONS = Table(
    "sessions",
    {
        "listener_id": "bigint",
        "low": "bigint",
        "high": "bigint",
        "last_played_at": "timestamp",
        "members": "bigint",
    },
    key=("listener_id", "low", "high", "last_played_at"),
    time_column="last_played_at",
)


class Sessions(MicroBatchJob):
    """Maintains each listener's sessions from fact rows. A late-arriving play may extend a session or merge two."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = KeyedTable(spark, folder, SEEN_PLAYS)
        self._sessions = KeyedTable(spark, folder, SESSIONS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new plays with existing sessions within the session gap, and replace the sessions that changed."""
        new_plays = self._seen.insert_absent(
            batch_df.select(*PLAY_KEY).distinct(), batch_id
        )
        played_at_micros = unix_micros("played_at")
        min_micros, max_micros = new_plays.agg(
            F.min(played_at_micros), F.max(played_at_micros)
        ).first()
        if min_micros is None:
            return
        lower_bound = min_micros - SESSION_GAP_MICROS
        upper_bound = max_micros + SESSION_GAP_MICROS
        period = Period(first_day=lower_bound // (SECONDS_PER_DAY * MICROS_PER_SECOND))
        existing_sessions = self._sessions.near(
            new_plays, batch_id, ["listener_id"], period
        ).drop("last_played_at")
        candidates = existing_sessions.filter(
            (col("high") >= lower_bound) & (col("low") <= upper_bound)
        )
        spans = union_by_name(
            [
                candidates,
                aggregate_slot_spans(
                    new_plays, ["listener_id"], played_at_micros, SESSION_GAP_MICROS
                ),
            ]
        )
        changes_df = (
            merge_spans(spans, ["listener_id"], SESSION_GAP_MICROS)
            .join(
                candidates.withColumnRenamed("members", "members_before"),
                ["listener_id", "low", "high"],
                "full",
            )
            .filter(~col("members").eqNullSafe(col("members_before")))
            .withColumns(
                {
                    "last_played_at": timestamp_micros("high"),
                    "removed": isnull("members"),
                }
            )
        )
        self._sessions.put(changes_df, batch_id)

    def sessions(self) -> DataFrame:
        """Return all current sessions, including those that may still be open."""
        return self._sessions.read().select(
            "listener_id",
            timestamp_micros("low").alias("first_played_at"),
            "last_played_at",
            col("members").alias("plays"),
        )
