"""Streaming jobs that incrementally maintain totals and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from earshot.execution import cached
from earshot.functions.dates import floor_to_hours, utc_date
from earshot.functions.durations import seconds_to_minutes
from earshot.history.polls import parse_polls, explode_poll_items
from earshot.operators.joins import skew_join, union_by_name
from earshot.operators.ranking import top_per_group
from earshot.schema import Table
from earshot.sources.parquet import find_period
from earshot.sources.revisions import KeyedTable
from earshot.sources.warehouse import Warehouse
from earshot.star import PLAY_KEY, count_by_artist, count_by_track, filter_known_credits
from earshot.streaming.job import MicroBatchJob

SEEN_PLAYS = Table(
    "seen_plays",
    {"played_at": "timestamp", "listener_id": "bigint"},
    key=(*PLAY_KEY,),
    time_column="played_at",
)
SEEN_TRACK_PLAYS = Table(
    "seen_track_plays",
    {**SEEN_PLAYS.columns, "track_id": "string"},
    key=(*PLAY_KEY, "track_id"),
    time_column="played_at",
)
DAY_TOTALS = Table(
    "day_totals",
    {
        "listener_id": "bigint",
        "listen_date": "date",
        "plays": "bigint",
        "seconds": "bigint",
    },
    key=("listener_id", "listen_date"),
    time_column="listen_date",
)
HOUR_TOTALS = Table(
    "hour_totals",
    {"hour_start": "timestamp", "play_count": "bigint", "listeners": "bigint"},
    key=("hour_start",),
)
ARTIST_DAYS = Table(
    "artist_days",
    {"listen_date": "date", "artist_id": "string", "plays": "bigint"},
    key=("listen_date", "artist_id"),
    time_column="listen_date",
)
ARTIST_CHART = Table(
    "artist_chart",
    {**ARTIST_DAYS.columns, "rank_no": "int"},
    key=("listen_date", "rank_no"),
    time_column="listen_date",
)


class DailyMinutes(MicroBatchJob):
    """Maintains play counts and minutes per listener and UTC date, from rows in the legacy schema."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = KeyedTable(spark, folder, DAY_TOTALS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's totals to the affected days. Stores seconds to avoid accumulating rounding errors."""
        grouped = batch_df.groupBy(
            "listener_id", utc_date("played_at").alias("listen_date")
        )
        self._days.add(
            grouped.agg(
                count("*").alias("plays"), F.sum("duration_s").alias("seconds")
            ),
            batch_id,
        )

    def totals(self) -> DataFrame:
        """Return the current daily totals."""
        return (
            self._days.read()
            .withColumn("total_mins", seconds_to_minutes(col("seconds")))
            .drop("seconds")
        )


class HourlyPlays(MicroBatchJob):
    """Maintains exact counts of distinct plays and listeners per clock hour, from polls."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = Warehouse(spark, folder)
        self._hours = KeyedTable(spark, folder, HOUR_TOTALS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert new plays, then recompute each hour that has received plays since the counts were last written."""
        warehouse = self._seen
        with cached(
            explode_poll_items(parse_polls(batch_df)).select(*PLAY_KEY)
        ) as incoming_plays:
            warehouse.insert_absent({SEEN_PLAYS: incoming_plays})

        uncounted_plays = warehouse.added_after(
            SEEN_PLAYS, self._hours.latest_revision() or 0
        )
        hour_start = floor_to_hours("played_at", 1).alias("hour_start")
        period_plays = warehouse.read(
            SEEN_PLAYS, find_period(SEEN_PLAYS, uncounted_plays)
        ).select(hour_start, "listener_id")
        hourly_counts = (
            skew_join(
                period_plays,
                uncounted_plays.select(hour_start).distinct(),
                "hour_start",
                "left_semi",
            )
            .groupBy("hour_start")
            .agg(
                count("*").alias("play_count"),
                count_distinct("listener_id").alias("listeners"),
            )
        )
        self._hours.put(hourly_counts, warehouse.latest_load(SEEN_PLAYS))

    def totals(self) -> DataFrame:
        """Return the current hourly counts."""
        return self._hours.read()


class DailyArtistChart(MicroBatchJob):
    """Maintains the top ``k`` artists by plays per date, from fact rows.

    A play reported with two different tracks counts for both.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        credits: DataFrame,
        artists: DataFrame,
        k: int = 5,
    ):
        super().__init__(spark, folder)
        self.credits = filter_known_credits(credits, artists)
        self.artists = artists
        self.k = k
        self._seen = KeyedTable(spark, folder, SEEN_TRACK_PLAYS)
        self._counts = KeyedTable(spark, folder, ARTIST_DAYS)
        self._chart = KeyedTable(spark, folder, ARTIST_CHART)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count new plays and re-rank. Counts never decrease, so only artists with new plays can enter the chart."""
        incoming_plays = batch_df.select(*SEEN_TRACK_PLAYS.key).dropna().distinct()
        new_plays = self._seen.insert_absent(incoming_plays, batch_id).withColumn(
            "listen_date", utc_date("played_at")
        )
        count_deltas = count_by_artist(
            count_by_track(new_plays, "listen_date"), self.credits, "listen_date"
        )
        period = find_period(ARTIST_DAYS, new_plays)
        updated_counts = self._counts.add(count_deltas, batch_id, period)

        previous_chart = self._chart.read(period, before=batch_id)
        candidates = (
            union_by_name([updated_counts, previous_chart])
            .groupBy(*ARTIST_DAYS.key)
            .agg(F.max("plays").alias("plays"))
        )
        new_chart = top_per_group(
            candidates, ["listen_date"], [desc("plays"), "artist_id"], self.k
        )
        self._chart.put(
            new_chart.join(previous_chart, list(ARTIST_CHART.columns), "left_anti"),
            batch_id,
        )

    def chart(self) -> DataFrame:
        """Return the current chart for every date, with artist names."""
        chart_with_names = self._chart.read().join(self.artists, "artist_id")
        return chart_with_names.select(
            "listen_date", "rank_no", "artist_id", "artist_name", "plays"
        )
