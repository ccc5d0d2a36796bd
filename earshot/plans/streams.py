"""Queries that backfill a streaming job from a stored table and return the job's output.

The table is replayed in several deliveries, and the job is restarted between them. If ``folder`` is
given, the landing folder, checkpoints and output tables are stored there so the job can resume later.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array

from earshot.execution import materialize, new_scratch_path
from earshot.genres.enrich import OUTCOMES
from earshot.operators.joins import skew_join, union_by_name
from earshot.plans.places import open_warehouse
from earshot.reports.inventory import with_link_counts
from earshot.schema import (
    ARTIST_GENRES,
    GENRES,
    LEGACY,
    PLAYS,
    POLLS,
    TAG_RESPONSES,
    Table,
)
from earshot.sources.landing import LandingFolder
from earshot.sources.tables import Tables
from earshot.sources.tag_service import RESPONSE_ORDER, landed_lookup
from earshot.sources.warehouse import Warehouse
from earshot.streaming.job import StreamJob
from earshot.streaming.plays import RecentPlays, UniquePlays
from earshot.streaming.replay import replay
from earshot.streaming.sessions import Sessions
from earshot.streaming.totals import DailyArtistChart, DailyMinutes, HourlyPlays
from earshot.streaming.warehouse import EnrichmentStream, IngestStream

POLL_ORDER = ("fetched_at", "poll_id")
EARLIER_RUNS = (datetime(2024, 7, 5, tzinfo=UTC), datetime(2024, 7, 10, tzinfo=UTC))


def stream_ingest_history(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Ingest and enrich polls as they land, and return the new plays with their artist and genre counts."""
    warehouse = open_warehouse(spark, folder, base=data_dir)
    job = IngestStream(warehouse, landed_lookup(Tables(spark, data_dir).tag_responses))
    _backfill(job, data_dir, POLLS, POLL_ORDER, deliveries)
    return with_link_counts(warehouse, warehouse.added_after(PLAYS, 0).drop("play_id"))


def ingest_without_new_polls(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
) -> DataFrame:
    """Ingest the polls once, rerun the job as more tag responses land, and return each run's pending artists.

    Each of the ``earlier_runs`` reads only the responses fetched before it. A final run reads all responses.
    """
    tables = Tables(spark, data_dir)
    root = open_warehouse(spark, folder).root
    landing = LandingFolder(spark, f"{root}/landing", POLLS, "parquet")
    landing.land(tables.polls.sortWithinPartitions(*POLL_ORDER))

    def run_ingest(run_no: int, responses: DataFrame) -> DataFrame:
        warehouse = Warehouse(spark, root, base=data_dir)
        previous_loads = {
            table: warehouse.latest_load(table) for table in (OUTCOMES, ARTIST_GENRES)
        }
        IngestStream(warehouse, landed_lookup(responses)).catch_up(landing.stream())
        outcomes, links = (
            warehouse.added_after(table, load_no)
            for table, load_no in previous_loads.items()
        )
        named_links = skew_join(links, warehouse.read(GENRES), "genre_id")
        genres = named_links.groupBy("artist_id").agg(
            sort_array(collect_set("genre_name")).alias("linked")
        )
        columns = (
            "artist_id",
            "response_id",
            "status",
            coalesce("linked", array()).alias("genres"),
        )
        return materialize(
            outcomes.join(genres, "artist_id", "left").select(
                lit(run_no).alias("run_no"), *columns
            )
        )

    inputs = [
        *(tables.tag_responses.filter(col("fetched_at") < ts) for ts in earlier_runs),
        tables.tag_responses,
    ]
    return union_by_name(
        run_ingest(run_no, responses)
        for run_no, responses in enumerate(inputs, start=1)
    )


def stream_enrich_artists(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Apply tag responses as they land, and return each new artist-genre link with its source response id."""
    warehouse = open_warehouse(spark, folder, base=data_dir)
    _backfill(
        EnrichmentStream(warehouse), data_dir, TAG_RESPONSES, RESPONSE_ORDER, deliveries
    )
    response_ids = (
        warehouse.read(OUTCOMES)
        .groupBy("artist_id")
        .agg(F.max("response_id").alias("response_id"))
    )
    links = warehouse.added_after(ARTIST_GENRES, 0).join(response_ids, "artist_id")
    named_links = skew_join(links, warehouse.read(GENRES), "genre_id")
    return named_links.select("artist_id", "genre_id", "genre_name", "response_id")


def stream_unique_plays(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Deduplicate plays from overlapping polls with bounded state, setting aside very late records."""
    job = UniquePlays(spark, folder or new_scratch_path(spark, "stream"))
    _backfill(job, data_dir, POLLS, POLL_ORDER, deliveries)
    return job.plays()


def stream_recent_plays(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain each listener's 50 latest plays as polls arrive."""
    job = RecentPlays(spark, folder or new_scratch_path(spark, "stream"))
    _backfill(job, data_dir, POLLS, ["poll_id"], deliveries)
    return job.plays()


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain hourly counts of distinct plays and listeners as polls arrive."""
    job = HourlyPlays(spark, folder or new_scratch_path(spark, "stream"))
    _backfill(job, data_dir, POLLS, ["poll_id"], deliveries)
    return job.totals()


def stream_daily_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain each listener's daily minutes as rows in the legacy schema arrive."""
    job = DailyMinutes(spark, folder or new_scratch_path(spark, "stream"))
    _backfill(job, data_dir, LEGACY, LEGACY.key, deliveries)
    return job.totals()


def stream_top_artists(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain each day's top five artists as plays arrive."""
    tables = Tables(spark, data_dir)
    job = DailyArtistChart(
        spark,
        folder or new_scratch_path(spark, "stream"),
        tables.credits,
        tables.artists,
    )
    _backfill(job, data_dir, PLAYS, PLAYS.key, deliveries)
    return job.chart()


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Sessionize plays as they arrive, merging sessions when a late play closes the gap between them."""
    job = Sessions(spark, folder or new_scratch_path(spark, "stream"))
    _backfill(job, data_dir, PLAYS, PLAYS.key, deliveries)
    return job.sessions()


def _backfill(
    job: StreamJob,
    data_dir: str,
    table: Table,
    order_by: Sequence[str],
    deliveries: int,
) -> None:
    landing = LandingFolder(job.spark, f"{job.folder}/landing", table, "parquet")
    tables = Tables(job.spark, data_dir)
    replay(
        job,
        landing,
        tables.polls if table is POLLS else tables.read(table),
        order_by,
        deliveries,
    )
