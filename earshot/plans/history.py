"""Queries that read, validate and load polls from the history service."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot import jobs
from earshot.execution import materialize, new_scratch_path
from earshot.history import audit
from earshot.history.daily_totals import DailyTotals
from earshot.history.load import LOADED_TABLES, load_polls, quarantine_polls
from earshot.history.normalize import PLAY_COLUMNS, normalize
from earshot.history.polls import (
    parse_and_deduplicate_polls,
    deduplicate_polls,
    parse_polls,
    explode_poll_items,
)
from earshot.operators.joins import union_by_name
from earshot.plans.places import open_warehouse
from earshot.reports import inventory
from earshot.schema import ARTISTS, CREDITS, PLAYS, STAR, TRACKS
from earshot.sources.landing import PollFolder
from earshot.sources.tables import Tables
from earshot.sources.tag_service import landed_lookup
from earshot.sources.warehouse import Warehouse

RELATION_NAMES = {
    ARTISTS: "artists",
    TRACKS: "tracks",
    CREDITS: "track_artist_links",
    PLAYS: "plays",
}
SECOND_WEEK = datetime(2024, 7, 8, tzinfo=UTC)


def scheduled_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load landed polls into the star schema, enrich artists, and count each table's rows before and after."""
    tables = Tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    # Spark lists files when a DataFrame is created, so these remain a snapshot from before the load.
    before = {table: warehouse.read(table) for table in STAR}
    inserted = jobs.ingest(warehouse, tables.polls, landed_lookup(tables.tag_responses))
    after = {table: warehouse.read(table) for table in STAR}
    return inventory.count_rows(
        spark, STAR, rows_before=before, rows_inserted=inserted, rows_after=after
    )


def normalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accepted polls into artists, tracks, credits and plays, unioned with a ``relation_name`` label."""
    relations = normalize(
        explode_poll_items(parse_and_deduplicate_polls(Tables(spark, data_dir).polls))
    )
    return _union_with_labels(
        "relation_name", {RELATION_NAMES[table]: df for table, df in relations.items()}
    )


def poll_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the validation result for each poll and quarantine the rejected polls."""
    validation_results = materialize(
        deduplicate_polls(parse_polls(Tables(spark, data_dir).polls).drop("items"))
    )
    quarantine_polls(open_warehouse(spark, warehouse_dir), validation_results)
    return validation_results.select("poll_id", "listener_id", "verdict", "item_count")


def read_landed_polls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land the polls as JSON files and read them back as one row per item, quarantining invalid polls."""
    landing = PollFolder(spark, new_scratch_path(spark, "landing"))
    landing.land(Tables(spark, data_dir).polls)
    parsed = materialize(parse_and_deduplicate_polls(landing.read()))
    quarantine_polls(open_warehouse(spark, warehouse_dir), parsed)
    return explode_poll_items(parsed).select(
        "poll_id",
        "item_no",
        *PLAY_COLUMNS,
        "track_name",
        "album_name",
        "duration_ms",
        col("artists.artist_id").alias("artist_ids"),
        col("artists.artist_name").alias("artist_names"),
    )


def load_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load landed polls into the star schema and return the new plays with their stored details."""
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    inserted = load_polls(warehouse, Tables(spark, data_dir).polls)
    return inventory.with_play_details(warehouse, inserted[PLAYS]).drop("artist_ids")


def load_against_recent_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    second_run_from: datetime = SECOND_WEEK,
) -> DataFrame:
    """Load polls fetched before ``second_run_from``, then all polls, and report new and late-arriving plays per run."""
    polls = Tables(spark, data_dir).polls
    warehouse_root = open_warehouse(spark, warehouse_dir).root

    def run_load(run_no: int, landed_polls: DataFrame) -> DataFrame:
        warehouse = Warehouse(spark, warehouse_root, base=data_dir)
        fact_before = warehouse.read(PLAYS)
        inserted = load_polls(warehouse, landed_polls)[PLAYS]
        outcomes = audit.classify_load_outcomes(
            explode_poll_items(parse_polls(landed_polls)), fact_before, inserted
        )
        return materialize(outcomes.select(lit(run_no).alias("run_no"), "*"))

    return union_by_name(
        [
            run_load(1, polls.filter(col("fetched_at") < second_run_from)),
            run_load(2, polls),
        ]
    )


def load_plays_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append every polled item to the fact table with a new id, including duplicates, and return those rows."""
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    return load_polls(warehouse, Tables(spark, data_dir).polls, keep_repeats=True)[
        PLAYS
    ]


def resume_stopped_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a load after the dimension tables, rerun it, and return the rows both runs inserted."""
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    polls = Tables(spark, data_dir).polls
    loads_before = {table: warehouse.latest_load(table) for table in LOADED_TABLES}
    load_polls(warehouse, polls, tables=[ARTISTS, TRACKS])

    reopened = Warehouse(spark, warehouse.root)
    load_polls(reopened, polls)
    inserted = {
        table.name: reopened.added_after(table, load_no)
        for table, load_no in loads_before.items()
    }
    return _union_with_labels("table_name", inserted).drop("play_id")


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from only the legacy table, polls and tag responses, and report on each genre."""
    tables = Tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    jobs.rebuild(
        warehouse, tables.legacy, tables.polls, landed_lookup(tables.tag_responses)
    )
    return inventory.compute_genre_reach(warehouse)


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily totals per listener, load the polls, and incrementally refresh the affected days."""
    warehouse = open_warehouse(spark, warehouse_dir, base=data_dir)
    totals = DailyTotals(warehouse)
    totals.refresh()
    load_polls(warehouse, Tables(spark, data_dir).polls)
    totals.refresh()
    return totals.read()


def load_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each six-hourly run: received and rejected polls, and new and late-arriving records."""
    tables = Tables(spark, data_dir)
    parsed = materialize(parse_and_deduplicate_polls(tables.polls).drop("body"))
    fact = tables.fact_during(explode_poll_items(parsed))
    return audit.summarize_runs(parsed, fact, tables.tracks, tables.artists)


def poll_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges where plays may be missing because a poll hit the service's limit."""
    tables = Tables(spark, data_dir)
    return audit.find_poll_gaps(parse_and_deduplicate_polls(tables.polls), tables.fact)


def poll_schedule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stored plays would be missed at polling intervals from one hour to one day."""
    return audit.estimate_losses_by_interval(Tables(spark, data_dir).plays)


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polled artist names and track details that differ from the stored values."""
    tables = Tables(spark, data_dir)
    return audit.find_metadata_drift(
        parse_and_deduplicate_polls(tables.polls), tables.tracks, tables.artists
    )


def _union_with_labels(column: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )
