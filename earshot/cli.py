"""Command-line interface with one subcommand per job and one for named queries."""

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot import plans
from earshot.execution import materialize
from earshot.genres.enrich import enrich_artists
from earshot.history.daily_totals import DailyTotals
from earshot.history.load import LOADED_TABLES
from earshot.legacy.migrate import migrate
from earshot.maintenance.integrity import (
    DuplicateKeyError,
    append_strict,
    validate_and_insert,
)
from earshot.maintenance.plays import compact
from earshot.maintenance.publish import publish
from earshot.operators.constraints import ConstraintError
from earshot.schema import LEGACY, PLAYS, STAR, TAG_RESPONSES, Table
from earshot.session import build_session
from earshot.sources.database import Database
from earshot.sources.landing import LandingFolder, PollFolder, ResponseFolder
from earshot.sources.tables import Tables
from earshot.sources.tag_service import (
    PARALLEL_LOOKUPS,
    TagLookup,
    landed_lookup,
    live_lookup,
    url_fetch,
)
from earshot.sources.warehouse import Batch, Warehouse
from earshot.star import distinct_plays
from earshot.streaming.warehouse import SCHEDULE, IngestStream

# Read secrets from environment variables to keep them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {"user": "EARSHOT_DB_USER", "password": "EARSHOT_DB_PASSWORD"}
TAG_URL_ENV_VAR = "EARSHOT_TAG_URL"
ROWS_TO_SHOW = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (
        ConstraintError,
        DuplicateKeyError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"earshot: {error}") from error


def _create(options: argparse.Namespace) -> None:
    """Create missing tables and populate them from an export or a database, if one is given."""
    warehouse = _warehouse(options)
    tables = (LEGACY, *STAR)
    warehouse.create(tables)
    if options.export or options.jdbc_url:
        batch = {table: _read_source_table(options, table) for table in tables}
        _print_row_counts(append_strict(warehouse, batch, allow_copies=True))


def _migrate(options: argparse.Namespace) -> None:
    """Migrate the legacy table from an export, a database or the warehouse itself to the star schema."""
    _print_row_counts(
        migrate(_warehouse(options), _read_source_table(options, LEGACY)).written
    )


def _merge(options: argparse.Namespace) -> None:
    """Insert new artists, tracks, credits and plays from another star schema, or nothing if a constraint fails."""
    batch = {table: _read_source_table(options, table) for table in LOADED_TABLES}
    batch[PLAYS] = distinct_plays(batch[PLAYS])
    _print_row_counts(validate_and_insert(_get_existing_warehouse(options), batch))


def _ingest(options: argparse.Namespace) -> None:
    """Load any polls that landed since the last run and enrich artists that have no genre."""
    job = IngestStream(
        _warehouse(options), _build_tag_lookup(options), after_batch=_print_row_counts
    )
    landing = (
        PollFolder(job.spark, options.polls)
        if options.polls
        else ResponseFolder(job.spark, options.responses)
    )
    job.start(landing.stream(options.max_batch_bytes), options.every).awaitTermination()


def _enrich(options: argparse.Namespace) -> None:
    """Look up genres for artists that have none."""
    lookup = _build_tag_lookup(options)
    _print_row_counts(enrich_artists(_get_existing_warehouse(options), lookup))


def _refresh(options: argparse.Namespace) -> None:
    """Refresh the materialized daily totals per listener."""
    DailyTotals(_get_existing_warehouse(options)).refresh()


def _compact(options: argparse.Namespace) -> None:
    """Compact the star schema into a new warehouse, with one load per table and deduplicated plays."""
    _print_row_counts(
        compact(
            _get_existing_warehouse(options), Warehouse(_get_session(), options.target)
        )
    )


def _publish(options: argparse.Namespace) -> None:
    """Insert missing star schema rows into a database, matching plays and genres by natural key."""
    _print_row_counts(
        publish(_get_existing_warehouse(options), _build_database(options))
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query on an export or a warehouse."""
    _write_or_show(
        plans.catalog()[options.name](_get_session(), options.data), options.output
    )


def _sql(options: argparse.Namespace) -> None:
    """Run an ad hoc Spark SQL query on an export or a warehouse."""
    Tables(_get_session(), options.data).create_views()
    _write_or_show(_get_session().sql(options.statement), options.output)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in plans.catalog().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    warehouse, source, database, tags, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--base", help="an export whose rows count as stored without being copied"
    )
    source_group = source.add_mutually_exclusive_group()
    source_group.add_argument(
        "--export", help="a folder with <table>.parquet for each table"
    )
    source_group.add_argument("--jdbc-url", help="a database to read from")
    database.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="per database transfer",
    )
    database.add_argument(
        "--sole-listener",
        type=int,
        help="the id for a database that has no listener column",
    )
    tags.add_argument(
        "--tag-responses",
        help=f"a folder of landed responses to use in place of ${TAG_URL_ENV_VAR}",
    )
    tags.add_argument(
        "--lookups",
        type=int,
        default=PARALLEL_LOOKUPS,
        help="live lookups at the same time",
    )
    result.add_argument(
        "--data", required=True, help="a folder with <table>.parquet for each table"
    )
    result.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )

    parser = argparse.ArgumentParser(
        prog="earshot", description="A warehouse of music listening history."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create", _create, warehouse, source, database)
    add_command("migrate", _migrate, warehouse, source, database)
    add_command("merge", _merge, warehouse, source, database)
    ingest = add_command("ingest", _ingest, warehouse, tags)
    landing_group = ingest.add_mutually_exclusive_group(required=True)
    landing_group.add_argument(
        "--polls", help="a folder in which polls land as JSON lines"
    )
    landing_group.add_argument(
        "--responses",
        help="a folder in which raw responses land under listener_id=<n>/",
    )
    ingest.add_argument(
        "--every",
        nargs="?",
        const=SCHEDULE,
        help=f"keep running, by default every {SCHEDULE}",
    )
    ingest.add_argument(
        "--max-batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    add_command("enrich", _enrich, warehouse, tags)
    add_command("refresh", _refresh, warehouse)
    add_command("compact", _compact, warehouse).add_argument(
        "--target", required=True, help="the new warehouse's folder"
    )
    add_command("publish", _publish, warehouse, database).add_argument(
        "--jdbc-url", required=True, help="the database"
    )
    add_command("query", _query, result).add_argument(
        "name", choices=plans.catalog(), metavar="name"
    )
    add_command("sql", _sql, result).add_argument(
        "statement", help="tables go by their names; 'plays' has no copies"
    )
    add_command("list", _list)
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse, options.base)


def _get_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = _warehouse(options)
    if missing := [table.name for table in STAR if not warehouse.has(table)]:
        raise FileNotFoundError(
            f"The warehouse at {warehouse.root} lacks {', '.join(missing)}."
        )
    return warehouse


def _build_database(options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(
        _get_session(),
        options.jdbc_url,
        credentials,
        options.connections,
        options.sole_listener,
    )


def _read_source_table(options: argparse.Namespace, table: Table) -> DataFrame:
    if options.jdbc_url:
        # Jobs read their input several times, so materialize it to query the database only once.
        return materialize(_build_database(options).read(table))
    return Tables(_get_session(), options.export or options.warehouse).read(table)


def _build_tag_lookup(options: argparse.Namespace) -> TagLookup:
    if options.tag_responses:
        landing = LandingFolder(_get_session(), options.tag_responses, TAG_RESPONSES)
        return lambda names: landed_lookup(landing.read())(names)
    if TAG_URL_ENV_VAR not in os.environ:
        raise SystemExit(f"Give --tag-responses or set {TAG_URL_ENV_VAR}.")
    return live_lookup(url_fetch(os.environ[TAG_URL_ENV_VAR]), options.lookups)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(ROWS_TO_SHOW, truncate=False)


def _print_row_counts(written: Batch) -> None:
    for table, df in written.items():
        print(f"{table.name}: {df.count()} rows written", flush=True)
