"""Legacy table migration job. The legacy table has no artist ids, so artist names are used as ids."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    length,
    lit,
    when,
)

from earshot.execution import materialize
from earshot.functions.durations import fits_int, seconds_to_ms
from earshot.functions.text import has_credit_longer_than, split_credits
from earshot.operators.keys import first_per_key
from earshot.schema import ARTISTS, CREDITS, LEGACY, MAX_ID_LENGTH, PLAYS, TRACKS, Table
from earshot.sources.warehouse import Batch, Warehouse
from earshot.star import PLAY_KEY

# Nullable legacy columns that map to required columns in the star schema.
REQUIRED_COLUMNS = ("track_id", "track_name", "artist", "played_at")
QUARANTINED_ROWS = Table(
    "quarantined_legacy_rows",
    {**LEGACY.columns, "reasons": "array<string>"},
    key=("id",),
)


class MigrationResult(NamedTuple):
    """The candidate rows for each table (``offered``) and the new rows actually inserted (``written``)."""

    offered: Batch
    written: Batch


def get_rejected_rows(legacy_df: DataFrame) -> DataFrame:
    """Return the rows that violate star schema constraints, with every violation listed in ``reasons``."""
    reasons = array(
        *(
            when(condition, lit(reason))
            for reason, condition in _constraint_violations().items()
        )
    )
    return legacy_df.filter(_is_invalid()).withColumn("reasons", array_compact(reasons))


def build_star_batch(legacy_df: DataFrame) -> Batch:
    """Build tracks, artists, credits and plays from the valid rows, resolving conflicts by lowest id.

    Track metadata is repeated on every play. A single scan deduplicates it, and tracks,
    artists and credits are all derived from that result.
    """
    valid_df = legacy_df.filter(~_is_invalid())
    duration_ms = seconds_to_ms(col("duration_s")).try_cast("int").alias("duration_ms")
    metadata_columns = (
        "track_id",
        "track_name",
        "artist",
        col("album").alias("album_name"),
        duration_ms,
    )
    track_metadata_df = materialize(
        valid_df.groupBy(*metadata_columns).agg(F.min("id").alias("id"))
    )
    credits_df = track_metadata_df.select(
        "track_id", explode(split_credits("artist")).alias("artist_id")
    )
    return {
        TRACKS: first_per_key(
            track_metadata_df, TRACKS.key, ["id"], list(TRACKS.columns)
        ),
        ARTISTS: credits_df.select("artist_id")
        .distinct()
        .withColumn("artist_name", col("artist_id")),
        CREDITS: credits_df.distinct(),
        PLAYS: first_per_key(valid_df, PLAY_KEY, ["id"], [*PLAY_KEY, "track_id"]),
    }


def migrate(warehouse: Warehouse, legacy_df: DataFrame) -> MigrationResult:
    """Create missing tables, quarantine invalid rows, and insert valid rows not yet in the star schema.

    The target may hold live data or a partial earlier migration, so existing rows are never overwritten.
    """
    warehouse.create()
    star_batch = build_star_batch(legacy_df)
    # The insert deduplicates plays itself, in the same shuffle that detects existing rows.
    insert_batch = {
        QUARANTINED_ROWS: get_rejected_rows(legacy_df),
        **star_batch,
        PLAYS: legacy_df.filter(~_is_invalid()),
    }
    return MigrationResult(
        star_batch, warehouse.insert_absent(insert_batch, orders={PLAYS: ["id"]})
    )


def _constraint_violations() -> dict[str, Column]:
    return {
        **{f"null_{name}": col(name).isNull() for name in REQUIRED_COLUMNS},
        "long_track_id": length("track_id") > MAX_ID_LENGTH,
        "long_artist": has_credit_longer_than("artist", MAX_ID_LENGTH),
        "duration_overflow": ~fits_int(seconds_to_ms(col("duration_s"))),
    }


def _is_invalid() -> Column:
    """Return whether any constraint is violated. Unlike ``OR``, ``greatest`` ignores checks that evaluate to null."""
    return greatest(*_constraint_violations().values())
