"""Remove duplicate plays caused by overlapping polls from the fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from earshot.schema import PLAYS, STAR
from earshot.sources.warehouse import Batch, Warehouse
from earshot.star import PLAY_KEY

# The fact table plus two audit columns, which are not visible to readers using the base schema.
REPAIRED_PLAYS = replace(
    PLAYS, columns={**PLAYS.columns, "copies": "bigint", "conflicting": "boolean"}
)


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Keep each play's row with the lowest ``play_id``, counting its ``copies`` and flagging conflicting track ids."""
    has_multiple_tracks = ~F.min("track_id").eqNullSafe(F.max("track_id"))
    has_partial_nulls = count("track_id").between(1, count("*") - 1)
    return plays.groupBy(*PLAY_KEY).agg(
        F.min("play_id").alias("play_id"),
        min_by("track_id", "play_id").alias("track_id"),
        count("*").alias("copies"),
        (has_multiple_tracks | has_partial_nulls).alias("conflicting"),
    )


def repair_plays(plays: DataFrame, target: Warehouse) -> DataFrame:
    """Write and return the deduplicated fact table. ``target`` must not contain it yet."""
    return target.write_new({REPAIRED_PLAYS: deduplicate_plays(plays)})[REPAIRED_PLAYS]


def compact(source: Warehouse, target: Warehouse) -> Batch:
    """Deduplicate every table in the star schema and write each to a new warehouse as a single load."""
    star = {
        table: source.read(table).distinct() for table in STAR if table is not PLAYS
    }
    return target.write_new(
        {**star, REPAIRED_PLAYS: deduplicate_plays(source.read(PLAYS))}
    )
