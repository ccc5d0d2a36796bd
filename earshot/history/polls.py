"""Poll parsing and validation. A poll is a single history service response for one listener."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    first,
    flatten,
    forall,
    inline,
    isnull,
    length,
    struct,
    transform,
    when,
)

from earshot.functions.dates import parse_instant
from earshot.functions.json import (
    pushdown_barrier,
    is_missing,
    is_string,
    parse_json_object,
    parse_json_via_variant,
    are_unambiguous_strings,
)
from earshot.schema import MAX_ID_LENGTH, POLLS, Table
from earshot.session import apply_required_settings

# The history service returns at most this many plays per poll.
POLL_LIMIT = 50
# Scheduled runs start at 00:00, 06:00, 12:00 and 18:00 UTC.
HOURS_BETWEEN_RUNS = 6

# Response fields read by the load. Fields of type {text} are required and must be strings.
BODY_SCHEMA_TEMPLATE = """
    items: array<struct<
        played_at: {text},
        track: struct<
            id: {text},
            name: {text},
            duration_ms: int,
            album: struct<name: string>,
            artists: array<struct<id: {text}, name: {text}>>>>>
"""

ACCEPTED = "accepted"
QUARANTINED_POLLS = Table(
    "quarantined_polls", {**POLLS.columns, "verdict": "string"}, key=("poll_id",)
)


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add ``verdict``, ``item_count`` and typed ``items`` to every row. Supports streaming DataFrames.

    One invalid item rejects the entire poll. The verdict is the first of these that applies:

    - ``bad_record``: the envelope has no listener ID or fetch time;
    - ``bad_json``: the body is not a JSON object;
    - ``bad_shape``: the items array is missing, or an item has no track, album or artists array;
    - ``null_field``: a timestamp, ID or name required by the star schema is missing;
    - ``bad_value``: a value has the wrong type or does not fit its column;
    - ``accepted``.

    Only accepted polls have ``items``, and only rejected polls keep their ``body``. Most bodies are
    parsed once; those that fail fast-path validation are reparsed as variants.
    """
    apply_required_settings(polls.sparkSession)
    body, raw_items, items, needs_reparse = map(
        col, ("body", "sent", "items", "doubtful")
    )
    is_accepted = col("verdict") == ACCEPTED
    item_count = coalesce(array_size(raw_items), array_size("examined.items"))
    return (
        polls.withColumn(
            "sent",
            parse_json_object(body, BODY_SCHEMA_TEMPLATE.format(text="string"))[
                "items"
            ],
        )
        .withColumns(
            {
                "items": transform(raw_items, _parse_item),
                "doubtful": ~_passes_fast_validation(raw_items),
            }
        )
        .withColumn(
            "examined",
            when(
                needs_reparse,
                parse_json_via_variant(
                    body, f"struct<{BODY_SCHEMA_TEMPLATE.format(text='variant')}>"
                ),
            ),
        )
        .withColumn("fault", when(needs_reparse, _get_schema_error(col("examined"))))
        .withColumn(
            "verdict", pushdown_barrier(_classify_poll(col("fault"), raw_items, items))
        )
        .select(
            "poll_id",
            "listener_id",
            "fetched_at",
            when(~is_accepted, body).alias("body"),
            "verdict",
            when(col("verdict") != "bad_shape", item_count).alias("item_count"),
            when(is_accepted, items).alias("items"),
        )
    )


def deduplicate_polls(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed polls by ``poll_id``."""
    non_key_fields = struct(*(name for name in parsed.columns if name != "poll_id"))
    return (
        parsed.groupBy("poll_id")
        .agg(first(non_key_fields).alias("poll"))
        .select("poll_id", "poll.*")
    )


def parse_and_deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Parse and deduplicate polls. Parsing runs first to avoid shuffling raw bodies."""
    return deduplicate_polls(parse_polls(polls))


def get_rejected_polls(parsed: DataFrame) -> DataFrame:
    """Return the rejected polls to quarantine, with their body and verdict."""
    return parsed.filter(col("verdict") != ACCEPTED).select(*QUARANTINED_POLLS.columns)


def explode_poll_items(parsed: DataFrame) -> DataFrame:
    """Explode accepted polls into one row per item. ``item_no`` and ``artists`` preserve the response order."""
    return parsed.select("poll_id", "listener_id", "fetched_at", inline("items"))


def _passes_fast_validation(raw_items: Column) -> Column:
    """Check that the fast parser found all required fields and none could have been coerced from another type."""
    return (
        ~exists(raw_items["track"]["album"], isnull)
        & are_unambiguous_strings(_extract_required_strings(raw_items))
    ).eqNullSafe(True)


def _classify_poll(schema_error: Column, raw_items: Column, items: Column) -> Column:
    # With valid structure and strings, the fast parser only fails on a duration that is not a 32-bit integer.
    has_invalid_duration = raw_items.isNull()
    has_invalid_timestamp = exists(items["played_at"], isnull)
    has_oversized_id = exists(
        _extract_ids(raw_items), lambda entity_id: length(entity_id) > MAX_ID_LENGTH
    )
    return (
        when(col("listener_id").isNull() | col("fetched_at").isNull(), "bad_record")
        .when(schema_error.isNotNull(), schema_error)
        .when(
            has_invalid_duration | has_invalid_timestamp | has_oversized_id, "bad_value"
        )
        .otherwise(ACCEPTED)
    )


def _get_schema_error(parsed_body: Column) -> Column:
    """Return the error code for a body with required strings parsed as variants, or null if it matches the schema."""
    items = parsed_body["items"]
    missing_album_or_artists = exists(
        items["track"],
        lambda track: track["album"].isNull() | track["artists"].isNull(),
    )
    required_strings = _extract_required_strings(items)
    return (
        when(parsed_body.isNull(), "bad_json")
        .when(items.isNull() | missing_album_or_artists, "bad_shape")
        .when(exists(required_strings, is_missing), "null_field")
        .when(~forall(required_strings, is_string), "bad_value")
    )


def _extract_ids(items: Column) -> Column:
    tracks = items["track"]
    return concat(tracks["id"], flatten(tracks["artists"])["id"])


def _extract_required_strings(items: Column) -> Column:
    tracks = items["track"]
    return concat(
        items["played_at"],
        tracks["name"],
        flatten(tracks["artists"])["name"],
        _extract_ids(items),
    )


def _parse_item(item: Column, index: Column) -> Column:
    track = item["track"]
    return struct(
        (index + 1).alias("item_no"),
        parse_instant(item["played_at"]).alias("played_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        track["album"]["name"].alias("album_name"),
        track["duration_ms"].alias("duration_ms"),
        track["artists"]
        .cast("array<struct<artist_id: string, artist_name: string>>")
        .alias("artists"),
    )
