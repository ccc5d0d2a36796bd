"""Warehouse table definitions: columns, keys and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maximum length of track and artist ids, in characters.
MAX_ID_LENGTH = 50
ID_COLUMNS = ("track_id", "artist_id")


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition.

    Attributes:
        columns: Spark type per column, in order.
        key: The primary key; empty for log tables.
        natural_key: The columns that identify a row. Set only when the primary key is a surrogate key.
        unique: A unique constraint for tables without a natural key. Rows with a null in these columns are exempt.
        required: Non-nullable columns in addition to the keys.
        parents: The parent table of each foreign key. The column has the same name in both tables.
        time_column: The date or timestamp column used to partition the table by month.
        tier: The write order. Lower tiers are written first, so parent rows exist before their children.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    time_column: str | None = None
    tier: int = 0

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns used to match incoming rows against existing rows."""
        return self.natural_key or self.key

    @property
    def generated_id(self) -> str | None:
        """The surrogate key column that the warehouse generates on insert, if any."""
        return self.key[0] if self.natural_key else None

    @property
    def unique_key(self) -> tuple[str, ...]:
        """The columns, other than a serial id, on which a database enforces uniqueness."""
        return self.unique or self.identity

    @property
    def serial_id(self) -> str | None:
        """The column that a database auto-increments on insert, if any."""
        return self.key[0] if self.unique_key != self.key else None

    @property
    def never_null(self) -> list[str]:
        """The non-nullable columns: the primary key, natural key and required columns."""
        return [
            name
            for name in self.columns
            if name in (*self.key, *self.natural_key, *self.required)
        ]


POLLS = Table(
    "history_polls",
    {
        "poll_id": "bigint",
        "listener_id": "bigint",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
TAG_RESPONSES = Table(
    "tag_responses",
    {
        "response_id": "bigint",
        "lookup_name": "string",
        "fetched_at": "timestamp",
        "body": "string",
        "fetch_error": "string",
    },
)
LISTENERS = Table(
    "listeners", {"listener_id": "bigint", "time_zone": "string"}, key=("listener_id",)
)

LEGACY = Table(
    "recently_played_tracks",
    {
        "id": "bigint",
        "listener_id": "bigint",
        "track_id": "string",
        "track_name": "string",
        "artist": "string",
        "album": "string",
        "duration_s": "int",
        "played_at": "timestamp",
    },
    key=("id",),
    unique=("played_at", "listener_id"),
    required=("listener_id",),
)

ARTISTS = Table(
    "dim_artists",
    {"artist_id": "string", "artist_name": "string"},
    key=("artist_id",),
    required=("artist_name",),
)
TRACKS = Table(
    "dim_tracks",
    {
        "track_id": "string",
        "track_name": "string",
        "album_name": "string",
        "duration_ms": "int",
    },
    key=("track_id",),
    required=("track_name",),
)
GENRES = Table(
    "dim_genres",
    {"genre_id": "bigint", "genre_name": "string"},
    key=("genre_id",),
    natural_key=("genre_name",),
)
CREDITS = Table(
    "bridge_track_artists",
    {"track_id": "string", "artist_id": "string"},
    key=("track_id", "artist_id"),
    parents={"track_id": TRACKS, "artist_id": ARTISTS},
    tier=1,
)
ARTIST_GENRES = Table(
    "bridge_artist_genres",
    {"artist_id": "string", "genre_id": "bigint"},
    key=("artist_id", "genre_id"),
    parents={"artist_id": ARTISTS, "genre_id": GENRES},
    tier=1,
)
PLAYS = Table(
    "fact_recently_played",
    {
        "play_id": "bigint",
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
    },
    key=("play_id",),
    # The timestamp comes first because it rarely ties, which speeds up sort comparisons.
    natural_key=("played_at", "listener_id"),
    parents={"track_id": TRACKS},
    time_column="played_at",
    tier=2,
)

STAR = (ARTISTS, TRACKS, GENRES, CREDITS, ARTIST_GENRES, PLAYS)
ALL_TABLES = (POLLS, TAG_RESPONSES, LISTENERS, LEGACY, *STAR)
