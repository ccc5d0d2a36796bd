"""Generate a small export dense with edge cases. All data, including the malformed JSON, is synthetic.

Values are sampled from short lists, so ties and duplicates are common. Timestamp gaps fall on both sides
of the jobs' thresholds and cross midnight, a year boundary and a daylight saving transition. The data is
skewed: one listener and one track each account for about a third of the plays. Some foreign keys are orphaned.
"""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from random import Random

from earshot.schema import (
    ARTIST_GENRES,
    ARTISTS,
    CREDITS,
    GENRES,
    LEGACY,
    LISTENERS,
    PLAYS,
    POLLS,
    TAG_RESPONSES,
    TRACKS,
)
from tests.support import parse_utc, item, poll_body, tag_body, write_export

MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
WEEK = timedelta(hours=168)
SHORT_GAPS = [
    MICROSECOND,
    timedelta(seconds=50),
    timedelta(seconds=50) - MICROSECOND,
    timedelta(minutes=4),
    HALF_HOUR,
    HALF_HOUR + MICROSECOND,
]
LONG_GAPS = [
    timedelta(hours=23),
    timedelta(days=1),
    timedelta(days=2),
    timedelta(days=9),
    timedelta(days=40),
]
START_TIMES = [
    "2023-10-01 00:00",
    "2023-12-31 23:20",
    "2024-02-28 23:59:59.999999",
    "2024-03-31 00:15",
]

NAMES = [
    "Ana",
    " Ana",
    "ana",
    "Bo",
    "Jr.",
    "Bo, Jr.",
    "Bo, Jr., Cy",
    "Jr., Cy",
    "Cy ",
    "",
    "Zoë",
    "Zoë",
    "🎻",
]
TAGS = [
    "Pop",
    "pop",
    "hip hop",
    "Hip-Hop",
    "hiphop",
    " rock",
    "",
    "ΗΧΟΣ",
    "İndie",
    "new wave",
]
ZONES = [
    "Europe/Berlin",
    "America/New_York",
    "Asia/Kathmandu",
    None,
    "",
    "europe/berlin",
    "+02:00",
    "Nowhere/Town",
]
LISTENER_IDS = [1, 1, 1, 1, 1, *range(2, 12)]
TRACK_IDS = [f"t{number}" for number in range(40)]
LIVE_ARTIST_IDS = [f"a{number}" for number in range(60)]
INACTIVE_LISTENER_PLAY = (
    10**6,
    1_000,
    "t1",
    "Alpha",
    "Ana",
    None,
    60,
    parse_utc("2023-06-01"),
)
TITLES = ["Alpha", " ALPHA\t", ""]
ALBUMS = [None, "One", "one"]
DURATIONS_MS = [
    None,
    0,
    100_000,
    100_001,
    102_000,
    104_000,
    106_001,
    7_200_000,
    2**31 - 1,
    -1_500,
]

INVALID_POLL_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    '{"items":[]} and more',
    '{"error":{"status":429}}',
    poll_body(item())[:-9],
    poll_body(item(), {"played_at": "2024-03-01T10:00:00Z", "track": None}),
    poll_body(item(), item(name=None)),
    poll_body(item(id=7)),
    poll_body(item(id="x" * 51)),
    poll_body(item(duration_ms=2**31)),
    poll_body(item(duration_ms="90")),
    poll_body(item("2024-02-30T10:00:00Z")),
]
INVALID_TAG_BODIES = [
    None,
    "<html>busy</html>",
    '{"error":6}',
    '{"artist":null}',
    tag_body(),
    tag_body("Pop", 80),
]


def write(folder: Path, seed: int = 7) -> None:
    """Generate all source tables and write them to ``folder``."""
    rng = Random(seed)
    fact_rows = _generate_fact_rows(rng)
    genre_names = [
        "pop",
        "hip hop",
        "hip-hop",
        "hiphop",
        "rock",
        " rock",
        "jazz",
        "unused",
    ]
    artists = [
        (artist_id, rng.choice([*NAMES, *[f"Band {artist_id}"] * 20]))
        for artist_id in LIVE_ARTIST_IDS[:55]
    ]
    artists += [
        (name, name)
        for name in (
            "Ana",
            "Bo",
            "Jr.",
            "Cy",
            "Band a1",
            "Band a2",
            "Band a3",
            "Band a4",
        )
    ]
    artists += [
        ("compound1", "Bo, Jr."),
        ("compound2", "Jr., Cy"),
        ("compound3", "Bo, Jr., Cy"),
    ]
    artist_ids = [*(artist_id for artist_id, _ in artists), "a58"]
    tables = {
        LISTENERS: list(enumerate(ZONES, start=1)),
        ARTISTS: artists,
        TRACKS: [
            (track_id, *map(rng.choice, (TITLES, ALBUMS, DURATIONS_MS)))
            for track_id in TRACK_IDS[:35]
        ],
        GENRES: [(3 * index + 2, name) for index, name in enumerate(genre_names)],
        CREDITS: _generate_credits(rng, artist_ids),
        ARTIST_GENRES: [
            (artist_id, genre_id)
            for artist_id in artist_ids
            for genre_id in rng.sample(
                [1, 2, 5, 8, 11, 14, 17, 20], rng.choice([0, 0, 1, 2, 5])
            )
        ],
        PLAYS: fact_rows,
        LEGACY: [*_generate_legacy_rows(rng, fact_rows), INACTIVE_LISTENER_PLAY],
        POLLS: _generate_polls(rng, fact_rows),
        TAG_RESPONSES: _generate_tag_responses(
            rng, [name.strip() for _, name in artists]
        ),
    }
    write_export(folder, tables)


def _random_track_id(rng: Random) -> str:
    return "t0" if rng.random() < 0.3 else rng.choice(TRACK_IDS)


def _generate_fact_rows(rng: Random) -> list[tuple]:
    plays = []
    for listener_id in LISTENER_IDS:
        played_at = parse_utc(rng.choice(START_TIMES))
        for _ in range(rng.choice([1, 40, 90])):
            for _ in range(rng.choice([1, 1, 1, 3])):
                plays.append(
                    (
                        listener_id,
                        played_at,
                        None if rng.random() < 0.07 else _random_track_id(rng),
                    )
                )
            played_at += rng.choice(LONG_GAPS if rng.random() < 0.15 else SHORT_GAPS)
    rng.shuffle(plays)
    return [(play_id, *play) for play_id, play in zip(count(5, 3), plays)]


def _generate_credits(rng: Random, artist_ids: list[str]) -> list[tuple]:
    artists_by_track = {
        track_id: rng.sample(artist_ids, rng.choice([0, 1, 2, 2, 3, 9]))
        for track_id in TRACK_IDS
    }
    artists_by_track |= {
        track_id: rng.choice([["a1"], ["a1", "Band a1"]])
        for track_id in TRACK_IDS[20:33]
    }
    return [
        (track_id, artist_id)
        for track_id, artists in artists_by_track.items()
        for artist_id in artists
    ]


def _generate_legacy_rows(rng: Random, fact_rows: list[tuple]) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    rows = []
    for row_id in rng.sample(range(1, 900), 300):
        _, listener_id, played_at, track_id = rng.choice(fact_rows[:150])
        artist_names = rng.choices(
            [*NAMES, "Bo", "Jr.", "Cy", "\tBo", "y" * 50, "z" * 51],
            k=rng.choice([1, 1, 2, 4]),
        )
        values = (
            rng.choice(
                [
                    track_id,
                    track_id,
                    _random_track_id(rng),
                    "old1",
                    "old2",
                    "x" * rng.choice([50, 51]),
                ]
            ),
            rng.choice(["Alpha", "Beta"]),
            rng.choice([",", ", "]).join(artist_names),
            rng.choice(["One", ""]),
            rng.choice([0, -3, 61, 200, 200, 2_147_483, 2_147_484]),
            played_at + rng.choice([timedelta(0), MICROSECOND, timedelta(days=-3)]),
        )
        rows.append((row_id, listener_id, *map(maybe_null, values)))
    return rows


def _generate_polls(rng: Random, fact_rows: list[tuple]) -> list[tuple]:
    def format_with_random_offset(timestamp: datetime) -> str:
        zone = timezone(timedelta(minutes=rng.choice([0, 330, -420])))
        return timestamp.astimezone(zone).isoformat().replace("+00:00", "Z")

    def generate_item(played_at: datetime) -> dict:
        artists = [
            (rng.choice(LIVE_ARTIST_IDS[50:]), rng.choice(NAMES))
            for _ in range(rng.choice([0, 1, 3]))
        ]
        track_fields = {
            "name": rng.choice(["Alpha", "1999", "[intro]", "a\nb"]),
            "duration_ms": rng.choice(DURATIONS_MS),
        }
        return item(
            format_with_random_offset(played_at),
            artists,
            rng.choice([None, "One"]),
            id=_random_track_id(rng),
            **track_fields,
        )

    polls = []
    for poll_id, body_override in zip(
        rng.sample(range(500), 60), [*INVALID_POLL_BODIES, *["sound"] * 60]
    ):
        listener_id = rng.choice([*LISTENER_IDS, 99])
        fetched_at = (
            parse_utc("2025-07-01 06:00")
            + rng.randrange(12) * timedelta(hours=30)
            - rng.randrange(2) * MICROSECOND
        )
        item_count = rng.choice([0, 3, 12, 50, 50])
        timestamps = [
            fetched_at - rng.randrange(40) * HALF_HOUR for _ in range(item_count)
        ]
        if rng.random() < 0.5:
            timestamps += [
                fetched_at - WEEK,
                fetched_at - WEEK - MICROSECOND,
                fetched_at + MICROSECOND,
            ]
            timestamps += [
                played_at
                for _, play_listener_id, played_at, _ in fact_rows[:40]
                if play_listener_id == listener_id
            ]
        body = json.dumps(
            {"items": [generate_item(timestamp) for timestamp in timestamps]},
            indent=rng.choice([None, 1]),
        )
        polls.append(
            (
                poll_id,
                listener_id,
                fetched_at,
                body if body_override == "sound" else body_override,
            )
        )
    return polls + rng.choices(polls, k=10)


def _generate_tag_responses(rng: Random, artist_names: list[str]) -> list[tuple]:
    responses = []
    for response_id in rng.sample(range(900), 160):
        valid_body = tag_body(*rng.choices(TAGS, k=rng.choice([1, 3, 7])))
        body = rng.choice(
            [
                valid_body,
                valid_body,
                '{"artist":{"tags":{"tag":{"name":"Jazz"}}}}',
                *INVALID_TAG_BODIES,
            ]
        )
        fetched_at = parse_utc("2025-07-01") + timedelta(days=rng.randrange(3))
        responses.append(
            (
                response_id,
                rng.choice(artist_names),
                fetched_at,
                body,
                "timeout" if body is None else None,
            )
        )
    return responses + rng.choices(responses, k=15)
