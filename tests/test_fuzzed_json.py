"""Fuzz JSON validation against a pure Python reference, using randomly corrupted synthetic documents."""

import json
import re
from collections import Counter
from copy import deepcopy
from datetime import datetime
from random import Random
from earshot.history.polls import parse_polls
from earshot.schema import POLLS
from tests.support import parse_utc, make_df, item, poll_body, sorted_rows

EDGE_CASE_SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    1.5,
    2**31,
    10**25,
    "",
    "12",
    "null",
    "{x",
    "é" * 51,
]
EDGE_CASE_VALUES = [*EDGE_CASE_SCALARS, [], ["a"], [{}], {}, {"a": 1}]
BROKEN = object()


def corrupt_json(rng: Random, body: str) -> str:
    """Replace or remove up to two values at any depth, and sometimes also corrupt the serialized JSON."""
    document = json.loads(body)
    for _ in range(rng.choice([0, 1, 1, 2])):
        containers = [document]
        for container in containers:
            children = container.values() if isinstance(container, dict) else container
            containers += [
                child for child in children if isinstance(child, (dict, list)) and child
            ]
        if container := rng.choice(containers):
            key = rng.choice(
                list(container)
                if isinstance(container, dict)
                else range(len(container))
            )
            if rng.random() < 0.2:
                del container[key]
            else:
                container[key] = deepcopy(rng.choice(EDGE_CASE_VALUES))
    text = json.dumps(
        document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.25:
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", "}", "]", ",", '"', "7", " "])
            + text[offset + rng.randrange(2) :]
        )
    return text


def parse_json_or_sentinel(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return BROKEN


def field(value, *path: str):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def instant(text) -> datetime | None:
    try:
        return re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", text
        ) and datetime.fromisoformat(text)
    except ValueError:
        return None


def expected_poll(body: str) -> tuple:
    """Return the expected verdict, item count and ``played_at`` timestamps for a poll body."""
    if not isinstance(document := parse_json_or_sentinel(body), dict):
        return "bad_json", None, None
    if not isinstance(items := document.get("items"), list):
        return "bad_shape", None, None
    tracks = [field(entry, "track") for entry in items]
    if any(
        (type(field(track, "album")), type(field(track, "artists"))) != (dict, list)
        for track in tracks
    ):
        return "bad_shape", None, None

    entities = [*tracks, *(artist for track in tracks for artist in track["artists"])]
    ids = [field(entity, "id") for entity in entities]
    timestamps = [field(entry, "played_at") for entry in items]
    required_values = [
        *ids,
        *timestamps,
        *(field(entity, "name") for entity in entities),
    ]
    durations = [
        track["duration_ms"] for track in tracks if track.get("duration_ms") is not None
    ]
    if any(value is None for value in required_values):
        return "null_field", len(items), None
    if (
        any(type(value) is not str for value in required_values)
        or any(len(entity_id) > 50 for entity_id in ids)
        or any(
            type(duration) is not int or not -(2**31) <= duration < 2**31
            for duration in durations
        )
        or not all(map(instant, timestamps))
    ):
        return "bad_value", len(items), None
    return "accepted", len(items), list(map(instant, timestamps))


def expected_tags(body: str) -> tuple:
    """Return the expected status and genres for a tag response body."""
    document = parse_json_or_sentinel(body)
    if document is BROKEN or (
        isinstance(document, dict) and document.get("artist", {}) is None
    ):
        return "error", []
    artist = field(document, "artist")
    if not isinstance(artist, dict) or "tags" not in artist:
        return "not_found", []
    if not isinstance(artist["tags"], dict):
        return "error", []
    tag = field(artist, "tags", "tag")
    if tag in (None, "", [], 0):
        return "no_tags", []
    names = [
        field(entry, "name") for entry in (tag if isinstance(tag, list) else [tag])
    ][:5]
    return (
        ("enriched", [name.lower() for name in names])
        if set(map(type, names)) == {str}
        else ("error", [])
    )


def assert_parser_matches_reference(
    spark, bodies: list[str], parser, reference_parser
) -> Counter:
    """Assert that both parsers agree on every body, and return counts by verdict or status."""
    actual = sorted_rows(
        parser(
            make_df(
                spark,
                POLLS,
                [
                    (n, 1, parse_utc("2024-03-02"), body)
                    for n, body in enumerate(bodies)
                ],
            )
        )
    )
    for body, row in zip(bodies, actual, strict=True):
        assert row[1:] == reference_parser(body), body
    return Counter(row[1] for row in actual)


def test_parse_polls_matches_reference(spark):
    rng = Random(11)
    two_artist_item = item("2024-03-01T10:00:00.125Z", [("a1", "Zoë"), ("a2", "Bo")])
    bodies = [
        corrupt_json(rng, poll_body(*[two_artist_item] * rng.choice([1, 2, 2, 50])))
        for _ in range(4_000)
    ]

    def parse(polls_df):
        return parse_polls(polls_df).select(
            "poll_id", "verdict", "item_count", "items.played_at"
        )

    verdict_counts = assert_parser_matches_reference(
        spark, bodies, parse, expected_poll
    )
    assert len(verdict_counts) == 5 and min(verdict_counts.values()) > 100
