"""Test poll validation and item parsing. All response bodies, including the malformed ones, are synthetic."""

import json
import os

import pytest

from earshot.history.polls import parse_and_deduplicate_polls, explode_poll_items
from earshot.schema import POLLS
from earshot.sources.landing import PollFolder, ResponseFolder
from tests.support import (
    assert_same,
    parse_utc,
    make_df,
    item,
    poll_body,
    collect_rows,
    sorted_rows,
)

FETCHED_AT = parse_utc("2024-03-02 06:00:00.000001")


def make_poll_with_track_fields(**overrides) -> str:
    """Build a poll body with one valid item and one with overridden track fields; ``...`` omits a field."""
    track = {
        name: value
        for name, value in (item()["track"] | overrides).items()
        if value is not ...
    }
    return poll_body(item(), item() | {"track": track})


CASES = {
    "null body": (None, "bad_json", None),
    "empty body": ("", "bad_json", None),
    "cut short": (poll_body(item())[:-1], "bad_json", None),
    "text after the object": (poll_body(item()) + "}", "bad_json", None),
    "a list of polls": (f"[{poll_body(item())}]", "bad_json", None),
    "JSON null": ("null", "bad_json", None),
    "error reply": ('{"error":429}', "bad_shape", None),
    "key in another case": ('{"Items":[]}', "bad_shape", None),
    "items as an object": (json.dumps({"items": item()}), "bad_shape", None),
    "item is a number": (poll_body(item(), 3), "bad_shape", None),
    "item is null": (poll_body(None), "bad_shape", None),
    "no album": (make_poll_with_track_fields(album=...), "bad_shape", None),
    "album as text": (make_poll_with_track_fields(album="One"), "bad_shape", None),
    "null artists": (make_poll_with_track_fields(artists=None), "bad_shape", None),
    "artists as an object": (
        make_poll_with_track_fields(artists={"id": "a", "name": "A"}),
        "bad_shape",
        None,
    ),
    "shape comes before nulls": (
        make_poll_with_track_fields(album=None, id=None),
        "bad_shape",
        None,
    ),
    "no track id": (make_poll_with_track_fields(id=...), "null_field", 2),
    "null track name": (make_poll_with_track_fields(name=None), "null_field", 2),
    "artist as text": (make_poll_with_track_fields(artists=["Ana"]), "null_field", 2),
    "null artist": (make_poll_with_track_fields(artists=[None]), "null_field", 2),
    "null time": (poll_body(item(None)), "null_field", 1),
    "nulls come before values": (
        make_poll_with_track_fields(name=None, duration_ms="long"),
        "null_field",
        2,
    ),
    "long track id": (make_poll_with_track_fields(id="é" * 51), "bad_value", 2),
    "long artist id": (poll_body(item(artists=[("a" * 51, "Ana")])), "bad_value", 1),
    "numeric id": (make_poll_with_track_fields(id=12), "bad_value", 2),
    "boolean name": (make_poll_with_track_fields(name=True), "bad_value", 2),
    "name as a list": (
        json.dumps({"items": [item(name=["A", "B"])]}, indent=2),
        "bad_value",
        1,
    ),
    "numeric artist name": (poll_body(item(artists=[("a1", -1.5e30)])), "bad_value", 1),
    "numeric time": (poll_body(item(1_709_287_200)), "bad_value", 1),
    "time without a zone": (poll_body(item("2024-03-01T10:00:00")), "bad_value", 1),
    "duration as text": (make_poll_with_track_fields(duration_ms="90"), "bad_value", 2),
    "duration as empty text": (
        make_poll_with_track_fields(duration_ms=""),
        "bad_value",
        2,
    ),
    "duration with a fraction": (
        make_poll_with_track_fields(duration_ms=90.0),
        "bad_value",
        2,
    ),
    "duration as a boolean": (
        make_poll_with_track_fields(duration_ms=True),
        "bad_value",
        2,
    ),
    "duration as a list": (
        make_poll_with_track_fields(duration_ms=[90]),
        "bad_value",
        2,
    ),
    "duration over 32 bits": (
        make_poll_with_track_fields(duration_ms=2**31),
        "bad_value",
        2,
    ),
    "no items": (poll_body(), "accepted", 0),
    "50 characters beyond the basic plane": (
        make_poll_with_track_fields(id="🎻" * 50),
        "accepted",
        2,
    ),
    "text like other JSON": (
        poll_body(item(id="12", name="null", artists=[("true", "[x]")])),
        "accepted",
        1,
    ),
    "empty parts": (
        make_poll_with_track_fields(name="", album={}, artists=[], duration_ms=...),
        "accepted",
        2,
    ),
    "lowest duration": (
        make_poll_with_track_fields(duration_ms=-(2**31)),
        "accepted",
        2,
    ),
    "unknown fields": (
        make_poll_with_track_fields(markets=[{"x": None}], Name=5),
        "accepted",
        2,
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[str, tuple]:
    polls_df = make_df(
        spark,
        POLLS,
        [
            (poll_id, 1, FETCHED_AT, case[0])
            for poll_id, case in enumerate(CASES.values())
        ],
    )
    parsed_rows = sorted_rows(
        parse_and_deduplicate_polls(polls_df).select("poll_id", "verdict", "item_count")
    )
    return {name: row[1:] for name, row in zip(CASES, parsed_rows, strict=True)}


@pytest.mark.parametrize("case", CASES)
def test_verdict_and_item_count(verdicts, case):
    assert verdicts[case] == CASES[case][1:]


def test_deduplicates_polls_but_preserves_item_order_and_duplicates(spark):
    duet = item(
        "2024-03-01T12:00:00.25+02:00",
        [("b", "Bo"), ("a", "Zoë\n"), ("b", "Bo")],
        album=None,
    )
    polls_df = make_df(
        spark, POLLS, [(7, 1, FETCHED_AT, poll_body(duet, item(artists=[]), duet))] * 2
    )
    items_df = explode_poll_items(parse_and_deduplicate_polls(polls_df)).select(
        "item_no", "played_at", "album_name", "artists.artist_name"
    )
    assert sorted_rows(items_df) == [
        (1, parse_utc("2024-03-01 10:00:00.25"), None, ["Bo", "Zoë\n", "Bo"]),
        (2, parse_utc("2024-03-01 10:00"), "One", []),
        (3, parse_utc("2024-03-01 10:00:00.25"), None, ["Bo", "Zoë\n", "Bo"]),
    ]


def test_polls_round_trip_through_json_landing(spark, tmp_path):
    bodies = [None, "", '{\r\n "a": "\\u00e9 \\" \\\\"\n}', " \x00🎻"]
    polls_df = make_df(
        spark,
        POLLS,
        [(poll_id, 1, FETCHED_AT, body) for poll_id, body in enumerate(bodies)],
    )
    landing = PollFolder(spark, str(tmp_path))
    landing.land(polls_df)
    assert_same(landing.read(), polls_df)


def test_corrupt_landing_records_are_retained_for_quarantine(spark, tmp_path):
    valid_json = json.dumps(
        {
            "poll_id": 1,
            "listener_id": 1,
            "fetched_at": FETCHED_AT.isoformat(),
            "body": poll_body(),
        }
    )
    (tmp_path / "polls.json").write_text(
        "\n".join([valid_json, valid_json[:30], valid_json[:30], '{"body": "lost"}'])
    )
    parsed_df = parse_and_deduplicate_polls(PollFolder(spark, str(tmp_path)).read())
    assert sorted_rows(parsed_df.select("verdict", "body")) == [
        ("accepted", None),
        ("bad_record", "lost"),
        ("bad_record", valid_json[:30]),
    ]
    assert collect_rows(parsed_df.filter("poll_id >= 0").select("poll_id")) == [(1,)]


def test_reads_raw_responses_as_polls_with_listener_id_from_path(spark, tmp_path):
    for listener_id, body in (
        (7, json.dumps({"items": [item()]}, indent=2)),
        (8, "<html>busy</html>"),
    ):
        file = tmp_path / "landing" / f"listener_id={listener_id}" / "response.json"
        file.parent.mkdir(parents=True)
        file.write_text(body)
        os.utime(file, (0, parse_utc("2024-03-02").timestamp()))
    landing = ResponseFolder(spark, str(tmp_path / "landing"))

    parsed_df = parse_and_deduplicate_polls(landing.read()).select(
        "listener_id", "fetched_at", "verdict"
    )
    assert sorted_rows(parsed_df) == [
        (7, parse_utc("2024-03-02"), "accepted"),
        (8, parse_utc("2024-03-02"), "bad_json"),
    ]

    output_dir = str(tmp_path / "copy")
    checkpoint_dir = str(tmp_path / "progress")
    landing.stream().writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert_same(spark.read.parquet(output_dir), landing.read())
