"""Test column expressions for text, dates and JSON."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from earshot.functions import dates, json, text
from tests.support import parse_utc, collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression on each input value."""

    def apply_expression(expression, values) -> list:
        values_df = spark.range(1).select(
            explode(array(*map(lit, values))).alias("value")
        )
        return [
            value
            for (value,) in collect_rows(values_df.select(expression(F.col("value"))))
        ]

    return apply_expression


def test_strip_matches_python_str_strip(evaluate):
    padded = [
        f"{chr(code)}a b{chr(code)}"
        for code in (9, 10, 0x1C, 32, 0x85, 0xA0, 0x200B, 0x2028, 0x3000, 0xFEFF)
    ]
    assert evaluate(text.strip, padded) == [value.strip() for value in padded]


def test_split_credits_preserves_empty_strings(evaluate):
    assert evaluate(text.split_credits, ["Cy,\tCy,", "", None]) == [
        ["Cy", "Cy", ""],
        [""],
        None,
    ]


def test_credit_length_counts_code_points_after_stripping(evaluate):
    credit_strings = [
        "abc,abc",
        "\u00a0abc\t ,",
        "🎻🎻🎻 ,a",
        "a,ab c",
        "a\n\nb",
        "🎻🎻🎻🎻",
        "      ",
        None,
    ]
    too_long = evaluate(lambda col: text.has_credit_longer_than(col, 3), credit_strings)
    assert too_long == [False, False, False, True, True, True, False, None]


def test_date_parts_use_utc_including_pre_epoch_timestamps(evaluate):
    timestamps = [
        parse_utc("2024-02-29 23:59:59.999999"),
        parse_utc("1969-12-31 23:59:59.5"),
        None,
    ]
    assert evaluate(dates.utc_date, timestamps) == [
        date(2024, 2, 29),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(dates.utc_month, timestamps) == [
        date(2024, 2, 1),
        date(1969, 12, 1),
        None,
    ]
    assert evaluate(dates.utc_week, timestamps) == [
        date(2024, 2, 26),
        date(1969, 12, 29),
        None,
    ]
    assert evaluate(dates.utc_weekday, timestamps) == [4, 3, None]
    assert evaluate(dates.utc_hour, timestamps) == [23, 23, None]
    bucket_starts = evaluate(
        lambda timestamp: dates.floor_to_hours(timestamp, 6), timestamps
    )
    assert bucket_starts == [
        parse_utc("2024-02-29 18:00"),
        parse_utc("1969-12-31 18:00"),
        None,
    ]


def test_parse_instant_accepts_only_complete_iso_timestamps(evaluate):
    valid = [
        "2024-03-01T10:00:00Z",
        "2024-03-01T15:30:00.000000+05:30",
        "2024-03-01T03:00:00.0-07:00",
    ]
    invalid = [
        "2024-03-01",
        "2024-03-01T10:00Z",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00:00Z\n",
        "2024-03-01T10:00:00.1234567Z",
        "2023-02-29T10:00:00Z",
        "2024-03-01T25:00:00Z",
    ]
    assert evaluate(dates.parse_instant, valid) == [
        parse_utc("2024-03-01 10:00")
    ] * len(valid)
    assert evaluate(dates.parse_instant, invalid) == [None] * len(invalid)


def test_time_zones_must_be_iana_names(evaluate):
    assert all(
        evaluate(
            dates.is_iana_zone, ["UTC", "Asia/Kathmandu", "US/Pacific", "EST", "ROC"]
        )
    )
    assert not any(
        evaluate(
            dates.is_iana_zone,
            ["", None, "PST", "+02:00", "UTC+2", "asia/tokyo", "localtime"],
        )
    )


def test_to_local_time_handles_dst_transition(evaluate):
    def get_berlin_hour(timestamp):
        return dates.utc_hour(dates.to_local_time(timestamp, lit("Europe/Berlin")))

    assert evaluate(
        get_berlin_hour, [parse_utc("2024-03-31 00:59"), parse_utc("2024-03-31 01:00")]
    ) == [1, 3]


@pytest.mark.parametrize(
    "read",
    [
        lambda body: json.parse_json_object(body, "a: int"),
        lambda body: json.parse_json_via_variant(body, "struct<a: int>"),
    ],
)
def test_json_parsers_require_a_single_valid_object(evaluate, read):
    # The invalid documents are synthetic.
    with_trailing_data = [
        '{"a":1}' + suffix for suffix in (" x", '{"a":1}', ',{"a":1}', "]}")
    ]
    invalid = [*with_trailing_data, "{'a':1}", '{"a":1,"b":NaN}', '[{"a":1}]', ""]
    assert evaluate(lambda body: read(body)["a"], [' {"a":1}\n', *invalid]) == [1] + [
        None
    ] * len(invalid)
