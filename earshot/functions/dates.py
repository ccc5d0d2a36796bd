"""Date and time expressions that are independent of the session time zone."""

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    split,
    timestamp_seconds,
    trunc,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# ISO 8601 timestamp: date, T, time with seconds and up to six fractional digits, then Z or an offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# The only IANA zone name that the JVM omits, paired with its canonical name.
ZONE_ALIAS = ("ROC", "Asia/Taipei")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(instant)) + 1


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def floor_to_hours(instant: Column | str, hours: Column | int) -> Column:
    """Round a timestamp down to the start of its ``hours``-hour window, aligned to midnight UTC."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, hours * SECONDS_PER_HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return unix_micros(end) - unix_micros(start)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null. A plain cast would also accept dates and naive timestamps."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_iana_zone(name: Column) -> Column:
    """Check that ``name`` exactly matches an IANA zone Spark supports. Rejects offsets and abbreviations like PST."""
    is_known_zone = array_contains(split(lit(_get_zone_names()), ","), name)
    probe = try_make_timestamp(*map(lit, (2000, 1, 1, 0, 0, 0)), _to_jvm_zone(name))
    return is_known_zone & probe.isNotNull()


def to_local_time(instant: Column | str, zone: Column) -> Column:
    """Shift a timestamp so that the ``utc_`` expressions return local time. A null zone defaults to UTC."""
    return from_utc_timestamp(instant, coalesce(_to_jvm_zone(zone), lit("UTC")))


def _to_jvm_zone(name: Column) -> Column:
    alias, zone = ZONE_ALIAS
    return when(name == alias, zone).otherwise(name)


@cache
def _get_zone_names() -> str:
    names = zoneinfo.available_timezones()
    if not names:
        raise RuntimeError("No time zone database found; install the tzdata package.")
    return ",".join(sorted(names))
