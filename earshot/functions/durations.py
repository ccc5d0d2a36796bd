"""Duration conversions between seconds (legacy table), milliseconds (star schema) and minutes (reports)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000


def fits_int(number: Column) -> Column:
    """Check whether a number fits in a signed 32-bit integer."""
    return number.between(-(2**31), 2**31 - 1)


def seconds_to_ms(seconds: Column) -> Column:
    """Convert seconds to milliseconds as a bigint, so callers can check for overflow before downcasting."""
    return seconds.cast("bigint") * MS_PER_SECOND


def ms_to_seconds(ms: Column) -> Column:
    """Convert milliseconds to seconds, truncating toward zero."""
    return (ms / MS_PER_SECOND).cast("int")


def seconds_to_minutes(seconds: Column) -> Column:
    """Convert to minutes, rounded to two decimals. Whole seconds never cause rounding ties, so doubles suffice."""
    return F.round(seconds / 60, 2)
