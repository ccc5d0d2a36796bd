"""Hold out the last four weeks so that models can be evaluated on unseen data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from earshot.functions.dates import utc_date

PERIOD_DAYS = 28


def with_age(fact: DataFrame) -> DataFrame:
    """Add ``age``: the number of days from a row's UTC date to the latest date in the table."""
    latest_day = fact.agg(unix_date(utc_date(F.max("played_at")))).first()[0] or 0
    return fact.withColumn("age", latest_day - unix_date(utc_date("played_at")))


def exclude_holdout_period(fact: DataFrame) -> DataFrame:
    """Return the plays that precede the table's last 28 days."""
    return with_age(fact).filter(col("age") >= PERIOD_DAYS).drop("age")
