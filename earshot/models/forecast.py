"""Forecast each listener's plays over the next four weeks.

A listener's long-run play rate is a more stable predictor than their last four weeks, unless they have churned.
The significance of inactivity depends on listening frequency: an inactive week means little for someone who listens
twice a month. The model buckets listeners by the number of expected listening days missed since their last play,
and learns a correction factor for each bucket's play rate from earlier periods. Both the play rate and the factors
use the full history, with exponentially decaying weights.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    percentile,
    sequence,
    try_divide,
    when,
)

from earshot.execution import materialize
from earshot.models.holdout import PERIOD_DAYS, with_age
from earshot.operators.joins import skew_join

HALF_LIFE_DAYS = 2 * PERIOD_DAYS
# Lower bound on the observation window, so that a single session does not inflate a new listener's play rate.
MIN_OBSERVED_DAYS = 14
MAX_INACTIVITY_CLASS = 3


def forecast_plays(
    fact: DataFrame, days_ago: int = 0, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast plays for the 28 days after the cutoff, which is ``days_ago`` days before the table's latest date.

    Plays after the cutoff are never used in the forecast; they are returned as ``actual_plays`` for evaluation.
    ``previous_plays`` covers the 28 days up to the cutoff. A period's weight halves
    every ``half_life_days``.
    """
    weight = F.pow(0.5, col("period") * PERIOD_DAYS / half_life_days)
    features = materialize(
        _build_period_features(_build_listener_periods(fact, days_ago), weight)
    )
    play_rate = col("pace")

    # The median ratio of actual plays to play rate, weighted by play rate, minimises absolute error.
    # Rounding to two decimals limits the number of distinct values, keeping the aggregation buffer small.
    factor = percentile(
        F.round(col("actual_plays") / play_rate, 2), 0.5, ceil(play_rate * weight)
    )
    factors = (
        features.filter((col("period") > 0) & (play_rate > 0))
        .groupBy("silence")
        .agg(factor.alias("factor"))
    )
    predicted = play_rate * coalesce("factor", lit(1.0))
    return skew_join(
        features.filter(col("period") == 0), factors, "silence", "left"
    ).select(
        "listener_id",
        "previous_plays",
        "actual_plays",
        predicted.alias("predicted_plays"),
    )


def _build_listener_periods(fact: DataFrame, days_ago: int) -> DataFrame:
    """Return each listener's gap-filled periods since their first play. 0 is the last observed, -1 the target."""
    days_back = col("age") - days_ago
    period = col("period")
    active_periods = (
        with_age(fact)
        .filter(days_back >= -PERIOD_DAYS)
        .groupBy("listener_id", days_back.alias("days_back"))
        .agg(count_distinct("played_at").alias("plays"))
        .groupBy("listener_id", floor(col("days_back") / PERIOD_DAYS).alias("period"))
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listening_days"),
            F.min("days_back").alias("newest_day"),
            F.max("days_back").alias("oldest_day"),
        )
    )
    gap_length = period - lead(period, 1, -2).over(_chronological_window()) - 1
    zero_filled = {
        name: when(col("quiet") == 0, col(name)).otherwise(0)
        for name in ("plays", "listening_days")
    }
    return (
        active_periods.withColumn("quiet_after", gap_length)
        .withColumn("quiet", explode(sequence(lit(0), "quiet_after")))
        .withColumns({"period": period - col("quiet"), **zero_filled})
    )


def _build_period_features(periods: DataFrame, weight: Column) -> DataFrame:
    """Compute listener features as of the end of each period, with the next period's plays as the target."""
    window = _chronological_window()
    period_end = col("period") * PERIOD_DAYS

    def weighted_total(value: Column) -> Column:
        return try_divide(F.sum(value * weight).over(window), weight)

    known_days = col("known_days")
    inactive_days = col("newest_day") - period_end
    observed_days = greatest(
        weighted_total(least(known_days, lit(PERIOD_DAYS))), lit(MIN_OBSERVED_DAYS)
    )
    activity_rate = F.sum("listening_days").over(window) / greatest(
        known_days - inactive_days, lit(MIN_OBSERVED_DAYS)
    )
    return (
        periods.withColumn(
            "known_days", F.max("oldest_day").over(window) - period_end + 1
        )
        .select(
            "listener_id",
            "period",
            col("plays").alias("previous_plays"),
            lead("plays").over(window).alias("actual_plays"),
            (weighted_total(col("plays")) * PERIOD_DAYS / observed_days).alias("pace"),
            least(
                floor(log2(inactive_days * activity_rate + 1)),
                lit(MAX_INACTIVITY_CLASS),
            ).alias("silence"),
        )
        .filter(col("period") >= 0)
    )


def _chronological_window() -> WindowSpec:
    return Window.partitionBy("listener_id").orderBy(desc("period"))
