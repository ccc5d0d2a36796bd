"""Reports on when people listen and in which order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    floor,
    lag,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from earshot.functions.dates import MICROS_PER_MINUTE, micros_between, utc_date
from earshot.functions.durations import MS_PER_MINUTE
from earshot.operators.joins import skew_join
from earshot.operators.ranking import top_per_group
from earshot.operators.sequences import (
    merge_spans,
    number_runs,
    aggregate_slot_spans,
    run_window,
    with_next,
    with_next_within,
)
from earshot.star import aggregate_listener_days, with_local_time, with_track_columns

# A session ends when the next play starts more than 30 minutes after the last one did.
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


def compute_local_daily_totals(
    plays: DataFrame, tracks: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Plays and minutes per listener and calendar day in the listener's own time zone."""
    days = aggregate_listener_days(
        with_local_time(plays, listeners), tracks, clock="local_time"
    )
    minutes = col("total_ms") / MS_PER_MINUTE
    return days.select(
        "listener_id",
        col("listen_date").alias("local_date"),
        "plays",
        minutes.alias("total_mins"),
    )


def compute_daily_trend(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Minutes on every date from a listener's first play to their last, with 7-day and 28-day means."""
    by_date = Window.partitionBy("listener_id").orderBy("listen_date")
    quiet_until = coalesce(
        date_sub(lead("listen_date").over(by_date), 1), "listen_date"
    )
    series = (
        aggregate_listener_days(plays, tracks)
        .withColumn("dates", sequence("listen_date", quiet_until))
        .select(
            "listener_id",
            "total_ms",
            posexplode("dates").alias("quiet_days", "listen_date"),
        )
        .withColumn(
            "total_ms", coalesce(when(col("quiet_days") == 0, col("total_ms")), lit(0))
        )
        .withColumn("ms_so_far", F.sum("total_ms").over(by_date))
    )

    def mean_minutes(days: int) -> Column:
        in_window = col("ms_so_far") - lag("ms_so_far", days, 0).over(by_date)
        return in_window / MS_PER_MINUTE / least(row_number().over(by_date), lit(days))

    return series.select(
        "listener_id",
        "listen_date",
        (col("total_ms") / MS_PER_MINUTE).alias("total_mins"),
        mean_minutes(7).alias("avg_7d"),
        mean_minutes(28).alias("avg_28d"),
    )


def sessions(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each listener's sessions in order, with their plays, distinct tracks and playing time.

    Plays are tallied per half-hour slot and track. Sessions are found among the slots, and each tally then
    looks up the session of its slot.
    """
    instant = unix_micros("played_at")
    # No slot is null. Saying so keeps the join from filtering just one side, so that both share a single scan.
    tallies = aggregate_slot_spans(
        plays, ["listener_id", "track_id"], instant, SESSION_GAP_MICROS
    ).fillna({"slot": 0})
    spans = tallies.groupBy("listener_id", "slot").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("members").alias("members"),
    )
    numbered = number_runs(spans, ["listener_id"], SESSION_GAP_MICROS).select(
        "listener_id",
        "slot",
        "run_no",
        F.sum("members").over(run_window(["listener_id"])).alias("plays"),
    )
    return (
        skew_join(
            with_track_columns(tallies, tracks, "duration_ms"),
            numbered,
            ["listener_id", "slot"],
        )
        .groupBy("listener_id", col("run_no").alias("session_no"))
        .agg(
            timestamp_micros(F.min("low")).alias("first_played_at"),
            timestamp_micros(F.max("high")).alias("last_played_at"),
            F.max("plays").alias("plays"),
            count_distinct("track_id").alias("tracks"),
            F.sum(col("members") * col("duration_ms")).alias("total_ms"),
        )
    )


def compute_streaks(fact: DataFrame) -> DataFrame:
    """Each listener's runs of consecutive listening days: how many, the longest, and the one still going."""
    spans = aggregate_slot_spans(
        fact, ["listener_id"], unix_date(utc_date("played_at")), max_gap=1
    )
    today = fact.agg(unix_date(utc_date(F.max("played_at")))).scalar()
    days = col("high") - col("low") + 1
    longest_start = min_by("low", struct(-days, "low"))
    return (
        merge_spans(spans, ["listener_id"], max_gap=1)
        .withColumn("is_current", col("high") == today)
        .groupBy("listener_id")
        .agg(
            F.sum(days).alias("active_days"),
            count("*").alias("streaks"),
            F.max(days).alias("longest_days"),
            date_from_unix_date(longest_start.cast("int")).alias("longest_start"),
            F.sum(when(col("is_current"), days).otherwise(0)).alias("current_days"),
        )
    )


def compute_skip_rates(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """How much of each track is heard before the listener's next play starts. Under half is a skip."""
    gaps = with_next(plays, "listener_id", "played_at", ["played_at"]).select(
        "track_id",
        floor(micros_between("played_at", "next.played_at") / 1_000).alias("gap_ms"),
    )
    length = col("duration_ms")
    heard = least("gap_ms", length)
    return (
        skew_join(gaps, tracks.filter(length > 0), "track_id")
        .groupBy("track_id", "duration_ms")
        .agg(
            count("*").alias("plays"),
            count_if(2 * heard < length).alias("skips"),
            F.sum(heard).alias("heard_ms"),
        )
        .withColumn("skip_rate", col("skips") / col("plays"))
        .withColumn(
            "heard_share", col("heard_ms") / (col("plays") * length.cast("double"))
        )
        .drop("duration_ms")
    )


def with_next_track(plays: DataFrame) -> DataFrame:
    """Each play's ``track_id`` and the ``next_track_id`` of its session, which is null at the session's end."""
    linked = with_next_within(
        plays, "listener_id", "played_at", "track_id", SESSION_GAP_MICROS
    )
    return linked.select("track_id", col("next").alias("next_track_id"))


def rank_next_tracks(plays: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tracks that most often follow each track, with their share of all its transitions."""
    counts = (
        with_next_track(plays)
        .dropna()
        .groupBy("track_id", "next_track_id")
        .agg(count("*").alias("transitions"))
    )
    totals = counts.groupBy("track_id").agg(F.sum("transitions").alias("departures"))
    likeliest = top_per_group(
        counts, ["track_id"], [desc("transitions"), "next_track_id"], k
    )
    probability = col("transitions") / col("departures")
    return likeliest.join(totals, "track_id").select(
        "track_id",
        "rank_no",
        "next_track_id",
        "transitions",
        probability.alias("probability"),
    )
