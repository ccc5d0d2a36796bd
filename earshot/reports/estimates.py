"""Approximate reports built on mergeable sketches, which shuffle a small summary per group instead of its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from earshot.functions.dates import utc_date, utc_month
from earshot.functions.durations import MS_PER_MINUTE
from earshot.operators.joins import skew_join
from earshot.schema import Table
from earshot.star import aggregate_listener_days

# Log2 of the HyperLogLog bucket counts. The standard errors are 1.1% and 0.8%, respectively.
ARTIST_SKETCH_BITS = 13
DAY_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
MERGE_BRANCHES = 64

DAILY_SKETCHES = Table(
    "daily_listener_sketches", {"listen_date": "date", "sketch": "binary"}
)


def estimate_artist_listeners(fact: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimate each artist's distinct listeners by merging one sketch per track."""
    track_sketches = fact.groupBy("track_id").agg(
        hll_sketch_agg("listener_id", ARTIST_SKETCH_BITS).alias("sketch")
    )
    return (
        skew_join(credits, track_sketches, "track_id")
        .groupBy("artist_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"))
    )


def build_daily_sketches(fact: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active listeners per date, each at most 16 kB."""
    sketch = hll_sketch_agg("listener_id", DAY_SKETCH_BITS)
    return fact.groupBy(utc_date("played_at").alias("listen_date")).agg(
        sketch.alias("sketch")
    )


def estimate_active_listeners(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate active listeners per date over each trailing window, using only the daily sketches.

    A date may have several sketches, so incremental loads can simply append theirs.
    """
    date_range = sketches.agg(
        sequence(F.min("listen_date"), F.max("listen_date")).alias("dates")
    )
    date_spine = date_range.select(explode("dates").alias("listen_date"))

    def estimate_window(days: int) -> Column:
        merged = hll_union_agg(when(col("age") < days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"listeners_{days}d")

    estimates = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("listen_date", col("age")).alias("listen_date"))
        .agg(*map(estimate_window, window_days))
    )
    return date_spine.join(estimates, "listen_date", "left").fillna(0)


def estimate_daily_minutes_quantiles(
    plays: DataFrame,
    tracks: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate monthly percentiles of listening minutes per listener and active day."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        aggregate_listener_days(plays, tracks)
        .dropna(subset="total_ms")
        .groupBy(trunc("listen_date", "month").alias("month_start"))
        .agg(
            count("*").alias("listening_days"),
            percentile_approx("total_ms", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
                "percentile_no", "ms"
            ),
        )
        .select(
            "month_start",
            "percentile_no",
            "listening_days",
            (col("ms") / MS_PER_MINUTE).alias("total_mins"),
        )
    )


def find_frequent_tracks(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all tracks with at least ``min_share`` of a month's plays, and none with less than half of that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the month's plays. It is
    sized to keep the error under a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    num_counters = lit(int(16 / min_share))
    max_candidates = lit(int(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("track_id"), num_counters)
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    candidates = call_function("approx_top_k_estimate", merged, max_candidates)
    return (
        plays.dropna(subset="track_id")
        # Merge in two stages so that no single task has to combine the sketches from every partition.
        .withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy(utc_month("played_at").alias("month_start"), "branch")
        .agg(count("*").alias("all_plays"), sketch.alias("sketch"))
        .groupBy("month_start")
        .agg(F.sum("all_plays").alias("all_plays"), candidates.alias("leaders"))
        .select(
            "month_start",
            "all_plays",
            inline_outer("leaders").alias("track_id", "plays"),
        )
        .filter(col("plays") >= 0.75 * min_share * col("all_plays"))
        .drop("all_plays")
    )
