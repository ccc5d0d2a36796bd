"""Test the generic operators against standard window functions and brute-force results."""

from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, struct, when

from earshot.functions.dates import MICROS_PER_HOUR, micros_between
from earshot.operators import sequences
from earshot.operators.bloom import apply_bloom_filter
from earshot.operators.components import connected_components
from earshot.operators.joins import skew_join
from earshot.operators.keys import first_per_key, last_per_key, with_ids
from earshot.operators.pairs import generate_tiled_pairs
from earshot.operators.ranking import top_per_group, with_position
from tests.support import (
    assert_same,
    parse_utc,
    get_executed_plan,
    collect_rows,
    sorted_rows,
)


@pytest.fixture(scope="module")
def events(spark):
    """Build events for three keys, with unique timestamps per key, busy days, single-row days and long gaps."""
    rng = Random(1)
    hours = [*rng.sample(range(100), 60), *rng.sample(range(100, 5_000), 40)]
    rows = [
        (
            rng.choice("aab"),
            parse_utc("2024-01-01") + timedelta(hours=hour),
            rng.choice([None, rng.randrange(50)]),
        )
        for hour in hours
    ]
    return spark.createDataFrame(
        [*rows, ("c", parse_utc("2024-01-01"), 1)],
        "key string, time timestamp, value int",
    )


def test_first_and_last_per_key_preserve_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, "x"), ("k", 1, None), ("k", 3, "y")],
        "key string, turn int, value string",
    )
    assert collect_rows(first_per_key(df, ["key"], ["turn"])) == [("k", 1, None)]
    assert collect_rows(last_per_key(df, ["key"], ["turn"], ["key", "value"])) == [
        ("k", "y")
    ]


def test_ids_are_unique_above_offset_and_independent_of_partitioning(spark):
    df = spark.range(3_000)
    rows_with_ids = sorted_rows(with_ids(df, "new_id", ["id"], above=2**40, lanes=16))
    assert len({new_id for _, new_id in rows_with_ids}) == 3_000
    assert all(2**40 < new_id < 2**40 + 4_000 for _, new_id in rows_with_ids)
    assert (
        sorted_rows(
            with_ids(df.repartition(3), "new_id", ["id"], above=2**40, lanes=16)
        )
        == rows_with_ids
    )


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id % 100, 1) AS key", "hash(id) AS value"
    )
    weights_df = spark.range(500).groupBy((col("id") % 100).alias("key")).count()
    total = F.sum(col("value") * col("count")).alias("total")
    plain_join_df = df.join(weights_df, "key").groupBy("key").agg(total)
    skew_join_df = skew_join(df, weights_df, "key").groupBy("key").agg(total)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert_same(skew_join_df, plain_join_df)


def test_top_per_group_limits_groups_before_shuffle(events):
    latest_df = top_per_group(events, ["key"], [desc("time")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(latest_df)
    assert sorted_rows(latest_df.select("key", "rank_no")) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
        ("c", 1),
    ]


def test_positions_are_contiguous_and_ordered_by_score(spark):
    df = spark.range(900).selectExpr(
        "id % 2 AS team", "id % 7 AS score", "id AS member"
    )
    ranked_rows = sorted_rows(
        with_position(df, "team", "score", "member").select("team", "position", "score")
    )
    for team in (0, 1):
        positions, scores = zip(
            *(
                (position, score)
                for row_team, position, score in ranked_rows
                if row_team == team
            )
        )
        assert list(positions) == list(range(450))
        assert list(scores) == sorted(scores, reverse=True)


def test_with_next_matches_lead_window(events):
    next_event = lead(struct("time", "value")).over(
        Window.partitionBy("key").orderBy("time")
    )
    columns = ("key", "time", col("next.time").alias("next_time"), "next.value")
    result_df = sequences.with_next(events, "key", "time", ["time", "value"])
    assert_same(
        result_df.select(*columns),
        events.withColumn("next", next_event).select(*columns),
    )


def test_with_next_within_matches_lead_window(events):
    window = Window.partitionBy("key").orderBy("time")
    two_hours = 2 * MICROS_PER_HOUR
    is_within_gap = micros_between("time", lead("time").over(window)) <= two_hours
    expected_df = events.withColumn(
        "next", when(is_within_gap, lead("value").over(window))
    )
    assert_same(
        sequences.with_next_within(events, "key", "time", "value", two_hours),
        expected_df,
    )
    with pytest.raises(ValueError, match="Use with_next"):
        sequences.with_next_within(events, "key", "time", "value", 24 * MICROS_PER_HOUR)


def test_with_earlier_max_matches_running_max_window(events):
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumn("earlier_max", F.max("value").over(window))
    assert_same(
        sequences.with_earlier_max(events, "key", "time", "value", "value"), expected_df
    )


def test_runs_split_only_when_max_gap_is_exceeded(spark):
    df = spark.createDataFrame(
        [("k", pos) for pos in (-21, -10, 0, 0, 10, 20, 31, 100)],
        "key string, spot int",
    )
    runs_df = sequences.merge_spans(
        sequences.aggregate_slot_spans(df, ["key"], col("spot"), 10), ["key"], 10
    )
    assert sorted_rows(runs_df.drop("key")) == [
        (1, -21, -21, 1),
        (2, -10, 20, 5),
        (3, 31, 31, 1),
        (4, 100, 100, 1),
    ]


def test_nested_spans_merge_into_one_run(spark):
    spans = [("k", 0, 100, 1), ("k", 5, 6, 1), ("k", 50, 50, 1), ("k", 110, 110, 1)]
    df = spark.createDataFrame(spans, "key string, low int, high int, members int")
    assert collect_rows(sequences.merge_spans(df, ["key"], 10)) == [("k", 1, 0, 110, 4)]


def test_tiling_generates_each_pair_exactly_once(spark):
    groups = {"large": range(40), "small": range(3), "lone": range(1)}
    df = spark.createDataFrame(
        [(name, n) for name, members in groups.items() for n in members],
        "name string, n int",
    )
    pairs = collect_rows(
        generate_tiled_pairs(df, "name", "n", tile_side=7).select(
            "name", "a.n", col("b.n").alias("other")
        )
    )
    assert sorted(pairs) == [
        (name, *pair)
        for name, members in groups.items()
        for pair in combinations(members, 2)
    ]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1_000, node) for node in range(1_001, 1_200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2_001, 2_000), (2_000, 2_001), (3_000, 3_000)], "a int, b int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("label")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert sorted_rows(components_df.drop("label")) == [
        (0, 400, 401),
        (1_000, 1_199, 200),
        (2_000, 2_001, 2),
    ]


@pytest.mark.parametrize("word_no_bits, most_rows", [(21, 102), (5, 2_000)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, word_no_bits, most_rows
):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 100_000, 1_000).selectExpr("int(nullif(id, 0)) AS key")
    matched_keys = {
        row.key
        for row in apply_bloom_filter(df, keys_df, ["key"], word_no_bits).collect()
    }
    assert (
        matched_keys >= {None, *range(1_000, 100_000, 1_000)}
        and len(matched_keys) <= most_rows
    )
