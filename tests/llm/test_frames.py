"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql.functions import lit

from earshot.llm.frames import sample_training_rows


def collect_sample(df, size):
    return [value for (value,) in sample_training_rows(df, size, seed=0).collect()]


def test_sample_is_independent_of_partitioning(spark):
    assert len(collect_sample(spark.range(1000), 50)) == 50
    assert collect_sample(spark.range(1000), 50) == collect_sample(
        spark.range(1000).repartition(7), 50
    )
    assert sorted(collect_sample(spark.range(10), 50)) == list(range(10))
    assert collect_sample(spark.range(0), 50) == []


def test_duplicate_rows_do_not_change_sample(spark):
    df = spark.range(1000)
    sample = collect_sample(df, 50)
    duplicates_df = spark.range(500).select(lit(sample[0]))
    assert collect_sample(df.union(duplicates_df), 50) == sample
