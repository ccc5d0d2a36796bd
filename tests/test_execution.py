"""Test scratch storage and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from earshot.execution import (
    run_concurrently,
    materialize,
    materialize_job,
    new_scratch_path,
    temporary_steps,
    repartition_small_scan,
)
from earshot.plans.streams import stream_ingest_history


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession for a YARN cluster."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.fixture
def new_steps(spark):
    """Return a function that counts existing step directories created since the test started."""
    scratch_root = Path(urlparse(new_scratch_path(spark, "step")).path).parent
    initial_paths = set(scratch_root.glob("earshot-step-*"))
    return lambda: len(set(scratch_root.glob("earshot-step-*")) - initial_paths)


def test_scratch_paths_are_unique_and_under_cluster_checkpoint_dir():
    session = mock_cluster_session("hdfs://shared/checkpoints/")
    first_path = new_scratch_path(session, "step")
    second_path = new_scratch_path(session, "step")
    assert first_path != second_path
    assert first_path.startswith("hdfs://shared/checkpoints/earshot-step-")


def test_materialized_dataframe_reads_from_scratch_storage(spark):
    materialized_df = materialize(spark.range(3))
    scratch_root = (
        new_scratch_path(spark, "step").removeprefix("file:").rpartition("/")[0]
    )
    assert materialized_df.count() == 3
    assert all(scratch_root in file for file in materialized_df.inputFiles())


def test_failed_scope_cleans_up_only_its_own_steps_across_threads(spark, new_steps):
    outer_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), temporary_steps(spark):
        run_concurrently(
            spark, lambda row_count: materialize(spark.range(row_count)), [1, 2]
        )
        assert new_steps() == 3
        raise InterruptedError
    assert (new_steps(), outer_df.count()) == (1, 3)


def test_materialize_job_retains_only_result_until_enclosing_scope_exits(
    spark, new_steps
):
    with temporary_steps(spark):
        result_df = materialize_job(
            spark, lambda: materialize(spark.range(5)).filter("id > 2")
        )
        assert (new_steps(), result_df.count()) == (1, 2)
    assert new_steps() == 0


def test_streaming_ingest_cleans_up_materialized_steps(spark, awkward_dir, new_steps):
    assert stream_ingest_history(spark, awkward_dir, deliveries=1).count() > 0
    assert new_steps() == 0


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(1_000, numPartitions=3 * parallelism)
    assert repartition_small_scan(many_partitions_df) is many_partitions_df
    assert (
        repartition_small_scan(
            spark.range(1_000, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []

    def record_row_count(divisor: int) -> None:
        row_counts.append(spark.range(6 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, record_row_count, [0, 1, 2])
    assert sorted(row_counts) == [3, 6]
