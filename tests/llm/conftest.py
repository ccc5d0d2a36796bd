"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from earshot.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use two partitions to limit task overhead on small inputs while still running multiple tasks."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path to the production tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
