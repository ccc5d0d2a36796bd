"""Block-partitioned message passing over a graph, without reshuffling its edges.

All edges to a given receiver are co-located in one block. A sender's value is replicated once to each block it has
edges into, regardless of their number, and each receiver's sum is computed locally within its block.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, pmod, xxhash64

from earshot.execution import cached

BLOCK = "_block"
ROUTE = "_route"


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions keys into ``count`` blocks, so that grouping by block and key needs no further shuffle."""

    count: int

    @classmethod
    def holding(cls, spark: SparkSession, num_rows: int, rows_per_block: int) -> Self:
        """Size a partitioner for ``num_rows``, with at least one block per two cores. More blocks add replication."""
        return cls(
            max(
                2,
                spark.sparkContext.defaultParallelism // 2,
                ceil(num_rows / rows_per_block),
            )
        )

    def home(self, key: str) -> Column:
        """Return the block id for a key."""
        return pmod(xxhash64(key), self.count).cast("int")

    def route(self, receiver_key: str) -> Column:
        """Aggregate a sender's edges into its route: the set of blocks that contain its receivers."""
        return collect_set(self.home(receiver_key)).alias(ROUTE)

    def place(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition rows into blocks by ``key``."""
        return df.withColumn(BLOCK, self.home(key)).repartitionById(
            self.count, col(BLOCK)
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every block in its route."""
        return (
            df.withColumn(BLOCK, explode(ROUTE))
            .drop(ROUTE)
            .repartitionById(self.count, col(BLOCK))
        )


def join_in_blocks(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join DataFrames co-partitioned by block. Uses a sort-merge join, so no block has to fit in memory."""
    return left.join(right.hint("merge"), [*keys, BLOCK], how)


@contextmanager
def kept(placed: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a block-partitioned DataFrame, sorted for repeated joins on ``key``."""
    with cached(placed.sortWithinPartitions(key, BLOCK)) as cached_df:
        # Populate the cache, since Spark does not know its partitioning and sort order until then.
        cached_df.count()
        yield cached_df
