"""Similarity join over groups of candidate sets, using signature trees in tiles of bounded size.

Candidate rows have ``doc_id``, ``size``, ``tokens`` and ``blocks``; only sets that share a block can match.
Blocks that share a set are merged into one group, so each set is shuffled once per group rather than once per
block. Large groups are partitioned into :mod:`strips`, and a tile is a unit of work over one or two strips.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from earshot.execution import materialize
from earshot.llm.frames import get_shuffle_partitions
from earshot.llm.signature_tree import (
    UnionFind,
    TokenSet,
    build_trees,
    find_similar_pairs,
)
from earshot.llm.strips import (
    StripSettings,
    pair_all_strips,
    pair_adjacent_strips,
    pair_across_components,
)
from earshot.operators.bloom import apply_bloom_filter
from earshot.operators.components import connected_components
from earshot.operators.joins import skew_join


def find_linked_components(
    candidates: DataFrame, min_percent: int, settings: StripSettings
) -> DataFrame:
    """Assign a unique ``label`` to each connected component of matches. Unmatched candidates may be omitted.

    The first pass compares adjacent strips, which is enough to connect a large cluster of near duplicates. The
    second pass compares only the sets that could still merge two components.
    """
    members = _assign_groups(candidates, settings)
    assignments = pair_adjacent_strips(members.withColumn("label", col("doc_id")))
    merges = materialize(
        _partition_by_tile(candidates, assignments).mapInArrow(
            partial(_emit_label_merges, min_percent), "a long, b long"
        )
    )
    multi_strip = members.filter("strips > 1")
    if multi_strip.isEmpty():
        return merges.toDF("doc_id", "label")

    labels = materialize(
        connected_components(merges).select(col("node").alias("doc_id"), "label")
    )
    filtered = apply_bloom_filter(candidates, multi_strip, ["doc_id"])
    metadata = filtered.select("doc_id", "blocks", F.size("tokens").alias("n_shared"))
    assignments = pair_across_components(
        materialize(_with_labels(multi_strip, labels).join(metadata, "doc_id")),
        min_percent,
        settings,
    )
    second_pass_merges = _partition_by_tile(filtered, assignments).mapInArrow(
        partial(_emit_label_merges, min_percent), "a long, b long"
    )
    label_mapping = connected_components(second_pass_merges).select(
        col("node").alias("label"), col("label").alias("merged")
    )
    relabeled = skew_join(_with_labels(members, labels), label_mapping, "label", "left")
    return relabeled.select("doc_id", coalesce("merged", "label").alias("label"))


def find_linked_pairs(
    candidates: DataFrame, min_percent: int, settings: StripSettings
) -> DataFrame:
    """Return all matching pairs as ``doc_a``, ``doc_b`` and their ``jaccard`` similarity, with ``doc_a < doc_b``."""
    assignments = pair_all_strips(
        _assign_groups(candidates, settings).withColumn("label", col("doc_id"))
    )
    schema = "doc_a long, doc_b long, jaccard double"
    return _partition_by_tile(candidates, assignments).mapInArrow(
        partial(_emit_links, min_percent), schema
    )


def _assign_groups(candidates: DataFrame, settings: StripSettings) -> DataFrame:
    """Return each candidate's ``group`` and the group's number of ``strips``, dropping singleton groups."""
    edges = candidates.select(col("doc_id").alias("a"), explode("blocks").alias("b"))
    groups = connected_components(edges).select(
        col("node").alias("doc_id"), col("label").alias("group")
    )
    members = materialize(candidates.select("doc_id", "size").join(groups, "doc_id"))
    group_stats = members.groupBy("group").agg(
        count("*").alias("sets"), settings.needed().alias("strips")
    )
    return materialize(
        skew_join(members, group_stats.filter("sets > 1").drop("sets"), "group")
    )


def _with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _partition_by_tile(candidates: DataFrame, assignments: DataFrame) -> DataFrame:
    tile_key = ["group", "row", "column"]
    rows = candidates.select("doc_id", "tokens").join(assignments, "doc_id")
    # An explicit partition count stops AQE from coalescing tiles, which cost more to process than their size suggests.
    partitioned = rows.repartition(
        get_shuffle_partitions(rows), *tile_key
    ).sortWithinPartitions(*tile_key)
    return partitioned.select(*_TileEntry._fields)


class _TileEntry(NamedTuple):
    group: int
    row: int
    column: int
    in_row: bool
    label: int
    doc_id: int
    size: int
    tokens: np.ndarray


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_TileEntry]]:
    def iter_entries(batch: pa.RecordBatch) -> Iterator[_TileEntry]:
        return map(
            _TileEntry,
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
        )

    entries = (entry for batch in batches for entry in iter_entries(batch))
    return (
        list(tile)
        for _, tile in groupby(
            entries, lambda entry: (entry.group, entry.row, entry.column)
        )
    )


def _find_tile_pairs(
    tile: list[_TileEntry], min_percent: int, components: UnionFind | None
) -> list[tuple[TokenSet, TokenSet, float]]:
    sides = (True,) if tile[0].row == tile[0].column else (True, False)
    sets = [
        [
            TokenSet(entry.doc_id, entry.size, entry.tokens)
            for entry in tile
            if entry.in_row == side
        ]
        for side in sides
    ]
    if not all(sets):
        return []
    trees = build_trees(*sets)
    return list(find_similar_pairs(trees[0], trees[-1], min_percent, components))


def _emit_label_merges(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile, emit an edge from every merged label to the smallest label in its component."""
    for tile in _iter_tiles(batches):
        components, min_labels = UnionFind(), {}
        for entry in tile:
            components.unite(entry.doc_id, entry.label)
        if _find_tile_pairs(tile, min_percent, components):
            labels = np.unique([entry.label for entry in tile])
            targets = np.array(
                [
                    min_labels.setdefault(components.find(label), label)
                    for label in labels.tolist()
                ]
            )
            yield pa.record_batch(
                [labels[labels != targets], targets[labels != targets]], ["a", "b"]
            )


def _emit_links(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_tiles(batches):
        if pairs := _find_tile_pairs(tile, min_percent, None):
            rows = [
                (*sorted((left.doc_id, right.doc_id)), jaccard)
                for left, right, jaccard in pairs
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], ["doc_a", "doc_b", "jaccard"]
            )
