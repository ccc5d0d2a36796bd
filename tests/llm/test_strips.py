"""Test candidate pair coverage and shuffle volume in the second pass."""

import random
from collections import defaultdict
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
import pytest

from earshot.llm.strips import StripSettings, pair_across_components
from tests.llm.corpus import table

# At a 75% similarity threshold, a 70-token set must share at least 60 tokens to match an equal or larger set.
DENSE, SPARSE = 60, 59


class Member(NamedTuple):
    doc_id: int
    label: int
    blocks: list[int]
    n_shared: int = DENSE
    size: int = 70
    group: int = 0


def assign_to_strips(spark, members):
    column_types = dict.fromkeys(Member._fields, pa.int64()) | {
        "blocks": pa.list_(pa.int64())
    }
    return pair_across_components(
        table(spark, members, **column_types), 75, StripSettings(sets=4)
    ).collect()


def get_compared_pairs(rows):
    tiles = defaultdict(list)
    for row in rows:
        tiles[row.group, row.row, row.column].append(row)
    pairs = (pair for tile in tiles.values() for pair in combinations(tile, 2))
    return {
        frozenset((a.doc_id, b.doc_id))
        for a, b in pairs
        if a.row == a.column or a.in_row != b.in_row
    }


@pytest.mark.parametrize("n_blocks", [3, 200], ids=["crowded", "scattered"])
def test_compares_all_cross_component_candidate_pairs(spark, n_blocks):
    rng = random.Random(n_blocks)
    members = [
        Member(
            n,
            rng.choice([0, 0, 1, n]),
            rng.sample(range(n_blocks), 2),
            rng.choice([DENSE, SPARSE]),
        )
        for n in range(150)
    ]
    required_pairs = {
        frozenset((a.doc_id, b.doc_id))
        for a, b in combinations(members, 2)
        if a.label != b.label
        and {*a.blocks} & {*b.blocks}
        and DENSE in (a.n_shared, b.n_shared)
    }
    assert required_pairs and required_pairs <= get_compared_pairs(
        assign_to_strips(spark, members)
    )


def test_chain_shuffles_each_set_once_per_neighbour(spark):
    assert (
        len(assign_to_strips(spark, [Member(n, n, [n, n + 1]) for n in range(1000)]))
        == 2 * 999
    )


def test_large_block_just_below_threshold_is_pruned(spark):
    assert (
        assign_to_strips(spark, [Member(n, n, [7], SPARSE) for n in range(1000)]) == []
    )


def test_large_components_are_compared_only_in_shared_blocks(spark):
    members = [Member(n, n % 2, [n % 2, 9] if n < 2 else [n % 2]) for n in range(1000)]
    assert get_compared_pairs(assign_to_strips(spark, members)) == {frozenset((0, 1))}
