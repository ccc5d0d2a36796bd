"""Signature trees over token sets, with a dual-tree traversal for finding similar pairs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.llm.batches import lengths_to_offsets

MAX_BITMAP_BITS = 1 << 16


class TokenSet(NamedTuple):
    """A document's token set. ``size`` is the full cardinality; ``tokens`` may omit tokens unique to this set."""

    doc_id: int
    size: int
    tokens: np.ndarray


@dataclass
class Node:
    """A summary of the sets in a subtree: the bitwise OR of their bitmaps and the range of their sizes.

    Tokens may collide on a bit, so ``surplus`` tracks the largest excess of tokens over set bits in any one set.
    ``first`` is a representative set (the only one in a leaf). ``united`` means all sets are known to be connected.
    """

    bitmap: int
    min_size: int
    max_size: int
    surplus: int
    first: TokenSet
    children: tuple["Node", ...] = ()
    height: int = 0
    united: bool = False


class UnionFind:
    """Disjoint sets of document IDs, each rooted at its smallest ID."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def find(self, doc_id: int) -> int:
        """Return the root ID of the document's component."""
        while (parent := self._parent.get(doc_id, doc_id)) != doc_id:
            self._parent[doc_id] = self._parent.get(parent, parent)
            doc_id = parent
        return doc_id

    def unite(self, doc_a: int, doc_b: int) -> None:
        """Merge the components of two documents."""
        min_root, max_root = sorted((self.find(doc_a), self.find(doc_b)))
        self._parent[max_root] = min_root


def build_trees(
    *collections: Sequence[TokenSet], max_bits: int = MAX_BITMAP_BITS
) -> list[Node]:
    """Build one tree per collection using a shared token-to-bit mapping. Collections must be non-empty."""
    sets = [token_set for collection in collections for token_set in collection]
    token_ids = (
        pa.array(np.concatenate([token_set.tokens for token_set in sets]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    bits = np.split(
        token_ids % max_bits,
        lengths_to_offsets([len(token_set.tokens) for token_set in sets])[1:-1],
    )
    leaves = map(_build_leaf, sets, bits)
    return [
        _build_tree(
            sorted((next(leaves) for _ in collection), key=_similarity_sort_key)
        )
        for collection in collections
    ]


def find_similar_pairs(
    left: Node, right: Node, min_percent: int, components: UnionFind | None = None
) -> Iterator[tuple[TokenSet, TokenSet, float]]:
    """Yield ``(left set, right set, similarity)`` for pairs with Jaccard similarity of at least ``min_percent``.

    Pass the same tree twice for a self-join. If ``components`` is given, each matching pair is merged into it and
    nodes already in the same component are skipped, so n near duplicates take about n comparisons.
    """
    if (
        components
        and left.united
        and right.united
        and components.find(left.first.doc_id) == components.find(right.first.doc_id)
    ):
        return
    if not _can_reach_threshold(left, right, min_percent):
        return
    if left.children or right.children:
        for left_node, right_node in _child_pairs(left, right):
            yield from find_similar_pairs(
                left_node, right_node, min_percent, components
            )
        if components:
            _mark_if_connected(left, components)
            _mark_if_connected(right, components)
    elif left is not right:
        intersection_size = len(
            np.intersect1d(left.first.tokens, right.first.tokens, assume_unique=True)
        )
        union_size = left.first.size + right.first.size - intersection_size
        if 100 * intersection_size >= min_percent * union_size:
            if components:
                components.unite(left.first.doc_id, right.first.doc_id)
            yield left.first, right.first, intersection_size / union_size


def _can_reach_threshold(left: Node, right: Node, min_percent: int) -> bool:
    """Check whether the upper bound on Jaccard similarity between the two nodes' sets meets the threshold."""
    bitmap_bound = (left.bitmap & right.bitmap).bit_count() + min(
        left.surplus, right.surplus
    )
    overlap = min(bitmap_bound, left.max_size, right.max_size)
    return 100 * overlap >= min_percent * (
        max(left.min_size, overlap) + max(right.min_size, overlap) - overlap
    )


def _child_pairs(left: Node, right: Node) -> list[tuple[Node, Node]]:
    if left is right:
        left_child, right_child = left.children
        return [
            (left_child, left_child),
            (right_child, right_child),
            (left_child, right_child),
        ]
    if left.height >= right.height:
        return [(child, right) for child in left.children]
    return [(left, child) for child in right.children]


def _mark_if_connected(node: Node, components: UnionFind) -> None:
    if not node.united:
        left, right = node.children
        if left.united and right.united:
            node.united = components.find(left.first.doc_id) == components.find(
                right.first.doc_id
            )


def _build_leaf(token_set: TokenSet, bits: np.ndarray) -> Node:
    bitmap = int.from_bytes(
        np.packbits(np.bincount(bits) > 0, bitorder="little").tobytes(), "little"
    )
    return Node(
        bitmap,
        token_set.size,
        token_set.size,
        len(bits) - bitmap.bit_count(),
        token_set,
        united=True,
    )


def _similarity_sort_key(leaf: Node) -> tuple[int, int, int]:
    """Order by minimum token hash. Similar sets usually share it, and grouping them keeps bitmaps sparse."""
    return leaf.first.tokens.min(), leaf.min_size, leaf.first.doc_id


def _build_tree(leaves: list[Node]) -> Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return Node(
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        surplus=max(left.surplus, right.surplus),
        first=left.first,
        children=(left, right),
        height=right.height + 1,
    )
