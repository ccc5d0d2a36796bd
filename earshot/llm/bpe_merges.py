"""Speculative byte-pair encoding: tokenize by greedy longest match, verify, and fall back to merging on failure.

A token sequence is a word's BPE encoding if and only if every token encodes to itself and no adjacent pair would
have merged across its boundary before both tokens were complete (Berglund and van der Merwe, 2023).
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import get_bytes_and_offsets, list_array, run_starts

LONG_WORD_BYTES = 64


class MergeTable:
    """BPE lookup tables built from each token's bytes and the merges (left id, right id, merged id) in rank order."""

    def __init__(
        self, token_bytes: Sequence[bytes], byte_ids: Sequence[int], merges: np.ndarray
    ):
        self._byte_ids = list(byte_ids)
        self._width = len(token_bytes)
        left, right, merged = merges.astype(np.int64).T
        self._pairs = pd.Index(left * self._width + right)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), range(len(merges))))
        self._joined = merged

        # A token's rank is that of the first merge that produces it. Single-byte tokens have rank -1.
        merged_ids, ranks = np.unique(merged, return_index=True)
        self._rank, self._left, self._right = np.full((3, self._width), -1)
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left[ranks],
            right[ranks],
        )
        self._build_trie(
            {token_bytes[token]: token for token in self._self_encoding(merged_ids)}
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        word_idx, tokens = self.propose(words)
        proposed = list_array(
            np.bincount(word_idx, minlength=len(words)), tokens.astype(np.int32)
        )
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed_idx = np.unique(
            word_idx[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )
        is_long = pc.binary_length(words).to_numpy()[failed_idx] > LONG_WORD_BYTES
        short_idx = failed_idx[~is_long]
        long_idx = failed_idx[is_long]
        long_encodings = [
            self.merge_one(word)
            for word in words.take(long_idx).cast(pa.large_binary()).to_pylist()
        ]
        encodings = [
            proposed,
            self.merge_together(words.take(short_idx)),
            pa.array(long_encodings, proposed.type),
        ]
        encoding_idx = np.arange(len(words))
        encoding_idx[np.concatenate((short_idx, long_idx))] = len(words) + np.arange(
            len(failed_idx)
        )
        return pa.concat_arrays(encodings).take(encoding_idx)

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize all words by greedy longest match and return each token's word index and id, in order."""
        data, offsets = get_bytes_and_offsets(words)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        word_end = offsets[1:][word_idx]
        token, token_end = self._longest_matches(data, word_end)
        is_token_start = np.zeros(len(data), bool)
        pos = offsets[:-1][np.diff(offsets) > 0]
        while len(pos):
            is_token_start[pos] = True
            pos = token_end[pos[token_end[pos] < word_end[pos]]]
        return word_idx[is_token_start], token[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return whether each token pair stays unmerged under all merges, or those ranked below ``rank_limit``.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible if, at any
        step, the subtokens at the boundary would have merged earlier. Equal ranks are applied left to right.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        limit = (
            np.full(len(left), len(self._pairs)) if rank_limit is None else rank_limit
        )
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(left * self._width + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < limit)
            is_compatible[pair_idx[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            limit = np.where(left_is_later, self._rank[left], self._rank[right] + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words with exact, vectorized BPE. Each pass applies each word's lowest-rank merge, leftmost first."""
        data, offsets = get_bytes_and_offsets(words)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        tokens = np.array(self._byte_ids)[data]
        no_merge_rank = len(self._pairs)
        active = np.arange(len(data))
        while len(active):
            starts = run_starts(word_idx[active])
            ranks = self._pairs.get_indexer(
                tokens[active] * self._width + np.roll(tokens[active], -1)
            )
            ranks[ranks < 0] = ranks[starts - 1] = no_merge_rank
            rank, pos = np.divmod(
                np.minimum.reduceat(
                    ranks * len(active) + np.arange(len(active)), starts
                ),
                len(active),
            )
            has_merge = rank < no_merge_rank
            tokens[active[pos[has_merge]]], tokens[active[pos[has_merge] + 1]] = (
                self._joined[rank[has_merge]],
                -1,
            )
            active = active[
                np.repeat(has_merge, np.diff(starts, append=len(active)))
                & (tokens[active] >= 0)
            ]
        return list_array(
            np.bincount(word_idx[tokens >= 0], minlength=len(words)),
            tokens[tokens >= 0].astype(np.int32),
        )

    def merge_one(self, word: bytes) -> list[int]:
        """Encode one word with exact, heap-based BPE, which is O(n log n) versus O(n^2) for repeated passes."""
        tokens: list[int | None] = [*(self._byte_ids[byte] for byte in word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        vocab_size = self._width
        get_pair_rank = self._rank_of_pair.get

        def get_rank_at(pos: int) -> int | None:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return None
            return get_pair_rank(tokens[pos] * vocab_size + tokens[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(word) - 1)
            if (rank := get_rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank_at(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._joined[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]

    def _self_encoding(self, merged_ids: np.ndarray) -> set[int]:
        """Return the tokens whose bytes encode to the token itself. Only these are valid greedy matches."""
        compatible_ids = merged_ids[
            self.compatible(
                self._left[merged_ids], self._right[merged_ids], self._rank[merged_ids]
            )
        ]
        valid_ids = set(self._byte_ids)
        for token in compatible_ids[np.argsort(self._rank[compatible_ids])].tolist():
            if self._left[token] in valid_ids and self._right[token] in valid_ids:
                valid_ids.add(token)
        return valid_ids

    def _build_trie(self, vocabulary: dict[bytes, int]) -> None:
        """Build the token trie. Edge ``n`` has key ``parent * 256 + byte`` and leads to node ``n``; the root is -1."""
        prefixes = sorted(
            {
                token_bytes[:length]
                for token_bytes in vocabulary
                for length in range(1, len(token_bytes) + 1)
            }
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [
                prefix_to_node.get(prefix[:-1], -1) * 256 + prefix[-1]
                for prefix in prefixes
            ]
        )
        self._token_at = np.array([vocabulary.get(prefix, -1) for prefix in prefixes])

    def _longest_matches(
        self, data: np.ndarray, word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all positions at once and return each longest matching token and its end offset."""
        token, token_end = np.zeros((2, len(data)), np.int64)
        start = np.arange(len(data))
        node = np.full(len(data), -1)
        depth = 0
        while len(start):
            node = self._edges.get_indexer(node * 256 + data[start + depth])
            start = start[node >= 0]
            node = node[node >= 0]
            depth = depth + 1
            is_token = self._token_at[node] >= 0
            token[start[is_token]], token_end[start[is_token]] = (
                self._token_at[node[is_token]],
                start[is_token] + depth,
            )
            in_word = start + depth < word_end[start]
            start, node = start[in_word], node[in_word]
        return token, token_end
