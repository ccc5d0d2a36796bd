"""Depth-limited blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only the sampled suffixes, those starting in the cover, are ranked up front. Any two suffixes both reach sampled
positions after the same small offset, so comparisons take constant time regardless of common prefix length.
The suffix array can then be built one bucket at a time, retaining only the text and the sample ranks.
"""

from collections.abc import Iterator

import numpy as np

from earshot.llm.batches import is_run_start

# Every residue modulo PERIOD is the difference of two elements of COVER.
PERIOD = 16
COVER = (0, 1, 2, 5, 8)
WORD_BYTES = 8
MIN_DEPTH = 2 * PERIOD
BUCKET_SUFFIXES = 1 << 16

# Lookup tables by residue: the offset that moves two suffixes into the cover, and each residue's index in COVER.
_IN_COVER_AFTER = np.isin(np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD, COVER)
_OFFSET_TO_COVER = (_IN_COVER_AFTER[:, None] & _IN_COVER_AFTER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes. ``depth`` must be at least :data:`MIN_DEPTH`."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._words = sliding_uint64_view(text, padding=MIN_DEPTH + PERIOD).astype(
            np.uint64
        )
        self._ranks = self._rank_sample(len(text), depth - PERIOD)

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array bucket by bucket, with a mask of the suffixes that differ from their predecessor."""
        prefixes = self._words[suffixes]
        splitters = np.sort(prefixes)[bucket_suffixes::bucket_suffixes]
        bucket_ids = np.searchsorted(splitters, prefixes, side="right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in np.flatnonzero(np.bincount(bucket_ids)).tolist():
            yield self._sort(suffixes[bucket_ids == bucket])

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first word, then break ties with a three-way quicksort vectorized across all tied groups."""
        suffixes = suffixes[np.argsort(self._words[suffixes])]
        is_group_start = is_run_start(self._words[suffixes])
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        while len(tied):
            starts = np.flatnonzero(is_group_start[tied])
            sizes = np.diff(starts, append=len(tied))
            tied_suffixes = suffixes[tied]
            comparison = self._compare(
                tied_suffixes, np.repeat(tied_suffixes[starts + sizes // 2], sizes)
            )
            partition_ids = 3 * np.repeat(starts, sizes) + comparison
            order = np.argsort(partition_ids, kind="stable")
            is_partition_start = is_run_start(partition_ids[order])
            suffixes[tied], is_group_start[tied] = (
                tied_suffixes[order],
                is_partition_start,
            )
            tied = tied[
                (comparison[order] != 0)
                & ~(is_partition_start & np.roll(is_partition_start, -1))
            ]
        return suffixes, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 by comparing the first period, sample ranks, then the last period (ranks may miss it)."""
        result = np.zeros(len(left), np.int8)
        tied = np.flatnonzero(left != right)
        for offset in (
            *range(0, PERIOD, WORD_BYTES),
            None,
            *range(self._depth - PERIOD, self._depth, WORD_BYTES),
        ):
            a, b = left[tied], right[tied]
            if offset is None:
                cover_offset = _OFFSET_TO_COVER[a % PERIOD, b % PERIOD]
                key_a = self._rank_at(a + cover_offset)
                key_b = self._rank_at(b + cover_offset)
            else:
                key_a = self._words[a + offset]
                key_b = self._words[b + offset]
            result[tied] = (key_a > key_b).view(np.int8) - (key_a < key_b).view(np.int8)
            tied = tied[key_a == key_b]
        return result

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]
        ]

    def _rank_sample(self, text_length: int, depth: int) -> np.ndarray:
        """Rank the sample to ``depth`` bytes by prefix doubling. Shifts by whole periods stay within the sample."""
        sample = np.add.outer(np.arange(0, text_length, PERIOD), COVER).ravel()
        prefix_len = PERIOD + depth % PERIOD
        ranks = _dense_ranks(self._words[sample])
        for offset in (
            *range(WORD_BYTES, prefix_len - WORD_BYTES, WORD_BYTES),
            prefix_len - WORD_BYTES,
        ):
            ranks = _pair_ranks(ranks, _dense_ranks(self._words[sample + offset]))
        while prefix_len < depth:
            n_periods = min(prefix_len, depth - prefix_len) // PERIOD
            shifted_ranks = np.zeros_like(ranks)
            shifted_ranks[: -n_periods * len(COVER)] = ranks[n_periods * len(COVER) :]
            ranks = _pair_ranks(ranks, shifted_ranks)
            prefix_len = prefix_len + n_periods * PERIOD
        return ranks


def sliding_uint64_view(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return a view of the eight bytes at each position as a big-endian uint64, zero-padded past the end."""
    padded = np.concatenate((text, np.zeros(padding + WORD_BYTES, np.uint8)))
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,))


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start(keys[order]))
    return ranks


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dense_ranks(first << 32 | second)
