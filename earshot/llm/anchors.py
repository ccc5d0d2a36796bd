"""Splits texts into segments of sliding windows, so that identical windows fall in segments with the same anchor.

A window's anchor is a substring determined only by the window's content: the one starting at the word with the
smallest hash (a minimizer; Roberts et al., 2004). Adjacent windows usually share an anchor.
"""

import numpy as np
import pyarrow as pa

from earshot.llm.batches import (
    get_bytes_and_offsets,
    list_array,
    is_run_start,
    expand_ranges,
    run_starts,
    splitmix64,
    struct_array,
)
from earshot.llm.suffix_sort import WORD_BYTES, sliding_uint64_view

SEGMENTS_SCHEMA = (
    "array<struct<start: int, windows: int, anchor: long, periodic: boolean>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(0xFFFFFFFF)


def stretches(window_bytes: int, texts: pa.Array) -> pa.ListArray:
    """Return each text's segments, with their ``start`` offset, number of ``windows`` and ``anchor`` hash.

    Every window belongs to exactly one segment, and a segment has at most ``window_bytes`` windows. Only a
    ``periodic`` segment, whose anchor occurs at several positions, can contain duplicate windows.
    """
    data, offsets = get_bytes_and_offsets(texts)
    anchor_bytes = WORD_BYTES * (1 + window_bytes // (3 * WORD_BYTES))
    words = sliding_uint64_view(data, padding=2 * window_bytes)
    anchor_positions = _sliding_argmin(
        words * _HASH_MULTIPLIER, window_bytes - anchor_bytes + 1
    )[: len(data)]

    windows_end = offsets[1:] - window_bytes + 1
    is_segment_start = is_run_start(anchor_positions)
    is_segment_start[offsets[:-1][offsets[:-1] < windows_end]] = True
    start = np.flatnonzero(is_segment_start)
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    start, text_idx = (
        start[start < windows_end[text_idx]],
        text_idx[start < windows_end[text_idx]],
    )
    anchor_hash = np.zeros(len(start), np.uint64)
    for offset in range(0, anchor_bytes, WORD_BYTES):
        anchor_hash = splitmix64(anchor_hash + words[anchor_positions[start] + offset])

    # In periodic text the anchor keeps moving but its content is the same. Merge those runs, then split at a fixed size.
    merged_idx = run_starts(text_idx, anchor_hash)
    is_periodic = np.diff(merged_idx, append=len(start)) > 1
    start = start[merged_idx]
    text_idx = text_idx[merged_idx]
    anchor_hash = anchor_hash[merged_idx]
    end = np.minimum(np.append(start, len(data))[1:], windows_end[text_idx])
    segments_per_run = -((start - end) // window_bytes)
    run_idx = np.repeat(np.arange(len(start)), segments_per_run)
    start = start[run_idx] + window_bytes * expand_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    segments = struct_array(
        start=(start - offsets[text_idx[run_idx]]).astype(np.int32),
        windows=np.minimum(end[run_idx] - start, window_bytes).astype(np.int32),
        anchor=anchor_hash[run_idx].view(np.int64),
        periodic=is_periodic[run_idx],
    )
    return list_array(np.bincount(text_idx[run_idx], minlength=len(texts)), segments)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the first."""
    packed_min = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        covered = covered + step
    return (packed_min & _POSITION_BITS).view(np.int64)
