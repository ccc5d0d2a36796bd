"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

Suffixes that match for a full window are adjacent in the suffix array and have the same anchor
(:mod:`anchors`). The array can therefore be sharded by anchor, with each shard built independently using a
difference cover (:mod:`suffix_sort`). A suffix whose anchor occurs only once has no match and is not shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    inline_outer,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from earshot.execution import materialize
from earshot.llm.anchors import SEGMENTS_SCHEMA, stretches
from earshot.llm.batches import (
    make_arrow_udf,
    get_bytes_and_offsets,
    apply_per_bucket,
    expand_ranges,
)
from earshot.llm.frames import evaluate_once, get_shuffle_partitions, text_or_empty
from earshot.llm.suffix_sort import MIN_DEPTH, SuffixSorter
from earshot.operators.joins import skew_join

_ANCHOR_SLICE_BYTES = 1 << 17
# "version" is a hash of the text, which distinguishes rows with a null or duplicate ID.
_ROW_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class ShardSettings:
    """Target segments per shard (``stretches``) and the threshold for salting an anchor (``stretches_per_anchor``).

    A segment is shorter than two windows, so these settings bound task memory. Neither affects the results.
    """

    stretches: int = 8_000
    stretches_per_anchor: int = 4_000


def remove_repeats(
    docs: DataFrame, window_bytes: int = 200, shards: ShardSettings = ShardSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of length ``window_bytes`` that occurs more than once.

    All occurrences are removed, including the first, even if they overlap or are in the same document. Each
    output row has ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``) and the remaining bytes in ``kept``, which may begin or end in the middle of a character.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are never truncated.
    Each row counts as a document even if its ID is null or not unique, so duplicate rows count as repeats of
    each other. Other columns are ignored, and empty input produces empty output.
    """
    if window_bytes < MIN_DEPTH:
        raise ValueError(f"A window must have at least {MIN_DEPTH} bytes.")
    data = text_or_empty().cast("binary")
    texts = docs.select("doc_id", xxhash64(data).alias("version"), data.alias("data"))

    shared_segments = materialize(
        _find_shared_segments(texts, window_bytes, shards.stretches_per_anchor)
    )
    n_segments = (
        shared_segments.agg(F.sum(size("stretches") * col("copies"))).first()[0] or 0
    )
    n_shards = max(
        get_shuffle_partitions(docs), math.ceil(n_segments / shards.stretches)
    )
    segments = _extract_segments(
        _join_to_texts(texts, shared_segments), window_bytes, n_shards
    )

    grouped_runs = _find_repeated_windows(segments, window_bytes, n_shards).groupBy(
        *_ROW_KEY
    )
    doc_runs = grouped_runs.agg(
        sort_array(collect_set(struct("start", "end"))).alias("runs")
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    with_spans = _join_to_texts(
        texts, doc_runs.select(*_ROW_KEY, _merge_ranges(col("runs")).alias("spans"))
    )
    return with_spans.withColumn("spans", coalesce("spans", empty_spans)).select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        evaluate_once(col("data"), partial(_remove_spans, col("spans"))).alias("kept"),
    )


def _join_to_texts(texts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join annotations to the texts. Both joins use this helper so that Spark reuses the shuffle of the texts."""
    renamed = annotations.withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"}
    )
    return texts.join(
        renamed, expr("doc_id <=> found_id AND version = found_version"), "left"
    )


def _find_shared_segments(
    texts: DataFrame, window_bytes: int, segments_per_anchor: int
) -> DataFrame:
    """Collect each row's segments whose anchor occurs more than once, along with their shard ``key``."""
    segment_udf = make_arrow_udf(
        partial(stretches, window_bytes), SEGMENTS_SCHEMA, _ANCHOR_SLICE_BYTES
    )
    segments = texts.select(*_ROW_KEY, segment_udf("data").alias("stretches")).select(
        *_ROW_KEY, inline_outer("stretches")
    )
    # Count a segment twice if its anchor repeats within it, since it may contain duplicate windows on its own.
    anchor_counts = (
        segments.groupBy("anchor")
        .agg(F.sum(1 + col("periodic").cast("int")).alias("uses"))
        .filter("uses > 1")
    )
    n_salts = ceil(col("uses") / segments_per_anchor)
    shard_key = F.hash("anchor", pmod(xxhash64(*_ROW_KEY, "start"), n_salts))
    segment = struct(
        "start", "windows", shard_key.alias("key"), (n_salts > 1).alias("spread")
    )
    by_row = skew_join(segments, anchor_counts, "anchor").groupBy(*_ROW_KEY)
    collected = by_row.agg(
        collect_set(segment).alias("stretches"), count("*").alias("uses")
    )
    return collected.select(
        *_ROW_KEY, "stretches", (col("uses") / size("stretches")).alias("copies")
    )


def _extract_segments(texts: DataFrame, window_bytes: int, n_shards: int) -> DataFrame:
    def extract(data: Column, segment: Column) -> Column:
        return struct(
            pmod(segment["key"], lit(n_shards)).alias("bucket"),
            segment["start"].alias("start"),
            segment["spread"].alias("spread"),
            substring(
                data, segment["start"] + 1, segment["windows"] + window_bytes - 1
            ).alias("piece"),
        )

    segments = evaluate_once(
        col("data"),
        lambda data: transform("stretches", lambda segment: extract(data, segment)),
    )
    return texts.select(*_ROW_KEY, inline(segments))


def _find_repeated_windows(
    segments: DataFrame, window_bytes: int, n_shards: int
) -> DataFrame:
    """Return the byte ranges covered by runs of repeated windows. Each window belongs to at most one run.

    For a salted anchor, each shard also emits one occurrence of every distinct window with its 128-bit digest,
    using an empty range if the window is already known to repeat within the shard. The cross-shard comparison
    therefore needs at most one row per window per shard, however frequent the window is.
    """
    schema = f"doc_id {dict(segments.dtypes)['doc_id']}, version long, start int, end int, digest binary"
    ranges = apply_per_bucket(
        segments, n_shards, partial(_search_shard, window_bytes), schema
    )
    is_confirmed = col("digest").isNull()
    digest_count = count("*").over(
        Window.partitionBy("digest", when(is_confirmed, xxhash64(*_ROW_KEY, "start")))
    )
    return ranges.withColumn("repeated", is_confirmed | (digest_count > 1)).filter(
        "repeated AND end > start"
    )


def _search_shard(window_bytes: int, shard: pa.Table) -> pa.Table:
    """Find repeats by suffix-sorting a shard's distinct segments. All windows of a duplicate segment are repeats."""
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    doc_offsets = shard["start"].to_numpy()
    row_keys = shard.select(_ROW_KEY)
    text, offsets = get_bytes_and_offsets(encoded.dictionary)
    lengths = np.diff(offsets)

    is_repeated, is_first = np.zeros((2, len(text) + 1), bool)
    in_duplicate_segment = np.repeat(np.bincount(segment_ids) > 1, lengths)
    all_suffixes = expand_ranges(offsets[:-1], lengths - window_bytes + 1)
    for suffixes, is_group_start in SuffixSorter(text, window_bytes).sorted_buckets(
        all_suffixes
    ):
        is_repeated[suffixes] = in_duplicate_segment[suffixes] | ~(
            is_group_start & np.roll(is_group_start, -1)
        )
        is_first[suffixes] = is_group_start

    def build_ranges(
        row_idx: np.ndarray, start: np.ndarray, end: np.ndarray, digests: pa.Array
    ) -> pa.Table:
        shift = doc_offsets[row_idx] - offsets[segment_ids[row_idx]]
        start = (start + shift).astype(np.int32)
        end = (end + shift).astype(np.int32)
        return pa.table(
            [*row_keys.take(row_idx).columns, start, end, digests],
            [*_ROW_KEY, "start", "end", "digest"],
        )

    run_start, run_end = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    first_run = np.searchsorted(run_start, offsets)
    n_runs = np.diff(first_run)[segment_ids]
    run_idx, row_idx = expand_ranges(first_run[segment_ids], n_runs), np.repeat(
        np.arange(len(shard)), n_runs
    )
    confirmed = build_ranges(
        row_idx,
        run_start[run_idx],
        run_end[run_idx] + window_bytes - 1,
        pa.nulls(len(run_idx), pa.binary()),
    )

    segment_rows = np.unique(segment_ids, return_index=True)[1]
    window_starts = np.flatnonzero(
        is_first[:-1] & np.repeat(shard["spread"].to_numpy()[segment_rows], lengths)
    )
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(text[i : i + window_bytes])
            for i in window_starts.tolist()
        ],
        pa.binary(),
    )
    row_idx = segment_rows[np.searchsorted(offsets, window_starts, side="right") - 1]
    window_ends = np.where(
        is_repeated[window_starts], window_starts, window_starts + window_bytes
    )
    return pa.concat_tables(
        [confirmed, build_ranges(row_idx, window_starts, window_ends, digests)]
    )


def _merge_ranges(runs: Column) -> Column:
    """Merge adjacent or overlapping ranges. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run["start"] > get(runs, i - 1)["end"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == size(runs) - 1) | (run["end"] < get(runs, i + 1)["start"]),
    )
    return zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
