"""Near-duplicate candidate generation using prefix filtering, with no false negatives.

With shingles sorted by ascending frequency, two sets with Jaccard similarity t must share a shingle within
their prefixes of length ``size - ceil(t * size) + 1`` (Chaudhuri, Ganti and Kaushik, 2006). Most documents have
only unique shingles in their prefix. The rest are candidates, and only their shared shingles are needed.

Postings are shuffled as packed arrays, one row per input batch and bucket, to avoid per-row overhead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from earshot.execution import materialize
from earshot.llm.batches import (
    list_array,
    is_run_start,
    apply_per_bucket,
    run_starts,
    splitmix64,
    iter_slices,
    struct_array,
)
from earshot.llm.frames import get_shuffle_partitions
from earshot.llm.words import shingle_sets
from earshot.operators.joins import union_by_name

_SHINGLE_STATS_SCHEMA = (
    "sizes array<struct<doc_id: long, n_shingles: long>>, "
    "frequent array<struct<shingle: long, holders: long, block: long>>"
)
_POSTINGS_SCHEMA = "bucket long, doc_id array<long>, shingle array<long>"
_SHARED_POSTINGS_SCHEMA = f"{_POSTINGS_SCHEMA}, holders array<long>, block array<long>"
_SIZES_SCHEMA = "bucket long, sized_id array<long>, size array<long>"
_CANDIDATES_SCHEMA = "doc_id long, size long, tokens array<long>, blocks array<long>"
_MIN_SLICE_FREQUENCY = 3


@dataclass(frozen=True)
class BucketSettings:
    """Settings for partitioning shingles across tasks. None of them affect the results.

    Each bucket holds about ``postings`` shingle occurrences. Up to ``max_hot_shingles`` shingles with a document
    frequency of at least ``hot_holders`` are counted up front and then spread across all buckets to avoid skew.
    """

    postings: int = 1_500_000
    hot_holders: int = 500
    max_hot_shingles: int = 100_000


def compute_sizes_and_candidates(
    texts: DataFrame, shingle_words: int, min_percent: int, settings: BucketSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` per document and the candidates for :mod:`tiles`, given ``doc_id`` and ``text``."""
    stats = materialize(
        texts.mapInArrow(
            partial(_compute_shingle_stats, shingle_words), _SHINGLE_STATS_SCHEMA
        )
    )
    sizes = stats.select(inline("sizes"))
    n_postings = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(n_postings / settings.postings)
    )
    hot = _collect_hot_shingles(stats.select(inline("frequent")), settings)

    by_shingle = texts.mapInArrow(
        partial(_emit_postings, shingle_words, n_buckets, hot), _POSTINGS_SCHEMA
    )
    shared = apply_per_bucket(
        by_shingle,
        n_buckets,
        partial(_filter_shared_postings, n_buckets, hot),
        _SHARED_POSTINGS_SCHEMA,
    )
    by_document = union_by_name(
        [shared, sizes.mapInArrow(partial(_emit_sizes, n_buckets), _SIZES_SCHEMA)]
    )
    candidates = apply_per_bucket(
        by_document, n_buckets, partial(_candidates, min_percent), _CANDIDATES_SCHEMA
    )
    return sizes.distinct(), materialize(candidates)


def _collect_hot_shingles(frequent: DataFrame, settings: BucketSettings) -> np.ndarray:
    """Return a three-row array: hot shingles in ascending order, their document frequencies and their block IDs."""
    totals = frequent.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("block")
    )
    hot_shingles = totals.filter(col("holders") >= settings.hot_holders).orderBy(
        desc("holders"), "shingle"
    )
    return (
        np.array(
            sorted(hot_shingles.limit(settings.max_hot_shingles).collect()), np.int64
        )
        .reshape(-1, 3)
        .T
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch["doc_id"][row_slice].to_numpy(), *shingle_sets(
                batch["text"][row_slice], width
            )


def _compute_block_ids(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each posting list's min and max document ID, so near duplicates map many shingles to few blocks."""
    min_ids = np.minimum.reduceat(doc_ids, starts)
    max_ids = np.maximum.reduceat(doc_ids, starts)
    return splitmix64(splitmix64(min_ids) + splitmix64(~max_ids)).view(np.int64)


def _find_frequent_positions(shingles: np.ndarray, min_count: int) -> np.ndarray:
    """Return the positions of shingles that occur at least ``min_count`` times, grouped by shingle."""
    order = np.argsort(shingles)
    counts = np.diff(run_starts(shingles[order]), append=len(order))
    return order[np.repeat(counts >= min_count, counts)]


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sizes, shingles in _iter_shingle_sets(batches, width):
        positions = _find_frequent_positions(shingles, _MIN_SLICE_FREQUENCY)
        starts = run_starts(shingles[positions])
        frequent = struct_array(
            shingle=shingles[positions[starts]],
            holders=np.diff(starts, append=len(positions)),
            block=_compute_block_ids(np.repeat(doc_ids, sizes)[positions], starts),
        )
        columns = [
            list_array([len(rows)], rows)
            for rows in (struct_array(doc_id=doc_ids, n_shingles=sizes), frequent)
        ]
        yield pa.record_batch(columns, ["sizes", "frequent"])


def _pack_buckets(
    keys: np.ndarray, n_buckets: int, **fields: np.ndarray
) -> pa.RecordBatch:
    bucket = (keys.view(np.uint64) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts = run_starts(bucket[order])
    columns = [
        list_array(np.diff(starts, append=len(order)), values[order])
        for values in fields.values()
    ]
    return pa.record_batch(
        [bucket[order[starts]].astype(np.int64), *columns], ["bucket", *fields]
    )


def _unpack_buckets(parcels: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: parcels[name].combine_chunks().flatten().to_numpy()
        for name in parcels.column_names[1:]
    }


def _is_hot(shingles: np.ndarray, hot: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(shingles, pa.array(hot[0])))


def _emit_postings(
    width: int, n_buckets: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sizes, shingles in _iter_shingle_sets(batches, width):
        keys = np.where(
            _is_hot(shingles, hot),
            np.repeat(splitmix64(doc_ids).view(np.int64), sizes),
            shingles,
        )
        yield _pack_buckets(
            keys, n_buckets, doc_id=np.repeat(doc_ids, sizes), shingle=shingles
        )


def _emit_sizes(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield _pack_buckets(
            splitmix64(doc_ids),
            n_buckets,
            sized_id=doc_ids,
            size=batch["n_shingles"].to_numpy(),
        )


def _filter_shared_postings(
    n_buckets: int, hot: np.ndarray, parcels: pa.Table
) -> pa.Table:
    """Keep the postings of shared shingles, add their document frequency and block ID, and rebucket by document."""
    postings = _unpack_buckets(parcels)
    shingles = postings["shingle"]
    doc_ids = postings["doc_id"]
    doc_freq, block = np.zeros((2, len(shingles)), np.int64)
    shared = _find_frequent_positions(shingles, 2)
    starts = run_starts(shingles[shared])
    counts = np.diff(starts, append=len(shared))
    doc_freq[shared], block[shared] = np.repeat(counts, counts), np.repeat(
        _compute_block_ids(doc_ids[shared], starts), counts
    )
    is_hot = _is_hot(shingles, hot)
    doc_freq[is_hot], block[is_hot] = hot[1:, np.searchsorted(hot[0], shingles[is_hot])]

    filtered = {
        name: values[doc_freq > 0]
        for name, values in (postings | {"holders": doc_freq, "block": block}).items()
    }
    return pa.Table.from_batches(
        [_pack_buckets(splitmix64(filtered["doc_id"]), n_buckets, **filtered)]
    )


def _candidates(min_percent: int, parcels: pa.Table) -> pa.Table:
    """Return the documents with shared shingles in their prefix, along with the block IDs of those shingles."""
    postings = _unpack_buckets(parcels)
    order = np.lexsort((postings["shingle"], postings["holders"], postings["doc_id"]))
    order = order[is_run_start(postings["doc_id"][order], postings["shingle"][order])]
    starts = run_starts(postings["doc_id"][order])
    doc_ids = postings["doc_id"][order[starts]]
    n_shared = np.diff(starts, append=len(order))
    sizes = postings["size"][
        pc.index_in(doc_ids, pa.array(postings["sized_id"])).to_numpy()
    ]
    n_shared_in_prefix = n_shared - (sizes * min_percent + 99) // 100 + 1

    is_candidate = n_shared_in_prefix > 0
    blocks = [
        np.unique(postings["block"][order[start : start + n]])
        for start, n in zip(starts[is_candidate], n_shared_in_prefix[is_candidate])
    ]
    tokens = list_array(
        n_shared[is_candidate],
        postings["shingle"][order[np.repeat(is_candidate, n_shared)]],
    )
    columns = [
        doc_ids[is_candidate],
        sizes[is_candidate],
        tokens,
        pa.array(blocks, pa.list_(pa.int64())),
    ]
    return pa.table(columns, ["doc_id", "size", "tokens", "blocks"])
