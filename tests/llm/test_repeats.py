"""Test suffix sorting and repeated substring removal against brute-force references."""

import re
from collections import Counter

import numpy as np
import pytest

from earshot.llm.repeats import ShardSettings, remove_repeats
from earshot.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import make_documents_df, replace_words, prose

PASSAGE = prose("passage", 70)
LONG = prose("long", 30_000)
DIGITS = "".join(map(str, range(1000, 1200)))
TEXTS = [
    None,
    "",
    "short",
    "short",
    f"<{DIGITS[:200]}>",
    f"[{DIGITS[:200]}]",
    f"<{DIGITS[300:499]}>",
    f"[{DIGITS[300:499]}]",
    DIGITS[500:620],
    DIGITS[620:740],
    DIGITS[500:740],
    "a" * 200,
    "b" * 201,
    "c" * 3000,
    "é😀x" * 300,
    f"é{prose('cut character')}é",
    f"©{prose('cut character')}è",
    f"{prose('twice')} {prose('between')} {prose('twice')}",
    f"{LONG} {PASSAGE}",
    replace_words(LONG[:5000], 100, 120, 400),
    *(f"{prose(n, 40)} {PASSAGE[n:]} {prose(-n, 40)}" for n in range(1, 25)),
    *[prose("copied")] * 20,
]
ROWS = [
    *enumerate(TEXTS),
    (99, prose(99)),
    (99, prose(99)),
    (99, prose(98)),
    (None, PASSAGE),
    (None, prose(97)),
]


def reference_remove_repeats(rows, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + width]
        for _, data in encoded_docs
        for i in range(len(data) - width + 1)
    )
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def test_cover_is_a_valid_difference_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [32, 33, 47, 100, 200])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = np.random.default_rng(depth)
    text = np.tile(rng.choice(np.array([0, 1, 255], np.uint8), 157), 20)
    text[rng.integers(len(text), size=12)] = 7
    text = np.concatenate((text, np.zeros(300, np.uint8), text[:400]))
    starts = np.arange(len(text) - depth + 1)
    buckets = list(
        SuffixSorter(text, depth).sorted_buckets(starts, bucket_suffixes=300)
    )
    suffix_array, is_new_prefix = map(np.concatenate, zip(*buckets))
    prefixes = [text[start : start + depth].tobytes() for start in suffix_array]
    assert (
        len(buckets) > 5
        and sorted(suffix_array) == list(starts)
        and prefixes == sorted(prefixes)
    )
    assert list(is_new_prefix) == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(
    ("width", "shards"),
    [(200, ShardSettings()), (200, ShardSettings(60, 2)), (33, ShardSettings(500, 5))],
)
def test_remove_repeats_matches_reference(spark, width, shards):
    result_rows = remove_repeats(
        make_documents_df(spark, ROWS), width, shards
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(ROWS, width))


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    assert tuple(remove_repeats(make_documents_df(spark, [(1, None)])).first()) == (
        1,
        0,
        [],
        b"",
    )
