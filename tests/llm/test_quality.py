"""Test quality metrics against a reference implementation, and the isolation forest on held-out low-quality text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.isolation_forest import fit_isolation_forest
from earshot.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpus import make_documents_df, prose, split, table, random_words

FIVE_WORDS = "one two three four five"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "no break here \x1c é😀 #*$%&|<>",
    "a\n\na\n \n \na\r\nb\na",
    "x x x x x x",
    prose("nine", 9),
    prose("ten", 10),
    f"{FIVE_WORDS} {prose('at the limit', 40)} {FIVE_WORDS}",
    f"{FIVE_WORDS} {prose('over the limit', 39)} {FIVE_WORDS}",
    f"{FIVE_WORDS} {FIVE_WORDS.upper()}",
    prose("long", 400_000),
]
# Generators of synthetic, deliberately corrupted text.
JUNK_GENERATORS = (
    lambda seed: " | ".join(random_words(seed, 60)),
    lambda seed: " ".join(f"{word}###" for word in random_words(seed, 60)),
    lambda seed: " ".join(f"{word.upper()}!!" for word in random_words(seed, 60)),
)
GOOD_DOCS = {n: prose(n, 40 + n) for n in range(100, 300)}
BAD_DOCS = {n: JUNK_GENERATORS[n % 3](n) for n in range(300, 342)}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *GOOD_DOCS.items(),
    *BAD_DOCS.items(),
    (100, GOOD_DOCS[100]),
    (None, GOOD_DOCS[101]),
]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def reference_quality_metrics(text):
    words = split(text)
    ngram_counts = Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))
    repeated_positions = {
        n + k
        for n in range(len(words) - 4)
        if ngram_counts[tuple(words[n : n + 5])] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def even_labels(spark):
    return make_labels_df(
        spark,
        [
            *((n, int(n in GOOD_DOCS)) for n in range(100, 342, 2)),
            (101, None),
            (None, 0),
            (300, 1),
        ],
    )


@pytest.fixture(scope="module")
def judged(spark, even_labels):
    return evaluate_quality(make_documents_df(spark, ROWS), even_labels).collect()


def test_metrics_match_reference_implementation(judged):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = [tuple(row[name] for name in columns) for row in judged]
    assert Counter(actual) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in ROWS
    )
    assert not any(row.kept for row in judged if row.base_failed)


def test_isolation_forest_generalizes_to_unlabeled_documents(judged):
    assert {row.doc_id for row in judged if row.kept} & {*GOOD_DOCS, *BAD_DOCS} == set(
        GOOD_DOCS
    )
    assert not any(row.base_failed for row in judged if row.doc_id in BAD_DOCS)


def test_filter_matches_evaluation_and_preserves_columns(spark, even_labels, judged):
    docs_df = make_documents_df(spark, ROWS)
    filtered_df = filter_by_quality(docs_df, even_labels)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in judged if row.kept
    )


def test_only_fixed_thresholds_apply_without_labels(spark):
    evaluated_df = evaluate_quality(
        make_documents_df(spark, [(1, BAD_DOCS[300]), (2, "short")]),
        make_labels_df(spark, []),
    )
    assert {row.doc_id: row.kept for row in evaluated_df.collect()} == {
        1: True,
        2: False,
    }


def test_handles_empty_input(spark, even_labels):
    assert evaluate_quality(make_documents_df(spark, []), even_labels).collect() == []


def test_detects_outlier_in_feature_constant_during_training():
    features = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.5, 500), np.zeros(500)]
    )
    inlier_score, outlier_score = fit_isolation_forest(
        features, 50, 256, 16, seed=0
    ).anomaly(np.array([[0.45, 0.0], [0.45, 0.6]]))
    assert outlier_score > inlier_score + 0.15
