"""Test token budgets against hand-computed values, and sampling against a full sort of each leaf."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from earshot.llm.frames import uniform
from earshot.llm.mixing import (
    MixtureLevel,
    Mixture,
    compute_leaf_budgets,
    sample_mixture,
    word_count,
)
from tests.llm.corpus import table, with_conflicting_columns

LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source"),
)
SOURCE_SIZES = {
    ("web", "en", "big"): 1000,
    ("web", "en", "small"): 10,
    ("web", "de", "only"): 1000,
    ("books", "en", "shelf"): 1000,
    ("spam", "en", "farm"): 1000,
}


def make_corpus_df(spark, rows):
    str_type = pa.string()
    return with_conflicting_columns(
        table(
            spark,
            rows,
            doc_id=pa.int64(),
            domain=str_type,
            lang=str_type,
            source=str_type,
            text=str_type,
        )
    )


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        # "small" is 130 tokens short of its 150. Its sibling covers the shortfall, and no other node is affected.
        (800, [280, 20, 300, 200, 0]),
        # German is 10 tokens short of 2010. They are reallocated to English in the same domain, not to books.
        (5360, [2000, 20, 2000, 1340, 0]),
        # The whole web domain is 180 tokens short of 4200. Only then does books exceed its 25% share.
        (5600, [2000, 20, 2000, 1580, 0]),
        (10**9, [2000, 20, 2000, 2000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    docs_df = make_corpus_df(
        spark,
        [
            (n, *leaf, "w " * n_tokens)
            for n, (leaf, n_tokens) in enumerate(SOURCE_SIZES.items())
        ],
    )
    budgets = compute_leaf_budgets(
        docs_df, Mixture(LEVELS, total), word_count()
    ).collect()
    assert {tuple(row.leaf): row.budget for row in budgets} == dict(
        zip(SOURCE_SIZES, expected)
    )


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    leaves = [("web", "en", "hot")] * 6 + [
        ("web", None, None),
        ("books", "de", "rare"),
        ("spam", "en", "farm"),
    ]
    rows = [(n, *leaves[n % 9], "w " * (1 + n % 13)) for n in range(300)]
    rows += [
        rows[0],
        (None, *leaves[0], "a b"),
        (300, *leaves[0], None),
        (301, *leaves[0], ""),
    ]
    rows += [(302, None, "en", "long", "w " * 200_000)]
    docs_df = make_corpus_df(spark, rows)
    mixture = Mixture(LEVELS, total_tokens=2001, max_epochs=2.5, seed=7)

    budgets = compute_leaf_budgets(docs_df, mixture, word_count()).collect()
    sort_keys = array(
        *(uniform(lit(7), lit(epoch).cast("long"), "doc_id") for epoch in range(3))
    )
    sort_keys_by_doc = dict(docs_df.select("doc_id", sort_keys).collect())
    expected = Counter()
    for leaf, _, remaining_budget in budgets:
        row_counts = Counter(row for row in rows if list(row[1:4]) == leaf and row[4])
        for epoch in range(3):
            for row, n_copies in sorted(
                row_counts.items(), key=lambda item: sort_keys_by_doc[item[0][0]][epoch]
            ):
                n_tokens = n_copies * len(row[4].split())
                expected[row[0], epoch] = (
                    n_copies if n_tokens / 2 <= remaining_budget else 0
                )
                remaining_budget -= n_tokens

    sampled = sample_mixture(docs_df, mixture, word_count()).collect()
    assert sum(row.budget for row in budgets) == 2001
    assert Counter((row.doc_id, row.epoch) for row in sampled) == +expected
    assert {row.epoch for row in sampled} == {0, 1, 2} and {
        row.leaf for row in sampled
    } == {"extra"}


def test_handles_empty_input(spark):
    assert (
        sample_mixture(
            make_corpus_df(spark, []), Mixture(LEVELS), word_count()
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture([MixtureLevel("source", {"a": -1})])
