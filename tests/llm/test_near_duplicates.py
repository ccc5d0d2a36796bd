"""Test signature trees, the Jaccard join and MinHash against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from earshot.llm.jaccard_join import JaccardJoin
from earshot.llm.minhash import MinHasher
from earshot.llm.shared_shingles import BucketSettings
from earshot.llm.signature_tree import (
    UnionFind,
    TokenSet,
    build_trees,
    find_similar_pairs,
)
from earshot.llm.strips import StripSettings
from tests.llm.corpus import (
    brute_force_components,
    brute_force_similar_pairs,
    make_documents_df,
    replace_words,
    prose,
    shingles,
    random_words,
)

CHAIN = random_words("chain", 300)
PASSAGE = prose("passage", 60)
CROWD = prose("crowd", 60)
LONG = prose("long", 80_000)
TEXTS = [
    None,
    "",
    " \n",
    " \n",
    "One two",
    "one\tTWO ",
    "one two three",
    "É one",
    "é one",
    prose("border", 44),
    prose("border", 34),
    prose("below", 45),
    prose("below", 34),
    LONG,
    replace_words(LONG, 70_000),
    *(" ".join(CHAIN[start : start + 100]) for start in range(0, 200, 10)),
    *(f"{PASSAGE} {prose(n, n)}" for n in range(5, 35)),
    *(replace_words(CROWD, n, mark=n) for n in range(0, 60, 2)),
    *[prose("copied")] * 40,
    *map(prose, range(100, 120)),
]
CORPUS = dict(zip(random.Random(0).sample(range(-500, 500), len(TEXTS)), TEXTS))
ROWS = [*CORPUS.items(), *list(CORPUS.items())[4:12], (None, CROWD)]
# Limits low enough to trigger hot-shingle handling and split groups into many strips.
LOW_LIMIT_JOIN = JaccardJoin(
    buckets=BucketSettings(postings=40_000, hot_holders=10, max_hot_shingles=70),
    strips=StripSettings(sets=4),
)


def random_sets(seed):
    rng = random.Random(seed)
    token_lists = [sorted(rng.sample(range(14), rng.randint(6, 13))) for _ in range(70)]
    return [
        TokenSet(n, len(tokens) + rng.randint(0, 1), np.array(tokens))
        for n, tokens in enumerate(token_lists)
    ]


def brute_force_pairs(token_sets):
    overlaps = (
        (a, b, len({*a.tokens} & {*b.tokens})) for a, b in combinations(token_sets, 2)
    )
    return [
        (a.doc_id, b.doc_id)
        for a, b, overlap in overlaps
        if 100 * overlap >= 75 * (a.size + b.size - overlap)
    ]


def sorted_id_pairs(pairs):
    return sorted(
        tuple(sorted((left.doc_id, right.doc_id))) for left, right, _ in pairs
    )


@pytest.mark.parametrize("bits", [3, 8, 1024])
def test_traversal_finds_all_pairs_despite_signature_bit_collisions(bits):
    token_sets = random_sets(bits)
    (tree,) = build_trees(token_sets, max_bits=bits)
    assert sorted_id_pairs(find_similar_pairs(tree, tree, 75)) == brute_force_pairs(
        token_sets
    )
    cross_tree_pairs = find_similar_pairs(
        *build_trees(token_sets[:30], token_sets[30:], max_bits=bits), 75
    )
    assert sorted_id_pairs(cross_tree_pairs) == [
        (a, b) for a, b in brute_force_pairs(token_sets) if a < 30 <= b
    ]


def test_near_duplicate_cluster_emits_only_spanning_tree_edges():
    (tree,) = build_trees([TokenSet(n, 51, np.arange(50)) for n in range(1000)])
    union_find = UnionFind()
    assert len(list(find_similar_pairs(tree, tree, 75, union_find))) == 999
    assert {union_find.find(n) for n in range(1000)} == {0}


@pytest.mark.parametrize(
    "join", [JaccardJoin(), LOW_LIMIT_JOIN], ids=["roomy", "cramped"]
)
def test_components_match_brute_force(spark, join):
    expected = [
        (doc_id, len(shingles(CORPUS[doc_id])), component_id)
        for doc_id, component_id in brute_force_components(CORPUS).items()
    ]
    assert sorted(
        map(tuple, join.components(make_documents_df(spark, ROWS)).collect())
    ) == sorted(expected)


def test_long_chain_of_small_clusters_matches_brute_force(spark):
    words = random_words("ribbon", 1500)
    starts = random.Random(1).sample(range(1460), 300)
    overlapping_texts = {
        doc_id: " ".join(words[start : start + 40])
        for doc_id, start in enumerate(starts)
    }
    components_df = LOW_LIMIT_JOIN.components(
        make_documents_df(spark, overlapping_texts.items())
    ).select("doc_id", "component_id")
    assert dict(components_df.collect()) == brute_force_components(overlapping_texts)


def test_similar_pairs_and_membership_match_brute_force(spark):
    pairs_df, members_df = LOW_LIMIT_JOIN.links(make_documents_df(spark, ROWS))
    canonical_ids = {
        text or "": doc_id for doc_id, text in sorted(CORPUS.items(), reverse=True)
    }
    assert dict(members_df.collect()) == {
        doc_id: canonical_ids[text or ""] for doc_id, text in CORPUS.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: text for text, doc_id in canonical_ids.items()}
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (*pair, jaccard) for pair, jaccard in expected.items()
    ]


def test_deduplicate_keeps_one_row_per_component(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, CROWD),
            (1, CROWD),
            (1, CROWD),
            (3, None),
            (4, None),
            (5, "b"),
            (5, "a"),
            (None, "c"),
        ],
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (1, CROWD),
        (3, None),
        (4, None),
        (5, "a"),
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []
    assert MinHasher().near_duplicates(make_documents_df(spark, [])).collect() == []


def test_verified_minhash_lsh_components_match_brute_force(spark):
    assert dict(
        MinHasher().near_duplicates(make_documents_df(spark, ROWS)).collect()
    ) == brute_force_components(CORPUS)


def test_minhash_estimates_jaccard_similarity(spark):
    hasher, base = MinHasher(), prose("base", 400)
    texts = [
        base,
        base.replace(" ", "\n"),
        prose("other"),
        *(replace_words(base, *range(0, 400, n)) for n in (8, 15, 40)),
    ]
    similarity = hasher.likeness(col("own"), col("base"))
    signatures_df = make_documents_df(
        spark, enumerate([*texts, None, "", LONG])
    ).select(
        "doc_id",
        hasher.fingerprint("text").alias("own"),
        hasher.fingerprint(lit(base)).alias("base"),
    )
    rows = sorted(
        signatures_df.select("doc_id", "own", similarity.alias("likeness")).collect()
    )
    exact_jaccard = [
        len(shingles(base) & shingles(text)) / len(shingles(base) | shingles(text))
        for text in texts
    ]
    assert [row.likeness for row in rows[:3]] == [1, 1, 0]
    assert [row.likeness for row in rows[:6]] == pytest.approx(exact_jaccard, abs=0.13)
    assert rows[6].own == rows[7].own and {len(row.own) for row in rows} == {500}
