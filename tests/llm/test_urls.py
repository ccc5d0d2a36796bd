"""Test URL rules on hand-written cases and the tree model on held-out URLs. All hosts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

from earshot.llm.queries import URL_RULES
from earshot.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    label_by_lists,
    train_url_model,
)
from tests.llm.corpus import table, with_conflicting_columns, random_words

URL_RULE_CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/es/1": ("", "", None, ALLOW),
    "https://WWW.Example.ORG/es/1?x=/y#z": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", BLOCK),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org?next=http://a.com/de/": ("example.org", "", None, ALLOW),
    "http://É.com/de/#/fr/": ("É.com", "/de/", "com/de/", BLOCK),
    "://com/fr/\nx": ("com", "/fr/\nx", "com/fr/", ALLOW),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
    "http://a.net/b/": ("a.net", "/b/", "net/b/", BLOCK),
    f"http://a.org/{'x' * 200_000}": ("a.org", f"/{'x' * 200_000}", "org/", ALLOW),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string())
    )


def make_labels_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def made_up_url(n):
    rng, (site, page) = random.Random(n), random_words(n, 2)
    if n % 4 == 0:
        return (
            f"http://{rng.getrandbits(48):x}-{site}.com/{rng.getrandbits(40)}?a=1&b=2&c={n}",
            True,
        )
    return (
        f"https://www.{site}.{('spamtld', 'com', 'net')[n % 4 - 1]}/{page}",
        n % 4 == 1,
    )


def test_longest_matching_rule_applies_and_block_wins_ties(spark):
    rules = [*URL_RULES, Rule(ALLOW, "a.net"), Rule(BLOCK, "net", "/b/")]
    untrained_model = train_url_model(make_labels_df(spark, []))
    rows = [*enumerate(URL_RULE_CASES), *enumerate(URL_RULE_CASES), (None, "")]
    classified_rows = filter_urls(
        make_pages_df(spark, rows), rules, untrained_model
    ).collect()
    assert Counter(row[:5] for row in classified_rows) == Counter(
        (page_id, *URL_RULE_CASES[url]) for page_id, url in rows
    )
    assert filter_urls(make_pages_df(spark, []), rules, untrained_model).collect() == []


def test_model_classifies_held_out_urls_by_lexical_features_and_suffix_without_python_udfs(
    spark,
):
    training_rows = [
        *map(made_up_url, range(600)),
        (None, True),
        ("http://a.com/", None),
    ]
    model = train_url_model(make_labels_df(spark, training_rows), max_training_rows=400)
    held_out = {n: made_up_url(n) for n in range(600, 800)}
    classified_df = filter_urls(
        make_pages_df(spark, [(n, url) for n, (url, _) in held_out.items()]), [], model
    )
    assert (
        sum(
            (row.verdict == BLOCK) == held_out[row.page_id][1]
            for row in classified_df.collect()
        )
        >= 196
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_label_by_lists_prioritizes_rules_over_keywords(spark):
    expected = {
        "http://casino.org/": False,
        "http://my-casino.net/": True,
        "http://alphabet.net/casino": False,
    }
    assert (
        dict(
            label_by_lists(
                make_pages_df(spark, enumerate(expected)), URL_RULES
            ).collect()
        )
        == expected
    )
