"""URL filtering with allow and block rules, falling back to gradient-boosted trees over URL features.

Parsing, rule matching, feature extraction and inference all use built-in column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from earshot.execution import materialize
from earshot.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from earshot.llm.frames import safe_ratio, sample_training_rows, text_or_empty
from earshot.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, pharmacy spam, adult content, advertising and piracy.
ABUSE_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "slots",
    "pills",
    "viagra",
    "pharma",
    "adult",
    "porn",
    "xxx",
    "ads",
    "adserver",
    "spam",
    "warez",
    "torrent",
)
SUFFIX_LABELS = {"top_level": 1, "domain": 2}
PRIOR_ROWS = 20
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, labelled URL counts per host suffix, and the overall block rate."""

    trees: BoostedTrees
    suffix_counts: DataFrame
    blocked_share: float


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, ``rule`` is
    null and the model's prediction is used. A null URL, or one without ``://``, has an empty host and path.
    URLs are never truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input gives empty output.
    """
    featurized = _with_features(
        _parse_urls(pages, "page_id"), model.suffix_counts, model.blocked_share, lit(-1)
    )
    scored = featurized.select(
        "page_id",
        "host",
        "path",
        _match_rule(rules).alias("fit"),
        model.trees.probability(_feature_names()).alias("block_probability"),
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_probability"
    )


def label_by_lists(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Derive ``blocked`` for each ``url`` of an unreviewed crawl from the rules, falling back to host keywords."""
    has_abuse_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(abuse_words)).cast("array<string>")
    )
    blocked = coalesce(_match_rule(rules)["verdict"] == BLOCK, has_abuse_word)
    return _parse_urls(pages).select("url", blocked.alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingSettings = BoostingSettings(),
    seed: int = 0,
) -> UrlModel:
    """Train a model on ``url`` and ``blocked``, ignoring rows with a null. With no rows, the model blocks nothing.

    Suffix statistics use all rows, while the trees are fitted on at most ``max_training_rows`` distinct rows.
    Rows are split into two folds, and block rates are computed out-of-fold to prevent target leakage.
    """
    parsed = _parse_urls(
        labelled.dropna(subset=["url", "blocked"]), col("blocked").cast("int")
    )
    examples = materialize(parsed.withColumn("half", pmod(xxhash64("url"), lit(2))))

    def sum_by_fold(value: Column) -> Column:
        return array(
            *(F.sum(when(col("half") == fold, value).otherwise(0)) for fold in (0, 1))
        )

    suffix = explode(array_distinct(array(*SUFFIX_LABELS))).alias("suffix")
    suffix_counts = materialize(
        examples.select(suffix, "half", "blocked")
        .groupBy("suffix")
        .agg(
            sum_by_fold(lit(1)).alias("suffix_urls"),
            sum_by_fold(col("blocked")).alias("suffix_blocked"),
        )
    )
    blocked_share = examples.agg(avg("blocked")).first()[0] or 0.0

    sample = sample_training_rows(examples, max_training_rows, seed)
    featurized = _with_features(sample, suffix_counts, blocked_share, col("half"))
    columns = ["blocked", *_feature_names()]
    matrix = np.array(sorted(featurized.select(*columns).collect()), float).reshape(
        -1, len(columns)
    )
    return UrlModel(
        fit_trees(matrix[:, 1:], matrix[:, 0], boosting), suffix_counts, blocked_share
    )


def _parse_urls(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    parsed = df.select(
        *extra_cols,
        text_or_empty("url").alias("url"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    return parsed.withColumns(
        {
            name: substring_index("host", ".", -depth)
            for name, depth in SUFFIX_LABELS.items()
        }
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    def apply_rule(rule: Rule) -> Column:
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return coalesce(
        *map(apply_rule, ranked),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _lexical_features() -> dict[str, Column]:
    def count_matches(column: Column | str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": safe_ratio(count_matches("url", "[0-9]"), length("url")),
        "host_digit_ratio": safe_ratio(count_matches("host", "[0-9]"), length("host")),
        "url_entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": count_matches(query, "[^&;]+"),
        "query_length": length(query),
        "extension_length": length(
            regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }


def _feature_names() -> list[str]:
    return [
        *_lexical_features(),
        *(
            f"{name}_{stat}"
            for name in SUFFIX_LABELS
            for stat in ("urls", "block_rate")
        ),
    ]


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_character(acc: Column, character: Column) -> Column:
        probability = 1 - safe_ratio(length(replace(text, character)), length(text))
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_character)


def _with_features(
    parsed: DataFrame,
    suffix_counts: DataFrame,
    blocked_share: float,
    holdout_fold: Column,
) -> DataFrame:
    def sum_folds(counts_col: str, excluded_fold: Column) -> Column:
        return sum(
            coalesce(when(excluded_fold != fold, col(counts_col)[fold]), lit(0))
            for fold in (0, 1)
        )

    url_count = sum_folds("suffix_urls", lit(-1))
    smoothed_blocked = (
        sum_folds("suffix_blocked", holdout_fold) + PRIOR_ROWS * blocked_share
    )
    block_rate = smoothed_blocked / (
        sum_folds("suffix_urls", holdout_fold) + PRIOR_ROWS
    )
    for name in SUFFIX_LABELS:
        parsed = (
            skew_join(
                parsed, suffix_counts.withColumnRenamed("suffix", name), name, "left"
            )
            .withColumns({f"{name}_urls": url_count, f"{name}_block_rate": block_rate})
            .drop("suffix_urls", "suffix_blocked")
        )
    return parsed.withColumns(_lexical_features())
