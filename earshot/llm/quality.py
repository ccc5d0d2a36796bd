"""Document quality filtering: two fixed base rules, followed by an isolation forest over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from earshot.execution import materialize
from earshot.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    is_run_start,
    expand_ranges,
    splitmix64,
    struct_array,
)
from earshot.llm.frames import sample_training_rows, text_or_empty
from earshot.llm.isolation_forest import IsolationForest, fit_isolation_forest
from earshot.llm.words import Words, split_lines, split_words
from earshot.operators.joins import skew_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SCORE_STEPS = 1000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_symbol_words",
    "n_letterless_words",
    "n_echoed_words",
)
_STATISTICS_TYPE = "struct<" + ", ".join(f"{name}: long" for name in STATISTICS) + ">"
# Model features: each statistic is divided by the one that bounds it, so length alone is not scored as anomalous.
RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_symbol_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_echoed_words", "n_words"),
)


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings. Training uses at most ``trees * rows_per_tree`` rows labeled good.

    The threshold is tuned on the full labeled set. ``false_reject_cost`` is the cost of rejecting a good document
    relative to accepting a bad one.
    """

    trees: int = 64
    rows_per_tree: int = 256
    max_depth: int = 16
    false_reject_cost: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and the anomaly score threshold above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def anomaly(self, statistics: Column) -> Column:
        """Return the anomaly score for a struct from :func:`compute_rule_statistics`."""
        return make_arrow_udf(self._anomalies, "double")(statistics)

    def keeps(self, statistics: Column, anomaly_score: Column) -> Column:
        """Return whether a document passes both the base rules and the anomaly threshold."""
        return ~fails_base_rules(statistics) & (anomaly_score <= self.threshold)

    def keeps_text(self, text: Column | str) -> Column:
        """Evaluate :meth:`keeps` on raw text. Uses a single UDF, since two would each need a Python worker."""

        def score_batch(texts: pa.Array) -> pa.Array:
            statistics = _compute_batch_statistics(texts)
            return struct_array(
                statistics=statistics, anomaly=self._anomalies(statistics)
            )

        scored = make_arrow_udf(
            score_batch, f"statistics {_STATISTICS_TYPE}, anomaly double"
        )(text_or_empty(text))
        return self.keeps(scored["statistics"], scored["anomaly"])

    def _anomalies(self, statistics: pa.StructArray) -> pa.Array:
        return pa.array(self.forest.anomaly(_compute_ratio_features(statistics)))


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return ``doc_id``, the :data:`STATISTICS`, ``base_failed``, ``kept`` and ``anomaly`` for every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Label rows containing a null are ignored, and
    the lowest label is used if a document has several. Unless both classes are present, only the base rules apply.

    Null texts are treated as empty and fail the base rules. Long texts are not truncated. Duplicate rows and rows
    with a null ID are evaluated normally. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    doc_statistics = materialize(_compute_doc_statistics(docs))
    model = _fit_quality_model(doc_statistics, labels, settings)
    statistics = col("statistics")
    return doc_statistics.withColumn("anomaly", model.anomaly(statistics)).select(
        "doc_id",
        "statistics.*",
        fails_base_rules(statistics).alias("base_failed"),
        model.keeps(statistics, col("anomaly")).alias("kept"),
        "anomaly",
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged. Computes statistics twice to avoid shuffling text."""
    return docs.filter(
        _fit_quality_model(_compute_doc_statistics(docs), labels, settings).keeps_text(
            "text"
        )
    )


def compute_rule_statistics(text: Column | str) -> Column:
    """Compute a struct of the :data:`STATISTICS` for a text, splitting words on ASCII whitespace.

    Symbols are ``#*$%&|<>``. A duplicate line is a non-blank line equal to an earlier line. ``n_repeat_words`` counts
    words in a 5-gram that occurs more than once in the text. ``n_echoed_words`` counts words equal to the previous word.
    """
    return make_arrow_udf(_compute_batch_statistics, _STATISTICS_TYPE)(
        text_or_empty(text)
    )


def fails_base_rules(statistics: Column) -> Column:
    """Return whether a document is too short or too repetitive, regardless of its anomaly score."""
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )


def _compute_doc_statistics(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", compute_rule_statistics("text").alias("statistics"))


def _fit_quality_model(
    doc_statistics: DataFrame, labels: DataFrame, settings: ForestSettings
) -> QualityModel:
    statistics = col("statistics")
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    labeled_docs = materialize(skew_join(doc_statistics, doc_labels, "doc_id")).filter(
        ~fails_base_rules(statistics)
    )

    good_docs = labeled_docs.filter("good").select("doc_id", "statistics")
    training_sample = sample_training_rows(
        good_docs, settings.trees * settings.rows_per_tree, settings.seed
    )
    features = _compute_ratio_features(
        training_sample.toArrow()["statistics"].combine_chunks()
    )
    forest = fit_isolation_forest(
        features,
        settings.trees,
        settings.rows_per_tree,
        settings.max_depth,
        settings.seed,
    )

    scored = labeled_docs.select(
        "good", QualityModel(forest, 1.0).anomaly(statistics).alias("anomaly")
    )
    return QualityModel(
        forest, _find_min_cost_threshold(scored, settings.false_reject_cost)
    )


def _compute_ratio_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )


def _find_min_cost_threshold(scored: DataFrame, false_reject_cost: float) -> float:
    """Find the minimum-cost threshold from a score histogram of all labeled rows, taking the middle one on ties."""
    score_bin = ceil(col("anomaly") * SCORE_STEPS)
    histogram = np.zeros((2, SCORE_STEPS + 1))
    for is_good, bin_idx, row_count in (
        scored.groupBy("good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_idx] = row_count
    false_accepts, true_accepts = histogram.cumsum(axis=1)
    if not false_accepts[-1] or not true_accepts[-1]:
        return 1.0
    cost = false_accepts + false_reject_cost * (true_accepts[-1] - true_accepts)
    min_cost_bins = np.flatnonzero(cost == cost.min())
    return float(min_cost_bins[len(min_cost_bins) // 2] / SCORE_STEPS)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(words.vocabulary, r"[#*$%&|<>]").to_numpy()
    non_letter_counts = pc.count_substring_regex(
        words.vocabulary, r"[^\pL\pM]"
    ).to_numpy()
    unique_line_indices = np.unique(
        lines.text_no * len(lines.vocabulary) + lines.ids, return_index=True
    )[1]
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(word_lengths),
        n_symbols=words.total(symbol_counts),
        n_dup_lines=lines.counts - lines.count_where(unique_line_indices),
        n_repeat_words=words.count_where(_in_repeated_window(words)),
        n_lines=lines.counts,
        n_capitals=words.total(pc.count_substring_regex(words.vocabulary, r"\p{Lu}")),
        n_non_letters=words.total(non_letter_counts),
        n_symbol_words=words.total(symbol_counts > 0),
        n_letterless_words=words.total(non_letter_counts == word_lengths),
        n_echoed_words=words.count_where(~is_run_start(words.text_no, words.ids)),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    ngram_starts = expand_ranges(lengths_to_offsets(words.counts)[:-1], ngram_counts)
    ngram_keys = words.window_hashes(REPEAT_WINDOW, ngram_counts) ^ np.repeat(
        splitmix64(np.arange(len(ngram_counts))), ngram_counts
    )
    sorted_keys = np.sort(ngram_keys)
    repeated_starts = ngram_starts[
        np.asarray(
            pc.is_in(ngram_keys, pa.array(sorted_keys[~is_run_start(sorted_keys)]))
        )
    ]
    in_repeated_ngram = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return in_repeated_ngram
