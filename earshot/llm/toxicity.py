"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from earshot.execution import materialize
from earshot.llm.batches import make_arrow_udf, is_run_start, iter_slices, struct_array
from earshot.llm.boosting import (
    BoostedTrees,
    BoostingSettings,
    Calibration,
    fit_isotonic,
    fit_trees,
)
from earshot.llm.frames import safe_ratio, sample_training_rows, text_or_empty
from earshot.llm.words import Words, split_words

# Common English insults and profanity. Other abusive terms, in any language, are learned from the labels.
SEED_LEXICON = (
    "asshole",
    "bastard",
    "bitch",
    "crap",
    "creep",
    "disgusting",
    "dumb",
    "fool",
    "fuck",
    "fucking",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "ugly",
    "worthless",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "youre",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
STEM_LENGTHS = (4, 5)
PROXIMITY_WINDOW = 5
NUM_FOLDS = 5
FEATURES = (
    "seed_density",
    "learned_density",
    "stem_density",
    "lexicon_density",
    "lexicon_hits",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The classifier and lexicon are fitted on at most ``max_training_rows`` labelled documents.

    A word or stem is added to the lexicon if it occurs in at least ``min_term_texts`` distinct toxic texts and
    its toxic rate exceeds ``base_rate + min_term_lift * (1 - base_rate)``. The lexicon is serialized with the
    classifier to every task, so it is capped at the top ``max_lexicon_terms`` terms by toxic text count.
    """

    max_training_rows: int = 30_000
    max_lexicon_terms: int = 20_000
    min_term_texts: int = 3
    min_term_lift: float = 0.85
    boosting: BoostingSettings = BoostingSettings()
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees and their calibration. Stems in the lexicon end in a hyphen."""

    lexicon: list[str]
    trees: BoostedTrees
    calibration: Calibration


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is toxic based only on its text.

    Null text is scored as an empty string, and text is never truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives empty output. Does not trigger a shuffle.
    """
    features = docs.select(
        "doc_id", _build_feature_column([model.lexicon], lit(0)).alias("features")
    )
    raw = features.select(
        "doc_id",
        model.trees.probability([f"features.{name}" for name in FEATURES]).alias("raw"),
    )
    return raw.select("doc_id", model.calibration.probability("raw").alias("score"))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Lexicon features and calibration scores are computed out-of-fold, so both match what the model will see
    on unseen text. Label rows containing a null are ignored. Duplicates count once and are toxic if any of
    them is labelled toxic. If there are no toxic labels, every score is 0.
    """
    examples = materialize(_build_training_examples(docs, labels, settings))
    *fold_lexicons, lexicon = _learn_lexicons(examples, settings)
    featurized = examples.select(
        "toxic",
        "fold",
        _build_feature_column(fold_lexicons, col("fold")).alias("features"),
    )
    rows = sorted(featurized.select("toxic", "fold", "features.*").collect())
    matrix = np.array(rows, float).reshape(-1, 2 + len(FEATURES))
    toxic = matrix[:, 0]
    folds = matrix[:, 1]
    features = matrix[:, 2:]

    oof_scores = np.zeros(len(matrix))
    for holdout in (folds == fold for fold in range(NUM_FOLDS)):
        oof_scores[holdout] = fit_trees(
            features[~holdout], toxic[~holdout], settings.boosting
        ).predict(features[holdout])
    return ToxicityModel(
        lexicon,
        fit_trees(features, toxic, settings.boosting),
        fit_isotonic(oof_scores, toxic),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        sample_training_rows(matched_labels, settings.max_training_rows, settings.seed)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    # Near-duplicates usually share a prefix. Keep them in one fold so their rare words don't leak via the lexicon.
    fold = pmod(xxhash64(substring_index("text", " ", 12)), lit(NUM_FOLDS))
    return (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", fold)
    )


def _learn_lexicons(examples: DataFrame, settings: ToxicitySettings) -> list[list[str]]:
    """Return one lexicon per held-out fold, followed by the lexicon learned from all folds."""
    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    min_toxic_rate = base_rate + settings.min_term_lift * (1 - base_rate)

    def qualifies_out_of_fold(fold: int) -> Column:
        n_toxic, n_texts = (
            F.sum(when(col("fold") != fold, col(name)).otherwise(0))
            for name in ("toxic", "texts")
        )
        return (n_toxic >= settings.min_term_texts) & (
            safe_ratio(n_toxic, n_texts) > min_toxic_rate
        )

    terms = (
        examples.mapInArrow(
            _count_terms, "term string, fold long, toxic long, texts long"
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("evidence"),
            array(*map(qualifies_out_of_fold, range(NUM_FOLDS + 1))).alias("qualifies"),
        )
        .filter(array_contains("qualifies", True))
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_lexicon_terms)
        .collect()
    )
    return [
        [row.term for row in terms if row.qualifies[fold]]
        for fold in range(NUM_FOLDS + 1)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the total and toxic texts containing each word and stem, per fold."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        words = split_words(chunk["text"])
        for form in _normalize_and_stem(words.vocabulary):
            terms = form.cast(pa.string()).dictionary_encode()
            occurrences = np.sort(
                terms.indices.to_numpy().astype(np.int64)[words.ids] * len(chunk)
                + words.text_no
            )
            term_idx, text_idx = np.divmod(
                occurrences[is_run_start(occurrences)], len(chunk)
            )
            keys, key_idx = np.unique(
                term_idx * NUM_FOLDS + chunk["fold"].to_numpy()[text_idx],
                return_inverse=True,
            )
            n_toxic = np.bincount(key_idx, chunk["toxic"].to_numpy()[text_idx]).astype(
                np.int64
            )
            columns = [
                terms.dictionary.take(keys // NUM_FOLDS),
                keys % NUM_FOLDS,
                n_toxic,
                np.bincount(key_idx),
            ]
            yield pa.record_batch(columns, ["term", "fold", "toxic", "texts"])


def _normalize_and_stem(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the normalized words (lowercased, leetspeak decoded, letters only), then their stems of each length."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), "!?.,;:\"'()")
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "")
    stems = (
        pc.utf8_replace_slice(normalized, length, np.iinfo(np.int32).max, "-")
        for length in STEM_LENGTHS
    )
    return [normalized, *stems]


def _build_feature_column(lexicons: list[list[str]], lexicon_no: Column) -> Column:
    fields = ", ".join(f"{name} double" for name in FEATURES)
    return make_arrow_udf(partial(_compute_batch_features, lexicons), fields)(
        make_valid_utf8(text_or_empty()), lexicon_no
    )


def _compute_batch_features(
    lexicons: list[list[str]], texts: pa.Array, lexicon_no: pa.Array
) -> pa.Array:
    words = split_words(texts)
    normalized, *stems = _normalize_and_stem(words.vocabulary)
    word_lexicon_idx = lexicon_no.to_numpy()[words.text_no]

    def is_in(form: pa.Array, terms: tuple[str, ...] | list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(form, pa.array(terms, form.type)))

    def is_in_lexicon(form: pa.Array) -> np.ndarray:
        return np.array([is_in(form, lexicon) for lexicon in lexicons])[
            word_lexicon_idx, words.ids
        ]

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(words.vocabulary, pattern).to_numpy()

    seed_match = is_in(normalized, SEED_LEXICON)[words.ids]
    word_match = is_in_lexicon(normalized)
    stem_match = np.logical_or.reduce([is_in_lexicon(stem) for stem in stems])
    is_abusive = seed_match | word_match | stem_match
    is_pronoun = is_in(normalized, SECOND_PERSON)[words.ids]
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(words.total(pc.utf8_length(words.vocabulary)), 1)
    return struct_array(
        seed_density=words.count_where(seed_match) / n_words,
        learned_density=words.count_where(word_match) / n_words,
        stem_density=words.count_where(stem_match) / n_words,
        lexicon_density=words.count_where(is_abusive) / n_words,
        lexicon_hits=words.count_where(is_abusive).astype(float),
        second_person_density=words.count_where(is_pronoun) / n_words,
        second_person_proximity=_proximity(words, is_abusive, is_pronoun),
        capital_rate=words.total(count_matches(r"\p{Lu}")) / n_chars,
        shouted_word_rate=words.total(count_matches(r"\p{Lu}{3}") > 0) / n_words,
        punctuation_rate=words.total(count_matches(r"[\pP\pS]")) / n_chars,
        exclamation_rate=words.total(count_matches("[!?]")) / n_words,
        obfuscation_rate=words.total(count_matches(r"\pL[0-9@$!*#._]+\pL") > 0)
        / n_words,
    )


def _proximity(
    words: Words, is_abusive: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance between an abusive word and a pronoun, or 0 if none is in range."""
    proximity = np.zeros(len(words.counts))
    for distance in range(PROXIMITY_WINDOW, 0, -1):
        before = slice(None, -distance)
        after = slice(distance, None)
        hits = np.flatnonzero(
            is_abusive[before] & is_pronoun[after]
            | is_pronoun[before] & is_abusive[after]
        )
        proximity[
            words.text_no[hits[words.text_no[hits] == words.text_no[hits + distance]]]
        ] = (1 / distance)
    return proximity
