"""Helpers for building small test corpora and computing reference results. All generated words are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "an",
    "be",
    "ción",
    "do",
    "er",
    "fü",
    "go",
    "ha",
    "in",
    "ka",
    "lé",
    "mo",
    "nu",
    "or",
    "pi",
    "st",
    "th",
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "label",
    "group",
    "size",
    "tokens",
    "digest",
    "spans",
    "start",
    "end",
    "kind",
    "leaf",
    "epoch",
    "col",
    "pos",
    "host",
    "path",
    "rule",
    "score",
    "kept",
    "statistics",
    "features",
    "data",
    "text_id",
    "n_tokens",
    "component_id",
    "first",
    "rows",
    "toxic",
    "license",
    "odd.name",
)


def random_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 80) -> str:
    """Generate a text of ``count`` random words, deterministic for a given seed."""
    return " ".join(random_words(seed, count))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders tagged with ``mark``."""
    return " ".join(
        f"new{mark}x{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **schema: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows with the given column names and Arrow types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def split(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the ASCII-lowercased five-word shingles of a text."""
    words = [word.encode().lower().decode() for word in split(text)]
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_similar_pairs(
    texts: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    """Compare all document pairs and return those with a Jaccard similarity of at least 0.75."""
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in sorted(texts.items())
        if (doc_shingles := shingles(text))
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return {
        (a, b): overlap / union_size
        for a, b, overlap, union_size in pair_sizes
        if 100 * overlap >= 75 * union_size
    }


def brute_force_components(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component, using :func:`brute_force_similar_pairs` as edges."""
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in brute_force_similar_pairs(texts):
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = {
                doc_id: low if current_id == high else current_id
                for doc_id, current_id in component_ids.items()
            }
    return component_ids
