"""Parse the legacy table's comma-separated credits without splitting artist names that contain a comma."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from earshot.functions.text import CREDIT_SEPARATOR, split_credits
from earshot.operators.joins import skew_join


def count_plays_per_artist_name(legacy: DataFrame, artists: DataFrame) -> DataFrame:
    """Count legacy rows per artist name, rejoining adjacent tokens that form a known name.

    Each distinct credit line is parsed once. Its token spans are joined against the known names,
    and matches are then selected greedily from left to right, longest first.
    """
    known_names = artists.select("artist_name").distinct()
    lines = (
        legacy.dropna(subset="artist")
        .groupBy("artist")
        .agg(count("*").alias("plays"))
        .select(
            sha2("artist", 256).alias("line_id"),
            array_remove(split_credits("artist"), "").alias("pieces"),
            "plays",
        )
    )
    names = _resolve_names(col("pieces"), col("taken"))
    counts = (
        lines.join(_find_known_name_spans(lines, known_names), "line_id", "left")
        .withColumn("taken", _select_non_overlapping_spans(coalesce("runs", array())))
        .select(explode(array_distinct(names)).alias("artist_name"), "plays")
        .groupBy("artist_name")
        .agg(F.sum("plays").alias("plays"))
    )
    return counts.join(
        known_names.withColumn("is_known", lit(True)), "artist_name", "left"
    ).fillna({"is_known": False})


def _find_known_name_spans(lines: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return each line's multi-token spans matching a known name as ``runs``, sorted by start, then longest first."""
    compound_names = known_names.filter(col("artist_name").contains(CREDIT_SEPARATOR))
    # A span can only match if it has the token count of a known name, and there are few distinct counts.
    lengths = compound_names.agg(
        collect_set(size(split("artist_name", CREDIT_SEPARATOR)))
    ).first()[0]
    span = struct("start", "length")
    candidates = (
        lines.withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter(col("length") <= size("pieces"))
        .withColumn(
            "start", explode(sequence(lit(1), size("pieces") - col("length") + 1))
        )
        .select(
            "line_id",
            span.alias("run"),
            _span_to_name(col("pieces"), span).alias("artist_name"),
        )
    )
    sort_key = struct("run.start", -col("run.length"), "run")
    return (
        skew_join(candidates, compound_names, "artist_name", "left_semi")
        .groupBy("line_id")
        .agg(sort_array(collect_list(sort_key))["run"].alias("runs"))
    )


def _select_non_overlapping_spans(spans: Column) -> Column:
    """Scan the spans in order, selecting each one that starts after the last selected span ends."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        overlaps = _covers(try_element_at(acc, lit(-1)), span["start"])
        return when(overlaps, acc).otherwise(array_append(acc, span))

    return aggregate(spans, F.slice(spans, 1, 0), append_if_disjoint)


def _resolve_names(tokens: Column, spans: Column) -> Column:
    """Return the tokens outside the selected spans, followed by the names those spans form."""
    unmatched = F.filter(
        tokens, lambda _, index: ~exists(spans, lambda span: _covers(span, index + 1))
    )
    return concat(unmatched, transform(spans, lambda span: _span_to_name(tokens, span)))


def _covers(span: Column, position: Column) -> Column:
    return (position >= span["start"]) & (position < span["start"] + span["length"])


def _span_to_name(tokens: Column, span: Column) -> Column:
    return array_join(F.slice(tokens, span["start"], span["length"]), CREDIT_SEPARATOR)
