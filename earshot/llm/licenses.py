"""Licence scans by canonical digest, with built-in functions only."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    flatten,
    from_json,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from earshot.llm.frames import broadcast_if_small, evaluate_once, text_or_empty
from earshot.operators.joins import skew_join

# Spellings that the SPDX matching guidelines treat as the same. Those that differ only in a hyphen or a space
# need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    rf"\n{_LINE_PREFIX}(?:copyright\h*+(?:\(c\)|©|[0-9]{{4}}|[<\[])|©|\(c\)\h*+[0-9]{{4}})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}(?=\n|\z))?"
)
_TITLE_LINE = r"\A\s*+(?:the )?(?:[\w.-]++ ){1,2}licen[sc]e(?: \([\w.-]++\))?\s*?\n"


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look each document up among the wordings of ``catalog``, which has ``license`` and ``text``.

    The entire text is looked up, and so is each entire paragraph, line and run of consecutive lines, which finds
    licences and notices inside other texts. There is one row per ``doc_id``: its sorted ``licenses``;
    ``is_license``, whether the entire text is a known wording; and ``matches``, each with its ``license``,
    ``scope`` and position ``part_no`` from 0. A run has the position of its first line.

    Null and empty texts match nothing. Texts of any length are read whole. Rows with one id, or with none, give
    one row with all their matches. A wording listed under several licences gives them all. Other columns are
    ignored, and no rows give no rows.
    """
    wordings = catalog.select(
        "license",
        _remove_newlines(normalize_license_text(col("text"))).alias("wording"),
    )
    wordings = wordings.filter(col("wording") != "")
    known = wordings.select("license", _digest(col("wording")).alias("digest"))
    sizes = _sizes_by_prefix(wordings)
    parts = docs.select(
        "doc_id",
        inline(
            evaluate_once(
                normalize_license_text(text_or_empty()),
                lambda lines: _candidate_digests(lines, sizes),
            )
        ),
    )
    looked_up = skew_join(
        parts, broadcast_if_small(known.dropna().distinct()), "digest", "left"
    )

    match = when(col("license").isNotNull(), struct("license", "scope", "part_no"))
    found = looked_up.groupBy("doc_id").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    return found.select(
        "doc_id",
        array_distinct("matches.license").alias("licenses"),
        array_contains("matches.scope", "text").alias("is_license"),
        "matches",
    )


def normalize_license_text(text: Column) -> Column:
    """A text reduced to lower-case letters, digits and line feeds, in one spelling.

    Copyright lines and a title such as "The MIT License" are left empty, since they differ from copy to copy.
    """
    lines = concat(lit("\n"), regexp_replace(lower(text), _TITLE_LINE, "\n"))
    lines = substr(regexp_replace(lines, _COPYRIGHT_LINE, "\n"), lit(2))
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        lines = replace(lines, lit(variant), lit(spelling))
    return regexp_replace(replace(lines, lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(wording: Column) -> Column:
    return sha2(wording, 256)


def _sizes_by_prefix(wordings: DataFrame) -> dict[str, list[int]]:
    """The sizes in bytes of the wordings with each opening. Openings are as long as the shortest wording."""
    width = wordings.agg(F.min(length("wording"))).first()[0] or 0
    by_opening = wordings.groupBy(left("wording", lit(width)))
    return dict(by_opening.agg(collect_set(octet_length("wording"))).collect())


def _line_span_digests(lines: Column, sizes: dict[str, list[int]]) -> Column:
    """The digest of each run of several, but not all, of the ``lines`` that has the opening and size of a wording."""
    width = lit(max(map(len, sizes), default=0))
    sizes_of = from_json(lit(json.dumps(sizes)), "map<string, array<int>>")

    def with_openings(heads: Column) -> Column:
        return transform(
            heads,
            lambda _, n: struct(
                n.alias("line_no"),
                left(array_join(F.slice(heads, n + 1, width), ""), width).alias(
                    "opening"
                ),
            ),
        )

    def runs_from(start: Column) -> Column:
        def line_count(size: Column) -> Column:
            def extended(run: Column, line: Column) -> Column:
                longer = array(run[0] + 1, run[1] + octet_length(line))
                return when(run[1] < size, longer).otherwise(run)

            following = F.slice(lines, start["line_no"] + 1, size)
            return aggregate(
                following,
                lit([0, 0]),
                extended,
                lambda run: when(run[1] == size, run[0]),
            )

        def described(count: Column) -> Column:
            digest = _digest(
                array_join(F.slice(lines, start["line_no"] + 1, count), "")
            )
            return struct(
                lit("run").alias("scope"),
                start["line_no"].alias("part_no"),
                digest.alias("digest"),
            )

        counts = transform(sizes_of[start["opening"]], line_count)
        return transform(
            F.filter(counts, lambda count: count.between(2, F.size(lines) - 1)),
            described,
        )

    starts = evaluate_once(
        transform(lines, lambda line: left(line, width)), with_openings
    )
    return flatten(
        transform(
            F.filter(starts, lambda start: start["opening"].isin(list(sizes))),
            runs_from,
        )
    )


def _candidate_digests(lines: Column, sizes: dict[str, list[int]]) -> Column:
    """The digest of the entire text and, where it has several, of each paragraph, line and possible run."""

    def digests(scope: str, parts: Column) -> Column:
        return transform(
            parts,
            lambda part, n: struct(
                lit(scope).alias("scope"),
                n.alias("part_no"),
                _digest(_remove_newlines(part)).alias("digest"),
            ),
        )

    def split_at(separator: str) -> Column:
        filled = array_remove(split(lines, separator), "")
        return evaluate_once(
            filled, lambda parts: when(F.size(parts) > 1, parts).otherwise(array())
        )

    return concat(
        digests("text", array(lines)),
        digests("paragraph", split_at("\n\n+")),
        evaluate_once(
            split_at("\n"),
            lambda filled: concat(
                digests("line", filled), _line_span_digests(filled, sizes)
            ),
        ),
    )
