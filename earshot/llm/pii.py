"""Sanitising personal data, and the words that would give it away, with built-in functions only.

Patterns find the protected entities. Masking one is not enough if words in its text are seen with
hardly anything else. Following Sánchez and Batet (2016), a term's *disclosure* of an entity is their
pointwise mutual information over the entity's information content, both counted in documents of the
corpus: 0 if the term says nothing about the entity, 1 if it never occurs without it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    format_string,
    inline,
    least,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from earshot.execution import materialize
from earshot.llm.frames import evaluate_once, text_or_empty
from earshot.operators.joins import skew_join

TERM_PATTERN = r"[\p{L}\p{M}]++"
TERM_KIND = "term"
_OFFSET_COLUMNS = ("start", "end", "start_byte", "end_byte")
_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<kind: string, start: long, end: long>>)"
)


class Detector(NamedTuple):
    """A pattern, a character class without which it cannot match, and the test that a match must pass."""

    pattern: str
    needs: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


# Look-behinds and possessive repeats change no match. They keep long runs from taking quadratic time or all the stack.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ipv4_address
    ),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", "0-9", _is_card_number),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}
KINDS = (*DETECTORS, TERM_KIND)


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term gives an entity away, and what becomes of it.

    Terms co-occur with an entity anywhere in a text that holds it, and must do so in ``min_texts`` different
    texts, since every rare word co-occurs once with something. From a disclosure of ``remove_from`` a term
    is removed. From ``generalise_from`` it gives way to its entry in ``broader_terms``, whose keys are in
    lower case, or else to ``[NAME]`` or ``[WORD]``, by whether it starts with a capital.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    min_texts: int = 2
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return every row with its ``text`` sanitised, and with the ``spans`` of the original that were changed.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points; they are listed in the order of
    :data:`KINDS`, then by start. Entities become ``[EMAIL]`` and the like, and one mask covers those that
    overlap. A term that discloses an entity is changed throughout each document that holds the entity.

    Documents without an entity, null and empty ones too, stay as they are and have no spans. Texts of any
    length are read whole. Repeated rows stay and count as documents. Other columns, ids included, are only
    carried along, but one named ``spans`` is replaced. No rows give no rows.
    """
    packed = docs.select(struct("*").alias("row"))
    text = text_or_empty("row.text")
    affected = materialize(
        packed.filter(_has_entity(text)).withColumn("text_id", unhex(sha2(text, 256)))
    )
    texts = materialize(
        affected.groupBy("text_id", text.alias("text")).agg(count("*").alias("copies"))
    )

    mentions = materialize(_find_mentions(texts))
    masks = mentions.select(
        "text_id",
        "kind",
        *_OFFSET_COLUMNS,
        format_string("[%s]", upper("kind")).alias("mask"),
    )
    terms = _build_term_masks(
        texts, _find_disclosing_terms(docs, texts, mentions, policy), policy
    )
    edited = skew_join(affected, _build_edits(masks.unionByName(terms)), "text_id")

    changed = edited.select(
        "row", _apply_masks(text, col("edits")).alias("text"), "spans"
    )
    untouched = packed.filter(~_has_entity(text)).select(
        "row", "row.text", expr(_EMPTY_SPANS_SQL).alias("spans")
    )
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    return untouched.unionByName(changed).select(
        *(columns | {"text": "text", "spans": "spans"}).values()
    )


def _has_entity(text: Column) -> Column:
    found = (
        exists(_extract_matches(text, detector.pattern), detector.accepts)
        for detector in DETECTORS.values()
    )
    return text.rlike(
        f"[{''.join(sorted({detector.needs for detector in DETECTORS.values()}))}]"
    ) & reduce(or_, found)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _split_at_matches(text: Column, pattern: str) -> Column:
    """Each match as its ``value``, with all the text ``before`` it since the previous match."""

    def between(gaps: Column) -> Column:
        return transform(
            _extract_matches(text, pattern),
            lambda value, n: struct(
                n.alias("match_no"), gaps[n].alias("before"), value.alias("value")
            ),
        )

    return evaluate_once(split(text, pattern), between)


def _with_offsets(pieces: DataFrame) -> DataFrame:
    """Find where all pieces of a text and kind start and end, in code points and in bytes, by summing lengths."""
    in_order = Window.partitionBy("text_id", "kind").orderBy("match_no")
    places = {}
    for unit, length in (("", F.length), ("_byte", octet_length)):
        end = F.sum(length("before") + length("value")).over(in_order)
        places |= {f"start{unit}": end - length("value"), f"end{unit}": end}
    return pieces.withColumns(places).drop("before")


def _find_mentions(texts: DataFrame) -> DataFrame:
    """One row per accepted match, with its place and its ``entity``."""
    by_kind = (
        struct(
            lit(kind).alias("kind"),
            _split_at_matches(col("text"), detector.pattern).alias("pieces"),
        )
        for kind, detector in DETECTORS.items()
    )
    kinds = texts.select("text_id", "copies", inline(array(*by_kind)))
    pieces = kinds.select("text_id", "copies", "kind", inline("pieces"))

    accepted = coalesce(
        *(
            when(col("kind") == kind, d.accepts(col("value")))
            for kind, d in DETECTORS.items()
        )
    )
    return (
        _with_offsets(pieces).filter(accepted).withColumn("entity", _normalize_entity())
    )


def _normalize_entity() -> Column:
    """A mention without its formatting, so that all ways to write one number or address count together."""
    plain = when(
        col("kind").isin("card", "phone"), _extract_digits(col("value"))
    ).otherwise(lower("value"))
    return concat_ws(":", "kind", plain)


def _extract_terms(text: Column) -> Column:
    return array_distinct(_extract_matches(lower(text), TERM_PATTERN))


def _find_recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Per text, its entities that are in at least ``min_texts`` texts, and the documents ``with_entity``.

    Entities in just the same texts are disclosed by the same terms, so one stands for all. That spares pairing
    each address of a recurring list with each of its words. A set of texts is known by a digest of 128 bits.
    """
    holders = mentions.select("text_id", "copies", "entity").distinct()
    digest = struct(*(bit_xor(xxhash64(lit(half), "text_id")) for half in range(2)))
    counts = holders.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
        digest.alias("held_by"),
    )
    recurring = counts.filter(col("texts") >= min_texts)
    standing_in = recurring.groupBy("held_by", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return materialize(skew_join(holders, standing_in.drop("held_by"), "entity"))


def _find_disclosing_terms(
    docs: DataFrame, texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Per text, the terms that disclose one of its entities, with their highest ``disclosure``."""
    information = log(docs.count() / col("with_entity"))
    threshold = min(policy.generalise_from, policy.remove_from)

    def disclosure(with_both: Column) -> Column:
        return try_divide(log(with_both / col("with_term")) + information, information)

    entities = _find_recurring_entities(mentions, policy.min_texts)
    term = explode(_extract_terms(text_or_empty())).alias("term")
    term_counts = docs.select(term).groupBy("term").agg(count("*").alias("with_term"))
    own_terms = texts.join(entities, "text_id", "left_semi").select("text_id", term)
    counted = skew_join(
        own_terms, term_counts.filter(col("with_term") >= policy.min_texts), "term"
    )

    # Two things share at most the documents of the rarer one, so this drops no pair that could reach the threshold.
    within_reach = disclosure(least("with_entity", "with_term")) >= threshold
    pairs = materialize(skew_join(counted, entities, "text_id").filter(within_reach))
    disclosing = (
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
        .select("entity", "term", disclosure(col("with_both")).alias("disclosure"))
        .filter(col("disclosure") >= threshold)
    )
    exposed = skew_join(pairs, disclosing, ["entity", "term"])
    return materialize(
        exposed.groupBy("text_id", "term").agg(F.max("disclosure").alias("disclosure"))
    )


def _build_term_masks(
    texts: DataFrame, disclosing: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    exposed = texts.join(disclosing, "text_id", "left_semi")
    words = _with_offsets(
        exposed.select(
            "text_id",
            lit(TERM_KIND).alias("kind"),
            inline(_split_at_matches(col("text"), TERM_PATTERN)),
        )
    )
    broader = (
        when(col("term") == term, general)
        for term, general in policy.broader_terms.items()
    )
    by_shape = when(col("value").rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    mask = coalesce(
        when(col("disclosure") >= policy.remove_from, ""), *broader, by_shape
    )
    found = words.withColumn("term", lower("value")).join(
        disclosing, ["text_id", "term"]
    )
    return found.select("text_id", "kind", *_OFFSET_COLUMNS, mask.alias("mask"))


def _build_edits(masks: DataFrame) -> DataFrame:
    """Per text, its ``spans`` and its ``edits``, each of which knows the byte that the earlier ones reach."""
    reach = col("reach")
    is_term = col("kind") == TERM_KIND
    in_order = Window.partitionBy("text_id").orderBy(
        "start", is_term, desc("end"), "kind"
    )
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ends = {"reach": col("end_byte"), "entity_reach": when(~is_term, col("end_byte"))}
    reached = masks.withColumns(
        {name: coalesce(F.max(end).over(earlier), lit(0)) for name, end in ends.items()}
    )
    needed = reached.filter(~is_term | (col("end_byte") > reach))

    # An entity keeps its mask when a term runs into it.
    covered_to = when(is_term, reach).otherwise(col("entity_reach"))
    mask = when(col("start_byte") >= covered_to, col("mask")).otherwise("")
    ranked_span = struct(
        array_position(lit(list(KINDS)), col("kind")).alias("rank"),
        "kind",
        "start",
        "end",
    )
    return needed.groupBy("text_id").agg(
        sort_array(
            collect_list(struct("reach", "start_byte", "end_byte", mask.alias("mask")))
        ).alias("edits"),
        transform(
            sort_array(collect_list(ranked_span)), lambda span: span.dropFields("rank")
        ).alias("spans"),
    )


def _apply_masks(text: Column, edits: Column) -> Column:
    """Cut by bytes, since finding a code point takes a walk from the start of the text."""

    def rebuilt(data: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return substr(data, start + 1, end - start).cast("string")

        parts = transform(
            edits,
            lambda edit: concat(
                between(edit["reach"], edit["start_byte"]), edit["mask"]
            ),
        )
        return concat(
            array_join(parts, ""), between(array_max(edits["end_byte"]), F.length(data))
        )

    return evaluate_once(text.cast("binary"), rebuilt)
