"""Strict JSON parsing.

Spark has two parsers. ``from_json`` is fast, but coerces any value in a string field to a string and cannot
distinguish a missing key from a null. The variant type preserves these distinctions at several times the cost.

Both ignore trailing content after the first JSON value. To detect it, the input is wrapped in an array whose
second element is a sentinel holding the input's hash. The sentinel matches only if there is no trailing content.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the strings that parse_json_object produces when it coerces a number, boolean, array or object.
NON_STRING_JSON_PATTERN = r"-?\d[\d.eE+-]*|true|false|[\[{].*"


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``. Return null on any malformed input or schema mismatch."""
    schema = f"pair array<struct<{fields}, _seal: bigint>>, misfit string"
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = get(parsed["pair"], 1)["_seal"] == xxhash64(text)
        return when(
            parsed["misfit"].isNull() & sentinel_matches, get(parsed["pair"], 0)
        )

    return _evaluate_once(
        from_json(
            concat(lit('{"pair":'), _wrap_with_sentinel(text), lit("}")),
            schema,
            options,
        ),
        unwrap,
    )


def parse_json_via_variant(text: Column, schema: str = "variant") -> Column:
    """Parse any JSON into ``schema``. Malformed JSON returns null; a schema mismatch nulls only the affected part."""

    def unwrap(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]._seal", "bigint") == xxhash64(
            text
        )
        return when(sentinel_matches, try_variant_get(pair, "$[0]", schema))

    return _evaluate_once(try_parse_json(_wrap_with_sentinel(text)), unwrap)


def are_unambiguous_strings(strings: Column) -> Column:
    """Check that no string from :func:`parse_json_object` is null or possibly coerced from another JSON type."""
    return ~array_join(strings, "\n", "null").rlike(
        f"(?m)^(?:null|{NON_STRING_JSON_PATTERN})$"
    )


def try_cast_variant(value: Column, schema: str) -> Column:
    """Cast a variant to a Spark type, returning null if the cast fails."""
    return try_variant_get(value, "$", schema)


def is_missing(value: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. Never returns null."""
    return schema_of_variant(value).eqNullSafe("STRING")


def pushdown_barrier(value: Column) -> Column:
    """Pass a value through a generator to block predicate pushdown, which would repeat the parsing."""
    return explode(array(value))


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(
        lit("["), text, lit(',{"_seal":'), xxhash64(text).cast("string"), lit("}]")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda parameter so Spark does not re-evaluate it for each reference."""
    return transform(array(value), func)[0]
