"""Database constraint checks implemented as queries, since Parquet does not enforce constraints.

Each check produces one row with ``table_name``, ``rule_name``, ``column_name`` and ``violations``.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline_outer,
    length,
    lit,
    struct,
)

from earshot.functions.durations import fits_int
from earshot.operators.joins import union_by_name


class ConstraintError(ValueError):
    """Raised when validation fails, before any data is written. ``violations`` has one row per failed check."""

    def __init__(self, violations: Sequence[Row]):
        self.violations = violations
        super().__init__(
            "; ".join(
                f"{v.table_name}.{v.column_name} breaks {v.rule_name} ({v.violations})"
                for v in violations
            )
        )


class RowRule(NamedTuple):
    """A row-level constraint. ``broken`` is true for rows that violate it."""

    rule_name: str
    column_name: str
    broken: Column


def not_null(column: str) -> RowRule:
    """Require the column to be non-null."""
    return RowRule("not_null", column, col(column).isNull())


def max_length(column: str, max_chars: int) -> RowRule:
    """Require the column's values to be at most ``max_chars`` characters long."""
    return RowRule("max_length", column, length(column) > max_chars)


def int_range(column: str, stored_value: Column) -> RowRule:
    """Require the column's stored value to fit in a 32-bit integer."""
    return RowRule("int_range", column, ~fits_int(stored_value))


def check_rows(table_name: str, df: DataFrame, rules: Iterable[RowRule]) -> DataFrame:
    """Count the rows that violate each rule in a single scan."""
    results = [
        _build_check_result(
            table_name, rule.rule_name, rule.column_name, count_if(rule.broken)
        )
        for rule in rules
    ]
    return df.agg(array(*results).alias("findings")).select(inline_outer("findings"))


def check_unique(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the key values that occur more than once. Keys containing a null are ignored."""
    key_counts = df.dropna(subset=list(key)).groupBy(*key).count()
    result = _build_check_result(
        table_name, "unique", ",".join(key), count_if(col("count") > 1)
    )
    return key_counts.agg(result.alias("finding")).select("finding.*")


def check_foreign_key(
    table_name: str, df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Count the rows whose foreign key has no match in ``parent_df``. Nulls are ignored."""
    key_counts = df.dropna(subset=[column]).groupBy(column).count()
    result = _build_check_result(
        table_name, "foreign_key", column, coalesce(F.sum("count"), lit(0))
    )
    return (
        key_counts.join(parent_df, column, "left_anti")
        .agg(result.alias("finding"))
        .select("finding.*")
    )


def enforce(checks: Iterable[DataFrame]) -> None:
    """Run the checks and raise :class:`ConstraintError` if any of them reports violations."""
    violations = [
        result for result in union_by_name(checks).collect() if result.violations
    ]
    if violations:
        raise ConstraintError(violations)


def _build_check_result(
    table_name: str, rule_name: str, column_name: str, violations: Column
) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(rule_name).alias("rule_name"),
        lit(column_name).alias("column_name"),
        violations.alias("violations"),
    )
