"""Partition groups of sets into strips and decide which pairs of strips to compare as tiles.

Member rows have ``doc_id``, ``size``, ``label``, ``group`` and the group's number of ``strips``. Tile assignment
replicates each member to every tile that needs it. A tile is identified by its ``group`` and its two strips,
``row`` and ``column``; ``in_row`` indicates whether the member is on the row side.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.execution import materialize
from earshot.operators.joins import skew_join

# Bit flags that make up a set's kind. Two sets that share a flag do not need to be compared.
_SPARSE, _INSIDE = 1, 2
_NUM_KINDS = 4
_SCOPE_KEY = ["group", "by_block", "arena"]


@dataclass(frozen=True)
class StripSettings:
    """Upper bounds on the average number of sets and tokens per strip. Neither causes missed matches."""

    sets: int = 500
    tokens: int = 1_000_000

    def needed(self) -> Column:
        """Return an aggregate expression for the number of strips a group of sets requires."""
        return ceil(greatest(count("*") / self.sets, F.sum("size") / self.tokens))


def pair_all_strips(members: DataFrame) -> DataFrame:
    """Pair each strip with itself and all others in its group, so each pair of sets is compared exactly once."""
    return _assign_tiles(members, _strip_id(), sequence(lit(0), col("strips") - 1))


def pair_adjacent_strips(members: DataFrame) -> DataFrame:
    """Combine each strip with the next to connect large near-duplicate clusters with at most two copies per set."""
    tile_rows = array_distinct(
        array(_strip_id(), least(_strip_id() + 1, col("strips") - 1))
    )
    return members.withColumn("row", explode(tile_rows)).withColumns(
        {"column": col("row"), "in_row": lit(True)}
    )


def pair_across_components(
    members: DataFrame, min_percent: int, settings: StripSettings
) -> DataFrame:
    """Pair all sets that could still merge two components. Members also need ``blocks`` and ``n_shared`` columns.

    Sets are compared within a scope (``arena``): the whole group, or each of its blocks if that shuffles fewer
    tokens. A long chain of small blocks therefore costs only as much as its blocks. A pair is pruned when:

    - both sets are *inside* the scope's largest component, or outside it where all such sets share one label;
    - both sets are *sparse*. At similarity ``t``, the smaller set of a match shares at least ``2t / (1 + t)`` of
      its tokens with the other, and a sparse set shares fewer than that with the entire corpus.
    """
    scoped_members = materialize(_assign_scopes(members, min_percent))
    plan = materialize(_plan_comparisons(scoped_members, settings))
    tokens_saved = F.sum(
        when(col("by_block"), -col("shipped")).otherwise(col("shipped"))
    )
    strategies = plan.groupBy("group").agg((tokens_saved > 0).alias("by_block"))
    selected_plan = skew_join(
        plan.filter("shipped > 0"), strategies, ["group", "by_block"]
    )

    def get_strip_ids(other: Column) -> Column:
        return sequence(
            other["kind"], other["strips"] * _NUM_KINDS - 1, lit(_NUM_KINDS)
        )

    planned = skew_join(
        scoped_members, selected_plan, [*_SCOPE_KEY, "kind"]
    ).withColumn("group", col("arena"))
    assignments = _assign_tiles(
        planned,
        _strip_id() * _NUM_KINDS + col("kind"),
        flatten(transform("met", get_strip_ids)),
    )
    return assignments.select(
        "doc_id", "size", "label", "group", "row", "column", "in_row"
    )


def _assign_scopes(members: DataFrame, min_percent: int) -> DataFrame:
    """Explode each member into one row for its group and one per block, with its ``kind`` in that scope."""
    scopes = posexplode(concat(array("group"), "blocks")).alias("arena_no", "arena")
    exploded = members.select("*", scopes).withColumn("by_block", col("arena_no") > 0)
    label_counts = exploded.groupBy(*_SCOPE_KEY, "label").count()
    largest = label_counts.groupBy(*_SCOPE_KEY).agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    is_sparse = (100 + min_percent) * col("n_shared").cast(
        "long"
    ) < 2 * min_percent * col("size").cast("long")
    kind = (
        is_sparse.cast("long") * _SPARSE
        + (col("label") == col("largest")).cast("long") * _INSIDE
    )
    return skew_join(exploded, largest, _SCOPE_KEY).select(
        *_SCOPE_KEY, "doc_id", "size", "label", kind.alias("kind")
    )


def _plan_comparisons(scoped_members: DataFrame, settings: StripSettings) -> DataFrame:
    """Per scope and kind, compute ``strips``, partner kinds and their strips (``met``) and token cost (``shipped``)."""

    def needs_comparison(other: Column) -> Column:
        return (other["kind"].bitwiseAND(col("kind")) == 0) & (
            col("mixed") | (other["kind"] != col("kind"))
        )

    kind_stats = scoped_members.groupBy(*_SCOPE_KEY, "kind").agg(
        settings.needed().alias("strips"),
        F.sum("size").alias("tokens"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    scope_kinds = collect_list(struct("kind", "strips")).over(
        Window.partitionBy(*_SCOPE_KEY)
    )
    n_tiles = aggregate("met", lit(0.0), lambda acc, other: acc + other["strips"])
    paired = kind_stats.withColumn("present", scope_kinds).withColumn(
        "met", F.filter("present", needs_comparison)
    )
    return paired.select(
        *_SCOPE_KEY, "kind", "strips", "met", (n_tiles * col("tokens")).alias("shipped")
    )


def _strip_id() -> Column:
    return pmod(xxhash64("doc_id"), col("strips"))


def _assign_tiles(
    members: DataFrame, strip: Column, partner_strips: Column
) -> DataFrame:
    """Assign each member to every tile that pairs its strip with one of ``partner_strips``."""
    paired = members.withColumn("partner", explode(partner_strips))
    row = least(strip, col("partner"))
    return paired.withColumns(
        {"row": row, "column": greatest(strip, col("partner")), "in_row": strip == row}
    )
