"""Mixing a corpus to target weights by hierarchical budgeting, with built-in functions only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    sqrt,
    struct,
    try_divide,
    when,
)

from earshot.execution import materialize
from earshot.llm.frames import WORD_PATTERN, uniform, text_or_empty
from earshot.operators.joins import skew_join


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that labels its nodes, and their weights relative to their siblings.

    A label that is not listed, null included, weighs ``other``. A weight of 0 leaves a node out.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def weight(self, label: Column) -> Column:
        """The weight of the node with this label."""
        listed = (
            when(label == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*listed, lit(float(self.other)))


@dataclass(frozen=True)
class Mixture:
    """The tree from the root down, and how much to draw from it.

    The budget is ``total_tokens``, or if that is None the corpus's own size. No leaf is read for more than
    ``max_epochs`` passes.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.other, *level.weights.values())
        ]
        if not weights or min(*weights, self.max_epochs, self.total_tokens or 0) < 0:
            raise ValueError(
                "A mixture needs a level, and no weight, budget or number of epochs may be negative."
            )


def word_count(text: Column | str = "text") -> Column:
    """The words of a text, which stand in for tokens before a corpus is encoded."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def sample_mixture(docs: DataFrame, mixture: Mixture, tokens: Column) -> DataFrame:
    """Return each chosen row once for every ``epoch``, counted from 0, in which it is read.

    A leaf is read epoch after epoch, each in its own seeded order, until its share from :func:`leaf_budgets`
    is spent. Documents stay whole: the one on the border is taken if at least half of it fits. Only that
    border is looked for, so no leaf is ever sorted, and the rows themselves just meet one row per leaf.

    Null is a label like any other. Rows without tokens, such as null and empty texts, are never chosen. Rows
    of a leaf with one ``doc_id``, or with none, all count and are taken together. Other columns are carried
    along, but one named ``epoch`` is replaced. No rows give no rows.
    """
    sized = materialize(_select_token_counts(docs, mixture, tokens))
    leaves = materialize(
        _allocate_budgets(sized, mixture).withColumn(
            "full_epochs", expr("budget div supply")
        )
    )
    borders = _find_sampling_cutoffs(sized, leaves, mixture.seed)
    plan = materialize(
        leaves.select("leaf", "full_epochs").join(borders, "leaf", "left")
    )

    # Rows travel as one struct, so that no name of theirs can clash with the plan's.
    packed = docs.filter(tokens > 0).select(
        struct("*").alias("row"), _leaf_key(mixture).alias("leaf")
    )
    in_last_epoch = _sample_position(mixture.seed, col("row.doc_id")) <= col(
        "last_place"
    )
    reads = col("full_epochs") + when(in_last_epoch, 1).otherwise(0)
    repeated = skew_join(packed, plan, "leaf").select(
        posexplode(array_repeat("row", reads.cast("int")))
    )
    carried = (
        col("col")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    )
    return repeated.select(*carried, col("pos").alias("epoch"))


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column
) -> DataFrame:
    """For each ``leaf``, the list of its labels, the tokens that it has (``supply``) and is to give (``budget``).

    A node's budget is divided among its children by weight. What a child cannot give goes to its siblings,
    and only what all of them together cannot give goes to the siblings of an ancestor. The budgets add up
    to the total exactly, unless the whole tree is short of it.
    """
    return _allocate_budgets(
        _select_token_counts(docs, mixture, tokens), mixture
    ).select("leaf", "supply", "budget")


def _leaf_key(mixture: Mixture) -> Column:
    return array(*(col(level.column).cast("string") for level in mixture.levels))


def _select_token_counts(
    docs: DataFrame, mixture: Mixture, tokens: Column
) -> DataFrame:
    return docs.select(
        "doc_id", _leaf_key(mixture).alias("leaf"), tokens.cast("long").alias("tokens")
    )


def _sample_position(seed: int, doc_id: Column) -> Column:
    """Where a document stands, from 0 to 1, in the order of its leaf's unfinished epoch."""
    return uniform(lit(seed), "full_epochs", doc_id)


def _allocate_budgets(sized: DataFrame, mixture: Mixture) -> DataFrame:
    by_leaf = sized.filter("tokens > 0").groupBy("leaf")
    supplies = by_leaf.agg(F.sum("tokens").alias("supply"), count("*").alias("docs"))
    weights = array(
        *(
            level.weight(col("leaf")[depth])
            for depth, level in enumerate(mixture.levels)
        )
    )
    capacity = when(
        array_min(weights) > 0, floor(col("supply") * mixture.max_epochs)
    ).otherwise(0)
    leaves = materialize(
        supplies.withColumns({"weights": weights, "capacity": capacity})
    )

    total = (
        F.sum("supply") if mixture.total_tokens is None else lit(mixture.total_tokens)
    )
    nodes = leaves.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        least(total, F.sum("capacity")).alias("budget")
    )
    for depth in range(len(mixture.levels)):
        children = (
            leaves.filter("capacity > 0")
            .groupBy(
                F.slice("leaf", 1, depth).alias("parent"),
                F.slice("leaf", 1, depth + 1).alias("node"),
            )
            .agg(
                F.sum("capacity").alias("capacity"),
                F.max(col("weights")[depth]).alias("weight"),
            )
        )
        nodes = _allocate_by_weight(
            children.join(nodes.toDF("parent", "parent_budget"), "parent")
        )
    funded = leaves.join(nodes.toDF("leaf", "budget"), "leaf", "left")
    return funded.select(
        "leaf", "supply", "docs", coalesce("budget", lit(0)).alias("budget")
    )


def _allocate_by_weight(children: DataFrame) -> DataFrame:
    """Fill siblings like vessels: the smallest for their weight run full, the others share the rest by weight."""
    capacity = col("capacity")
    weight = col("weight")
    budget = col("parent_budget")
    siblings = Window.partitionBy("parent").orderBy(capacity / weight, "node")
    so_far = siblings.rowsBetween(Window.unboundedPreceding, 0)
    everyone = siblings.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    left_for_rest = budget - F.sum(capacity).over(so_far) + capacity
    weight_of_rest = F.sum(weight).over(everyone) - F.sum(weight).over(so_far) + weight
    marked = children.withColumn(
        "full", capacity * weight_of_rest <= left_for_rest * weight
    )

    # Rounding running totals, not shares, keeps the sum exact.
    open_weight = when(col("full"), 0.0).otherwise(weight)
    remainder = budget - F.sum(when(col("full"), capacity).otherwise(0)).over(everyone)
    reached = F.round(
        remainder
        * try_divide(F.sum(open_weight).over(so_far), F.sum(open_weight).over(everyone))
    )
    share = col("reached") - lag("reached", 1, 0).over(siblings)
    return marked.withColumn("reached", reached.cast("long")).select(
        "node",
        when(col("full"), capacity).otherwise(least(share, capacity)).alias("budget"),
    )


def _find_sampling_cutoffs(sized: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """The ``last_place`` taken in each leaf: sum the tokens by range of places, then look into one range.

    A leaf of n documents has √n ranges, so neither step gives one task much more than √n of its rows.
    """
    place = _sample_position(seed, col("doc_id"))
    placed = skew_join(sized.filter("tokens > 0"), leaves, "leaf").select(
        "leaf",
        "tokens",
        (col("budget") % col("supply")).alias("wanted"),
        place.alias("place"),
        floor(place * ceil(sqrt("docs"))).alias("range"),
    )
    tokens = col("tokens")
    by_range = Window.partitionBy("leaf").orderBy("range")
    crossed = (
        placed.groupBy("leaf", "wanted", "range")
        .agg(F.sum(tokens).alias("tokens"), F.max("place").alias("end"))
        .withColumn("room", col("wanted") - F.sum(tokens).over(by_range) + tokens)
        .withColumn("end_before", lag("end").over(by_range))
        .filter((col("room") >= 0) & (col("room") < tokens))
        .select("leaf", "range", "room", "end_before")
    )
    middle = (
        F.sum(tokens).over(Window.partitionBy("leaf").orderBy("place")) - tokens / 2
    )
    return (
        skew_join(placed, materialize(crossed), ["leaf", "range"])
        .groupBy("leaf", "room", "end_before", "place")
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn(
            "taken",
            when(middle <= col("room"), col("place")).otherwise(col("end_before")),
        )
        .groupBy("leaf")
        .agg(F.max("taken").alias("last_place"))
    )
