"""An exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have all bits set near its root and prune nothing. An exact filter
therefore first partitions the corpus so that no matching pair spans two groups (:mod:`shared_shingles`). All matches
are then found by dual-tree traversal within each group (:mod:`tiles`, :mod:`signature_tree`).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from earshot.execution import materialize
from earshot.llm.copies import find_exact_duplicates
from earshot.llm.frames import broadcast_if_small, text_or_empty
from earshot.llm.shared_shingles import BucketSettings, compute_sizes_and_candidates
from earshot.llm.strips import StripSettings
from earshot.llm.tiles import find_linked_components, find_linked_pairs
from earshot.llm.words import SHINGLE_WORDS
from earshot.operators.joins import skew_join


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Shingles are compared by 64-bit hash. A text shorter than ``shingle_words`` forms a single shingle. Null texts
    and texts without words have no shingles and never match. Texts are never truncated. Rows that share a
    ``doc_id`` count as one document, represented by the text with the smallest digest. Rows with a null id are
    dropped. Other columns are ignored, and empty input produces empty output.
    """

    shingle_words: int = SHINGLE_WORDS
    min_percent: int = 75
    buckets: BucketSettings = BucketSettings()
    strips: StripSettings = StripSettings()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie above 0 and at most at 100 percent."
            )

    def components(self, docs_df: DataFrame) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per ``doc_id``."""
        exact_duplicates = find_exact_duplicates(docs_df)
        sizes_df, candidates_df = compute_sizes_and_candidates(
            exact_duplicates.originals,
            self.shingle_words,
            self.min_percent,
            self.buckets,
        )
        members_df = exact_duplicates.components(
            materialize(
                find_linked_components(candidates_df, self.min_percent, self.strips)
            )
        )
        with_sizes_df = skew_join(
            members_df, sizes_df.withColumnRenamed("doc_id", "original"), "original"
        )
        component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
            col("doc_id")
        )
        return with_sizes_df.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    def links(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts (``doc_a``, ``doc_b``, ``jaccard``) and a duplicate mapping.

        Exact duplicates are not paired. The second DataFrame maps each ``doc_id`` to its canonical id, ``original``.
        """
        exact_duplicates = find_exact_duplicates(docs_df)
        _, candidates_df = compute_sizes_and_candidates(
            exact_duplicates.originals,
            self.shingle_words,
            self.min_percent,
            self.buckets,
        )
        return (
            find_linked_pairs(candidates_df, self.min_percent, self.strips),
            exact_duplicates.members,
        )

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each connected component, breaking ties by smallest text."""
        row_counts_df = docs_df.groupBy("doc_id").agg(count("*").alias("rows"))
        components_df = self.components(docs_df).join(row_counts_df, "doc_id")
        is_canonical = col("doc_id") == col("component_id")
        duplicate_ids_df = materialize(
            components_df.filter(~is_canonical | (col("rows") > 1)).select(
                "doc_id", is_canonical.alias("first")
            )
        )

        packed_df = docs_df.filter(col("doc_id").isNotNull()).select(
            "doc_id", struct("*").alias("row")
        )
        unique_df = packed_df.join(
            broadcast_if_small(duplicate_ids_df.select("doc_id")), "doc_id", "left_anti"
        )
        repeated_df = packed_df.join(
            broadcast_if_small(duplicate_ids_df.filter("first").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        deduplicated_df = repeated_df.groupBy("doc_id").agg(
            min_by("row", text_or_empty("row.text")).alias("row")
        )
        return unique_df.unionByName(deduplicated_df).select("row.*")
