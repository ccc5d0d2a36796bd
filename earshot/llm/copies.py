"""Removes exact duplicates before near-duplicate detection and joins them back afterwards."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, md5, unhex

from earshot.execution import materialize
from earshot.llm.frames import broadcast_if_small, text_or_empty
from earshot.operators.joins import skew_join


class ExactDuplicates(NamedTuple):
    """Maps each ``doc_id`` to its ``original`` (the smallest id with the same text) and holds the originals' texts."""

    members: DataFrame
    originals: DataFrame

    def components(self, labels_df: DataFrame) -> DataFrame:
        """Add a ``component_id`` to each member: the smallest id whose original has the same ``label``.

        Each label is the id of an original in that component, so originals missing from ``labels_df`` use their own id.
        """
        component_ids_df = labels_df.groupBy("label").agg(
            least("label", F.min("doc_id")).alias("component_id")
        )
        labeled_df = skew_join(
            self.members,
            labels_df.withColumnRenamed("doc_id", "original"),
            "original",
            "left",
        )
        assigned_df = skew_join(
            labeled_df.withColumn("label", coalesce("label", "original")),
            component_ids_df,
            "label",
            "left",
        )
        return assigned_df.select(
            "doc_id",
            "original",
            coalesce("component_id", "label").alias("component_id"),
        )


def find_exact_duplicates(docs_df: DataFrame) -> ExactDuplicates:
    """Group documents by text digest, treating null text as empty. Drop null ids and keep one text per id."""
    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    hashed_df = texts_df.withColumn("digest", unhex(md5("text")))
    versions_df = materialize(hashed_df.select("doc_id", "digest").distinct())
    doc_digests_df = versions_df.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    original_ids_df = doc_digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    members_df = materialize(skew_join(doc_digests_df, original_ids_df, "digest"))
    duplicates_df = versions_df.join(
        members_df.filter("doc_id = original"), ["doc_id", "digest"], "left_anti"
    )
    originals_df = hashed_df.join(
        broadcast_if_small(duplicates_df), ["doc_id", "digest"], "left_anti"
    )
    return ExactDuplicates(
        members_df.select("doc_id", "original"), originals_df.select("doc_id", "text")
    )
