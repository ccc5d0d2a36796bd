"""MinHash signatures over word shingles (Broder, 1997) and near-duplicate detection with LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from earshot.execution import materialize
from earshot.llm.batches import (
    make_arrow_udf,
    list_array,
    lengths_to_offsets,
    splitmix64,
)
from earshot.llm.copies import find_exact_duplicates
from earshot.llm.frames import WORD_PATTERN, broadcast_if_small, text_or_empty
from earshot.llm.strips import StripSettings
from earshot.llm.tiles import find_linked_components
from earshot.llm.words import SHINGLE_WORDS, shingle_sets
from earshot.operators.joins import skew_join

VALUE_BYTES = 4
# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class MinHasher:
    """MinHash with ``bands * rows_per_band`` permutations. Signatures are only comparable if settings match."""

    bands: int = 25
    rows_per_band: int = 5
    shingle_words: int = SHINGLE_WORDS
    seed: int = 0

    @property
    def permutations(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.rows_per_band

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary MinHash signature of the full text: its minimum shingle hash under each permutation.

        Texts with the same shingle set have the same signature, as do all texts with no words, including nulls.
        """
        return make_arrow_udf(self._fingerprints, "binary", _SLICE_BYTES)(
            text_or_empty(text)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
        positions = sequence(
            lit(1), lit(self.permutations * VALUE_BYTES), lit(VALUE_BYTES)
        )
        matches = F.filter(
            positions,
            lambda pos: substring(left, pos, VALUE_BYTES)
            == substring(right, pos, VALUE_BYTES),
        )
        return size(matches) / self.permutations

    def band_keys(self, signature: Column) -> Column:
        """Return one LSH bucket key for each band of a signature."""
        band_bytes = self.rows_per_band * VALUE_BYTES
        bands = (
            substring(signature, 1 + band_idx * band_bytes, band_bytes)
            for band_idx in range(self.bands)
        )
        return array(
            *(xxhash64(lit(band_idx), band) for band_idx, band in enumerate(bands))
        )

    def near_duplicates(
        self,
        docs: DataFrame,
        min_percent: int = 75,
        strip_settings: StripSettings = StripSettings(),
    ) -> DataFrame:
        """Assign each ``doc_id`` a ``component_id``: the smallest ID in its connected component of near duplicates.

        Documents that share an LSH bucket are candidates, and are linked if the Jaccard similarity of their
        shingles is at least ``min_percent``. Candidates are verified, so there are no false positives. The default
        bands miss about 1 in 900 pairs at 75% similarity, and 1 in 20,000 at 80%.

        Texts with no words, including nulls, are never linked. Long texts are not truncated. Rows with the same ID
        are treated as one document, and rows with a null ID are dropped. Other columns are ignored. Empty input
        returns an empty DataFrame.
        """
        exact_duplicates = find_exact_duplicates(
            docs.filter(col("text").rlike(WORD_PATTERN))
        )
        component_labels = materialize(
            find_linked_components(
                self._candidates(exact_duplicates.originals),
                min_percent,
                strip_settings,
            )
        )
        doc_components = (
            docs.select("doc_id")
            .dropna()
            .distinct()
            .join(exact_duplicates.components(component_labels), "doc_id", "left")
        )
        return doc_components.select(
            "doc_id", coalesce("component_id", "doc_id").alias("component_id")
        )

    def _candidates(self, docs: DataFrame) -> DataFrame:
        signatures = docs.select(
            "doc_id", self.fingerprint("text").alias("fingerprint")
        )
        band_key = explode(self.band_keys(col("fingerprint")))
        doc_bands = materialize(signatures.select("doc_id", band_key.alias("band")))
        # Key blocks by each bucket's min and max doc_id, so near duplicates get one block for all their shared bands.
        bucket_bounds = doc_bands.groupBy("band").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        shared_buckets = bucket_bounds.filter("first < last").select(
            "band", xxhash64("first", "last").alias("block")
        )
        matched_bands = skew_join(doc_bands, shared_buckets, "band")
        doc_blocks = materialize(
            matched_bands.groupBy("doc_id").agg(collect_set("block").alias("blocks"))
        )

        shingle_udf = make_arrow_udf(
            lambda batch: list_array(*shingle_sets(batch, self.shingle_words)),
            "array<long>",
        )
        candidate_docs = docs.join(
            broadcast_if_small(doc_blocks.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
        doc_shingles = candidate_docs.join(doc_blocks, "doc_id").select(
            "doc_id", "blocks", shingle_udf("text").alias("tokens")
        )
        return materialize(doc_shingles.withColumn("size", size("tokens")))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute signatures using a universal hash: the upper 32 bits of ``a * x + b`` mod 2^64, with odd ``a``."""
        shingle_counts, shingles = shingle_sets(texts, self.shingle_words)
        non_empty_rows = np.flatnonzero(shingle_counts)
        starts = lengths_to_offsets(shingle_counts)[non_empty_rows]
        shingle_hashes = shingles.view(np.uint64)
        coefficients = splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        )

        signatures = np.full(
            (len(texts), self.permutations), np.iinfo(np.uint32).max, ">u4"
        )
        permuted = np.empty_like(shingle_hashes)
        for permutation, (multiplier, offset) in enumerate(coefficients.reshape(-1, 2)):
            np.multiply(shingle_hashes, multiplier | np.uint64(1), out=permuted)
            permuted += offset
            signatures[non_empty_rows, permutation] = np.minimum.reduceat(
                permuted, starts
            ) >> np.uint64(32)
        return pa.array([row.tobytes() for row in signatures], pa.binary())
