"""A Bloom filter implemented with built-in functions, for pre-filtering a large table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

# The filter has 2^21 64-bit words. Only non-zero words are broadcast: at most 16 MB of bits in a 100 MB table.
WORD_INDEX_BITS = 21
BITS_PER_KEY = 7


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    word_index_bits: int = WORD_INDEX_BITS,
) -> DataFrame:
    """Return the rows whose key is in ``keys_df`` (null-safe), plus some false positives, without shuffling ``df``.

    The filter has a fixed size, so it is safe to broadcast for any number of keys. The false positive rate is about
    1 in 100,000 for a million keys and 1 in 150 for ten million; beyond fifty million the filter is ineffective.
    """
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in key_cols)
    )
    bit_masks = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    bloom_cols = {
        "_word_no": shiftrightunsigned("_hash", 64 - word_index_bits),
        "_bits": expr(" | ".join(bit_masks)),
    }

    probe_df, build_df = (
        side.withColumn("_hash", key_hash).withColumns(bloom_cols)
        for side in (df, keys_df)
    )
    words = build_df.groupBy(col("_word_no").alias("_at")).agg(
        bit_or("_bits").alias("_word")
    )
    might_contain = expr("_word_no = _at AND _word & _bits = _bits")
    return probe_df.join(broadcast(words), might_contain, "left_semi").drop(
        "_hash", *bloom_cols
    )
