"""Pipeline from raw documents to training tokens: filter, deduplicate, sanitize, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input data directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from earshot.execution import materialize_job
from earshot.llm import bpe, mixing, pii, quality
from earshot.llm.jaccard_join import JaccardJoin
from earshot.llm.queries import MIXTURE, default_tokenizer, read, with_domain

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules calibrated on the ``labels`` table in ``sf_dir``.

    Null and empty texts are dropped, and duplicate rows get the same result. As in all stages, texts are never
    truncated, columns outside ``DOCUMENT_COLUMNS`` are dropped, and empty input produces empty output.
    """
    return quality.filter_by_quality(
        docs.select(DOCUMENT_COLUMNS), read(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the smallest ID.

    Texts with no words are never treated as duplicates and are kept. Rows with a null ID are dropped.
    """
    return JaccardJoin().deduplicate(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute ``n_chars``.

    All rows are preserved, including duplicates, and null text stays null.
    """
    sanitized = pii.sanitize(docs.select(DOCUMENT_COLUMNS))
    return sanitized.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to reach the target word share per domain, language and source.

    The output has one row per document per epoch it is sampled in. A null language or source is its own
    category, duplicate rows are sampled together, and texts with no words are dropped.
    """
    docs_with_domain = with_domain(docs.select(DOCUMENT_COLUMNS))
    return mixing.sample_mixture(docs_with_domain, MIXTURE, mixing.word_count()).select(
        DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. All rows are preserved; null text yields no tokens."""
    return bpe.encode_documents(docs.select(DOCUMENT_COLUMNS), default_tokenizer())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    A stage's temporary files are deleted as soon as its result is written.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
