"""Production configurations of the corpus operators, each exposed as a query over a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from earshot.execution import materialize
from earshot.llm import bpe, licenses, mixing, pii, quality, repeats, toxicity, urls
from earshot.llm.jaccard_join import JaccardJoin
from earshot.llm.license_catalog import default_catalog
from earshot.llm.minhash import MinHasher

URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)
# Training mixture: curated sources by domain (all other sources map to "web"), and the weights for each level.
CURATED_DOMAINS = {
    "encyclopedic": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
MIXTURE = mixing.Mixture(
    levels=(
        mixing.MixtureLevel(
            "domain", {"web": 0.45, "encyclopedic": 0.2, "news": 0.2, "forums": 0.15}
        ),
        mixing.MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, other=0.02
        ),
        mixing.MixtureLevel("source"),
    ),
    max_epochs=2.0,
)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column that maps each row's source to its mixture domain."""
    curated = (
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*curated, lit("web")))


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return bpe.load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the fixed thresholds and the isolation forest."""
    evaluated = quality.evaluate_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts and spans per document, including the spans of terms that would disclose PII."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.sanitize(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.DETECTORS
        ),
        sha2(format_spans(filter_spans(*pii.DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates into connected components using an exact Jaccard similarity join."""
    return JaccardJoin().components(read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch it appears in."""
    docs = with_domain(read(spark, data_dir, "documents"))
    doc_sizes = materialize(
        docs.select(
            "doc_id", "domain", "lang", "source", mixing.word_count().alias("n_tokens")
        )
    )
    return mixing.sample_mixture(doc_sizes, MIXTURE, col("n_tokens"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on rule and word-list labels."""
    pages = read(spark, data_dir, "pages")
    return urls.filter_urls(
        pages, URL_RULES, urls.train_url_model(urls.label_by_lists(pages, URL_RULES))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    result_col = default_tokenizer(tokenizer_dir).round_trip("text")
    encoded = (
        read(spark, data_dir, "documents")
        .select("doc_id", result_col.alias("trip"))
        .select("doc_id", "trip.*")
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licenses whose text or notice matches all or part of each document."""
    return licenses.scan_licenses(
        read(spark, data_dir, "documents"), default_catalog(spark)
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates that share a MinHash LSH band and pass exact verification."""
    return MinHasher().near_duplicates(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, returning per-document removal counts and a hash of the remainder."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
