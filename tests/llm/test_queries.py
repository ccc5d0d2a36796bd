"""Tests for the production queries and the corpus pipeline."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from earshot.execution import materialize
from earshot.llm import queries, sql
from tests.llm.corpus import (
    replace_words,
    prose,
    table,
    with_conflicting_columns,
    random_words,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_jaccard_components_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql.statement("jaccard_components")).fetchall()
    assert sorted(
        map(tuple, queries.jaccard_components(spark, sample_dir).collect())
    ) == sorted(expected)


def test_bpe_round_trip_digests_match_library(spark, sample_dir, tokenizer_path):
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = reference_tokenizer.encode(
            doc["text"] or "", add_special_tokens=False
        ).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)


def test_toxicity_recall_and_false_positives_on_held_out_labels(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(queries.read(spark, sample_dir, "labels"), "doc_id").collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
    )


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_path):
    # The low-quality texts and the email address are synthetic.
    texts = {n: prose(n) for n in range(60)} | {
        n: " | ".join(random_words(n, 50)) for n in range(60, 70)
    }
    texts |= {
        70: None,
        71: "",
        72: texts[1],
        73: replace_words(texts[1], 40),
        74: f"{prose(74, 300)} ada@example.org",
    }
    rows = [
        (n, text, "en", "src1" if n in (1, 72, 73, 74) else "src0", None)
        for n, text in texts.items()
    ]
    rows += [
        rows[1],
        (75, prose(75, 30_000), None, None, 0),
        (None, prose(76), "en", "src1", 0),
    ]
    with_conflicting_columns(table(spark, rows, **COLUMNS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = table(
        spark,
        [(n, int(n < 60)) for n in range(66)],
        doc_id=pa.int64(),
        quality=pa.int32(),
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(row.doc_id for row in encoded)
    assert not doc_counts.keys() & {*range(60, 74), None}
    assert doc_counts[1] == doc_counts[74] == 2
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    decoded = {row.doc_id: reference_tokenizer.decode(row.token_ids) for row in encoded}
    assert decoded[1] == texts[1] and decoded[74] == f"{prose(74, 300)} [EMAIL]"
    assert all(row.n_chars == len(decoded[row.doc_id]) for row in encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, sample_dir, name, stage):
    result_df = materialize(
        stage(spark, with_conflicting_columns(table(spark, [], **COLUMNS)), sample_dir)
    )
    assert result_df.isEmpty()
    assert name == "bpe_encoding" or result_df.columns == list(COLUMNS)
