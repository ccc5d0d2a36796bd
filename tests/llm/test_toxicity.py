"""Test toxicity scoring on held-out texts. All abusive text is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from earshot.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity_model
from tests.llm.corpus import make_documents_df, prose, table

INSULTS = ("you idiot", "stupid moron", "zorblat", "you zorblatting grunkle")


def make_text(seed):
    insult = INSULTS[seed // 5 % 4] if seed % 5 == 0 else "you"
    return f"{prose(seed, 20 + seed % 30)} {insult} {prose(-seed, 20)} {insult}"


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((n, make_text(n)) for n in range(500)),
            (0, make_text(0)),
            (500, None),
            (None, "x"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            *((n, int(n % 5 == 0)) for n in range(500)),
            (500, 0),
            (1, None),
            (None, 1),
            (9999, 1),
        ],
    )
    return train_toxicity_model(
        docs_df, labels_df, ToxicitySettings(max_training_rows=400)
    )


def test_classifies_held_out_texts(spark, model):
    scores = dict(
        score_toxicity(
            make_documents_df(spark, [(n, make_text(n)) for n in range(1000, 1200)]),
            model,
        ).collect()
    )
    assert sum((score >= 0.3) == (n % 5 == 0) for n, score in scores.items()) >= 196
    assert "zorblat" in model.lexicon and "you" not in model.lexicon


def test_detects_obfuscated_abuse(spark, model):
    obfuscated_text = (
        make_text(1000).replace("idiot", "1d!0t", 1).replace("idiot", "I.D.I.O.T!")
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, obfuscated_text)]), model)
        .first()
        .score
        >= 0.3
    )


def test_every_row_has_a_score(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "?!"), (3, prose("long", 400_000))]
    scored_rows = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        all(0 <= row.score <= 1 for row in scored_rows)
        and dict(scored_rows)[1] == dict(scored_rows)[2] < 0.3
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_model_without_training_data_scores_zero(spark):
    untrained_model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, make_text(0))]), untrained_model)
        .first()
        .score
        == 0
    )
