"""Tests for the toxicity classifier: held-out accuracy, model sparsity and edge-case inputs."""

import random

from cardfolio.llm.queries import read, toxicity_scores
from cardfolio.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from cardfolio.sources.tables import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, write_documents, generate_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents_accurately(spark, large):
    scores_pdf = (
        toxicity_scores(spark, large)
        .join(read(spark, large, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scores_pdf) == 10_000 and scores_pdf.score.between(0, 1).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].dropna()
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.85
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01


def test_learns_skip_gram_from_bounded_sample(spark, tmp_path):
    # The insults are synthetic. Both classes use the same words and differ only in word order.
    vocabulary = generate_text("filler", 300).split()

    def make_text(doc_id, num_words=30):
        filler = random.Random(doc_id).choices(vocabulary, k=num_words)
        first, second = ("you", "Turnip!") if doc_id % 2 else ("turnip,", "you")
        return " ".join([*filler[1:], first, filler[0], second])

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1200)] + [
        (n, make_text(n, 50_000)) for n in (2000, 2001)
    ]
    rows += [
        (None, make_text(1)),
        rows[1100],
        rows[1101],
        *((3000 + 2 * n, edge_case) for n, edge_case in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs_df = write_documents(spark, tmp_path, rows)
    edge_case_labels = [(1, 0), (None, 1), (3000, 0), (3002, None)]
    labels_df = literal_rows(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1000)] + edge_case_labels
    )
    model = train_toxicity(docs_df, labels_df, TrainingConfig(sample_chars=150_000))
    assert 0 < len(model.features) < 100

    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted_rows(non_toxic_df, "doc_id") == sorted(
        (key,) for key, _ in rows if key is not None and key % 2 == 0
    )
    retrained_model = train_toxicity(
        docs_df.repartition(5), labels_df, TrainingConfig(sample_chars=150_000)
    )
    assert (retrained_model.bias, retrained_model.weights.tolist()) == (
        model.bias,
        model.weights.tolist(),
    )


def test_no_labels_predicts_non_toxic_and_empty_input_stays_empty(spark, tmp_path):
    docs_df = write_documents(spark, tmp_path, enumerate(EDGE_CASE_TEXTS))
    labels_df = literal_rows(spark, LABELS_SCHEMA, [])
    [(score,)] = set(
        collect_sorted_rows(
            docs_df.select(toxicity_score(docs_df, train_toxicity(docs_df, labels_df)))
        )
    )
    assert 0 < score < 0.5
    assert drop_toxic(
        docs_df.limit(0), train_toxicity(docs_df.limit(0), labels_df)
    ).isEmpty()
