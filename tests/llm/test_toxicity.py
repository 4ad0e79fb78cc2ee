"""All abusive text in these tests is synthetic."""

import random

import numpy as np
import pytest

from clickhub.llm.label_model import ABSTAIN, NEGATIVE, POSITIVE, UNLABELLED, LabelModel
from clickhub.llm.queries import held_out, toxicity_scores
from clickhub.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import corpora
from tests.llm.corpora import values_sorted_by_id, documents, generate_text
from tests.support import values

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.7]
    votes = np.where(
        (rng.random((len(y_true), 5)) < accuracies) == y_true[:, None],
        POSITIVE,
        NEGATIVE,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    correlated_votes = np.where(
        rng.random((len(y_true), 2)) < 0.95, votes[:, 4:], ABSTAIN
    )
    votes = np.hstack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), UNLABELLED))

    assert model.accuracies == pytest.approx([*accuracies, 0.7, 0.7], abs=0.03)
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    majority = (votes == POSITIVE).sum(axis=1) > (votes == NEGATIVE).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean(majority == y_true) + 0.05
    )


def test_held_out_recall_and_precision_meet_thresholds(large_sample):
    scores = values_sorted_by_id(
        toxicity_scores(large_sample.spark, large_sample.path), "held_out", "predicted"
    )
    labels = corpora.read_table_rows(large_sample.path, "labels")
    pairs = [
        (row["toxic"], scores[row["doc_id"]][1])
        for row in labels
        if scores[row["doc_id"]][0]
    ]
    true_positives = pairs.count((1, 1))
    # About 5% of documents labelled toxic are junk text with no abusive words, which limits recall.
    assert true_positives >= 0.9 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((0, 1))) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60)
        + f" grok{generate_text(rng, 1)} grok{generate_text(rng, 1)}" * (n % 4 == 0)
        for n in range(200)
    ]
    docs_df = documents(spark, texts)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    results = []
    for name, toxic_col in (
        ("true", labels_df.toxic),
        ("flipped", labels_df.toxic.bitwiseXOR(held_out().cast("int"))),
    ):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.withColumn("toxic", toxic_col).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(
            values_sorted_by_id(toxicity_scores(spark, f"{tmp_path}/{name}"), "score")
        )
    assert results[0] == results[1]
    assert [score >= 0.5 for score in results[0]] == [n % 4 == 0 for n in range(200)]


def test_handles_edge_case_rows_without_valid_labels(spark):
    rng = random.Random(2)
    toxic_texts = [
        "You stupid idiot!",
        f"{generate_text(rng, 40_000)} {'pathetic loser ' * 2}",
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        f"{generate_text(rng, 3000)} take out the trash",
        *toxic_texts,
        toxic_texts[0],
    ]
    docs_df = documents(spark, texts, [None, 1, 1, *range(3, len(texts))])
    docs_df = corpora.with_conflicting_columns(docs_df, "score", "label", "toxic")
    labels_df = spark.createDataFrame(
        [(None, 1), (3, None), (4, 0), (4, 1), (999, 1)], LABELS_SCHEMA
    )
    scored_rows = values(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df)),
        "text",
        "predicted",
        "score",
        "label",
    )
    assert len(scored_rows) == len(texts)
    for text, predicted, score, label in scored_rows:
        assert (predicted, label) == (text in toxic_texts, "mine") and 0 <= score <= 1


def test_positive_only_labels_do_not_cause_false_positives(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 80, vocabulary=50) + " stupid idiot" * (n < 30)
        for n in range(200)
    ]
    docs_df = documents(spark, texts)
    labels_df = spark.range(30).selectExpr("id doc_id", "1 toxic")
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df))
    assert values_sorted_by_id(scored_df, "predicted") == [n < 30 for n in range(200)]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    model = train_toxicity_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).collect() == []
