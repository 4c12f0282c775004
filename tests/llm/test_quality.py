"""Test Bradley-Terry quality ranking: model fit, threshold selection and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import queries
from tabflow.llm.quality import QualityRanking, TrainingConfig, fit_pairwise_ranker
from tabflow.llm.quality_features import extract_text_features
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.compare import rows

# Synthetic documents with IDs from 100: even IDs are high quality, odd IDs are all-caps spam.
LABELLED_DOCS = [
    (
        i,
        (
            generate_text(i, i)
            if i % 2 == 0
            else generate_text(i, i, 4).upper().replace(" ", "!! ")
        ),
    )
    for i in range(100, 160)
]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    pairs = rng.integers(500, size=(2, 40_000))
    first_wins = (
        rng.logistic(size=40_000) < (features[pairs[0]] - features[pairs[1]]) @ weights
    )
    winners, losers = np.where(first_wins, pairs, pairs[::-1])
    assert fit_pairwise_ranker(features, winners, losers, 1e-6) == pytest.approx(
        weights, abs=0.06
    )


def test_scores_match_all_pairs_gradient_descent_with_optimal_threshold(spark):
    input_rows = LABELLED_DOCS + [
        (i, f"{generate_text(i, 40)} {'BUY!! ' * i}") for i in range(0, 100, 4)
    ]
    features = {
        doc_id: extract_text_features(pa.array([text]))[0]
        for doc_id, text in input_rows
    }
    # There is only one negative example, so every positive example is paired with it.
    positive_ids, weights = range(100, 160, 2), 0 * features[101]
    differences = np.array(
        [features[doc_id] - features[101] for doc_id in positive_ids]
    )
    for _ in range(20_000):
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        weights += 0.1 * (
            misrank_probs @ differences / len(positive_ids) - 0.01 * weights
        )
    raw_scores = {
        doc_id: doc_features @ weights for doc_id, doc_features in features.items()
    }
    threshold = (
        raw_scores[101] + min(raw_scores[doc_id] for doc_id in positive_ids)
    ) / 2

    labels = make_labels_df(
        spark, [(101, 0), *((doc_id, 1) for doc_id in positive_ids)]
    )
    scores = QualityRanking(
        documents(spark, input_rows), labels, TrainingConfig(ridge=0.01)
    ).scores()
    expected = {
        doc_id: 1 / (1 + np.exp(threshold - raw_score))
        for doc_id, raw_score in raw_scores.items()
    }
    assert dict(scores.select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=1e-3
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, LABELLED_DOCS + make_edge_case_rows())
    valid_labels = [(i, 1 - i % 2) for i in range(100, 140)]
    edge_case_labels = [(100, 1), (140, 0), (140, 1), (141, None), (None, 0), (999, 0)]
    ranking = QualityRanking(
        docs,
        make_labels_df(spark, valid_labels + edge_case_labels),
        TrainingConfig(max_labelled=20),
    )
    scores = ranking.scores().collect()
    by_id = {row.doc_id: row for row in scores}

    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert all(by_id[i].kept == (i % 2 == 0) for i, _ in LABELLED_DOCS)
    assert by_id[1].score == by_id[2].score
    filtered_docs = ranking.kept()
    assert filtered_docs.columns == docs.columns
    assert rows(filtered_docs, "doc_id") == rows(
        ranking.scores().filter("kept"), "doc_id"
    )
    baseline = QualityRanking(
        docs.repartition(2),
        make_labels_df(spark, valid_labels),
        TrainingConfig(max_labelled=20),
    )
    assert (baseline.threshold, *baseline.weights) == (
        ranking.threshold,
        *ranking.weights,
    )


def test_rejects_configured_fraction_of_corpus(spark):
    labels = make_labels_df(spark, [(100, 1), (101, 0)])
    ranking = QualityRanking(
        documents(spark, LABELLED_DOCS), labels, TrainingConfig(reject_share=0.8)
    )
    assert ranking.kept().count() == pytest.approx(12, abs=1)


def test_keeps_all_documents_when_no_preference_pairs_exist(spark, odd_docs, no_docs):
    labels = make_labels_df(spark, [(4, 0), (5, 0)])
    assert rows(QualityRanking(odd_docs, labels).scores(), "score", "kept") == {
        (0.5, True): 18
    }
    assert QualityRanking(no_docs, labels).kept().collect() == []


def test_model_predicts_held_out_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = rows(predictions, "quality", "predicted")
    assert (
        confusion_matrix[1, 1] > 49 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    )
