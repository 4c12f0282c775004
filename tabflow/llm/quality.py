"""Rank documents by quality with a Bradley-Terry model and filter out those below a quantile.

A document's strength is a linear function of its features, and document A is preferred to B with
probability ``sigmoid(strength_a - strength_b)``. Pairwise preferences only determine differences in
strength, so the threshold is chosen after training, as a quantile of the corpus-wide strengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import to_list_array
from tabflow.llm.corpus import Corpus, doc_id, text
from tabflow.llm.quality_features import extract_text_features
from tabflow.llm.tasks import Columns, map_texts, map_text_column
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics

_N_FEATURES = extract_text_features(pa.array([""])).shape[1]
_NEWTON_STEPS = 50
# The quantile is estimated from a histogram of all documents with at most twice this many bins.
_BINS = 20_000
# Sampling pre-filters to about twice the target row count plus this margin, so enough rows remain.
_SAMPLE_MARGIN_ROWS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the ranking model."""

    # Maximum number of labelled documents to train on, half from each class.
    max_labelled: int = 20_000
    # Each training document is paired with this many documents of the opposite class.
    pairs_per_document: int = 4
    ridge: float = 1e-4
    # Fraction of the corpus to reject. By default, chosen to minimise errors over all labels.
    reject_share: float | None = None
    seed: int = 0


class QualityRanking:
    """Rank a corpus with a model trained on ``labels`` (``doc_id``, ``quality``) to prefer 1 to 0.

    Scores depend only on the full text, so identical texts and duplicate rows get the same score
    and are kept or rejected together. Null text is scored as an empty string. Null labels, labels
    for unknown ids and conflicting labels are ignored. Rows with a null id are scored but excluded
    from training. If either class is missing, all scores are 0.5 and all rows are kept. Other
    columns are never used as features, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ):
        labels, (n_good, n_bad) = materialise_table_with_metrics(
            _filter_valid_labels(docs, labels),
            "count_if(is_good)",
            "count_if(NOT is_good)",
        )
        good_sample = _sample_labels(labels.filter("is_good"), n_good, training)
        bad_sample = _sample_labels(labels.filter("NOT is_good"), n_bad, training)
        features, is_good = _collect_training_examples(
            docs, good_sample.union(bad_sample)
        )
        self.weights = fit_pairwise_ranker(
            features, *_build_training_pairs(is_good, training), training.ridge
        )
        self._corpus = Corpus(docs)
        self._strengths = materialise_as_table(self._corpus.select(self._strength()))
        self.threshold = self._find_threshold(labels, training.reject_share)

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` and ``kept`` for each row.

        The score is the probability of being preferred to a document exactly at the threshold, so
        rows scoring at least 0.5 are kept.
        """
        score = _score(F.col("strength"), self.threshold)
        return self._strengths.drop("doc_key").withColumns(
            {"score": score, "kept": score >= 0.5}
        )

    def kept(self) -> DataFrame:
        """Return the rows that meet the quality threshold."""
        rejected = self._strengths.filter(
            _score(F.col("strength"), self.threshold) < 0.5
        )
        return self._corpus.without(rejected.select("doc_key").distinct())

    def _strength(self) -> Column:
        weights = self.weights
        strength = map_text_column(
            lambda texts: (extract_text_features(texts) * weights).sum(axis=1), "double"
        )
        return strength.alias("strength")

    def _find_threshold(self, labels: DataFrame, reject_share: float | None) -> float:
        # Features lie in [0, 1], so the absolute strength is bounded by the weights' L1 norm.
        bin_width = float(np.abs(self.weights).sum()) / _BINS
        if not bin_width:
            return 0.0
        grouped = self._strengths.groupBy(
            "doc_id", F.floor(F.col("strength") / bin_width).alias("bin")
        )
        histogram = (
            grouped.count()
            .join(labels, "doc_id", "left")
            .groupBy("bin")
            .agg(F.sum("count"), F.count_if("is_good"), F.count_if(~F.col("is_good")))
        )
        bins, *counts = (
            column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
        )
        # Cutoff i rejects the first i bins and can lie anywhere in the gap before the next bin.
        n_rejected, n_good, n_bad = (np.cumsum(np.append(0, count)) for count in counts)
        gaps = (
            np.array([np.append(bins[0] - 2, bins) + 1, np.append(bins, bins[-1] + 2)])
            * bin_width
        )
        if reject_share is None:
            errors = n_good + (n_bad[-1] - n_bad)
        else:
            errors = np.abs(n_rejected - reject_share * n_rejected[-1])
        # Break ties by choosing the cutoff with the widest margin on both sides.
        low, high = gaps[:, errors == errors.min()]
        midpoint = (low[0] + high[-1]) / 2
        candidates = np.clip(midpoint, low, high)
        return float(candidates[np.abs(candidates - midpoint).argmin()])


def fit_pairwise_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimise the mean pairwise logistic loss plus a ridge penalty."""
    weights = np.zeros(features.shape[1])
    if not len(winners):
        return weights
    differences = features[winners] - features[losers]

    def loss(candidate: np.ndarray) -> float:
        penalty = ridge / 2 * candidate @ candidate
        return np.logaddexp(0, -(differences @ candidate)).mean() + penalty

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - differences.T @ error_prob / len(error_prob)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _score(strength: Column, threshold: float) -> Column:
    return 1 / (1 + F.exp(threshold - strength))


def _filter_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    binary_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        doc_id(), "quality"
    )
    label_means = binary_labels.groupBy("doc_id").agg(F.avg("quality").alias("mean"))
    consistent = label_means.filter("mean IN (0, 1)").selectExpr(
        "doc_id", "mean = 1 AS is_good"
    )
    return consistent.join(docs.select(doc_id()).distinct(), "doc_id")


def _sample_labels(
    labels: DataFrame, n_rows: int, training: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_labelled // 2`` of the ``n_rows`` labels by taking the lowest hashes.

    High hashes are filtered out first, because the limit alone would send a full sample from every
    partition to a single task.
    """
    sample_size = training.max_labelled // 2
    id_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    fraction = (2 * sample_size + _SAMPLE_MARGIN_ROWS) / max(n_rows, 1)
    return (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def _collect_training_examples(
    docs: DataFrame, sampled_labels: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of the sampled documents (at most ``max_labelled``)."""

    def featurise_chunk(chunk: pa.RecordBatch) -> Columns:
        offsets = np.arange(len(chunk) + 1) * _N_FEATURES
        features = to_list_array(extract_text_features(chunk["text"]).ravel(), offsets)
        return {
            "doc_id": chunk["doc_id"],
            "is_good": chunk["is_good"],
            "features": features,
        }

    labelled_docs = docs.select(doc_id(), text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurised = map_texts(
        labelled_docs,
        featurise_chunk,
        "doc_id long, is_good boolean, features array<double>",
    )
    # Deduplicate so that each id contributes one training example.
    sample = featurised.groupBy("doc_id", "is_good").agg(
        F.min("features").alias("features")
    )
    sample = sample.toArrow().sort_by("doc_id")
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, _N_FEATURES), sample["is_good"].to_numpy()


def _build_training_pairs(
    is_good: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the winner and loser row indices of training pairs that cover every document."""
    good_indices = np.flatnonzero(is_good)
    bad_indices = np.flatnonzero(~is_good)
    if not len(good_indices) or not len(bad_indices):
        return good_indices[:0], bad_indices[:0]
    rng = np.random.default_rng(training.seed)
    n_pairs = training.pairs_per_document * max(len(good_indices), len(bad_indices))
    return np.resize(good_indices, n_pairs), rng.permutation(
        np.resize(bad_indices, n_pairs)
    )
