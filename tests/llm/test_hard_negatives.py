"""Tests for hard negative mining against brute-force scoring of every row for every anchor."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm.hard_negatives import IndexConfig, NegativeMiner
from tabflow.llm.multi_index import (
    Codebooks,
    MultiIndex,
    Points,
    TopKBuffers,
    cells_by_bound,
)
from tests.support.compare import multiset, rows

CONFLICTING_COLUMN_NAMES = (
    "vector cell windows window task shard block score rank first count".split()
)


def embeddings(spark, input_rows, label_type="int"):
    df = spark.createDataFrame(
        input_rows, f"vec_id long, embedding array<double>, label {label_type}"
    )
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def expected_triples(input_rows, every: int) -> Counter:
    valid_rows = {}
    for vec_id, embedding, label in input_rows:
        if None not in (vec_id, embedding, label) and None not in embedding:
            if all(abs(x) < 1e15 for x in embedding):
                row = (label, [math.floor(256 * x) for x in embedding])
                valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = Counter()
    for anchor, (label, vector) in valid_rows.items():
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, (other_label, other_vector) in valid_rows.items()
            if vec_id != anchor and anchor % every == 0
        )
        positives = [
            (vec_id, -cost) for cost, vec_id, same_label in ranked if same_label
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, same_label in ranked if not same_label
        ]
        for positive, pos_score in positives[:5]:
            hard_negatives = [
                row
                for row in negatives
                if 50 * pos_score <= 100 * row[1] <= 95 * pos_score
            ]
            for rank, (negative, neg_score) in enumerate(hard_negatives[:3], 1):
                triples[anchor, positive, rank, negative, pos_score, neg_score] += 1
    return triples


def make_edge_case_vectors() -> list[tuple]:
    """Return coarse vectors with many ties (a third are identical), plus malformed rows."""
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 7)) / 64
    vectors[::3] = vectors[1]
    input_rows = [
        (n - 20, vector.tolist(), int(rng.integers(4)))
        for n, vector in enumerate(vectors)
    ]
    degenerate = [
        None,
        [],
        [0.5],
        [0.0] * 7,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e300],
        [-1e-9],
    ]
    large = [[3e6 + 0.3, 1.1], [2.9e6 + 0.7, 3.3], [2.1e6 + 0.9, -0.7]]
    input_rows += [
        (1000 + 5 * n, vector, n // 2 % 2)
        for n, vector in enumerate(large + degenerate)
    ]
    ones = [1.0] * 7
    return [
        *input_rows,
        *input_rows[:30],
        (2000, ones, None),
        (None, ones, 1),
        (2005, ones, 9),
        (5, ones, 9),
    ]


@pytest.mark.parametrize(
    "layout", [IndexConfig(), IndexConfig(n_words=3, sample_rows=20, shard_rows=40)]
)
def test_edge_case_rows_match_brute_force(spark, layout):
    miner = NegativeMiner(embeddings(spark, make_edge_case_vectors()), layout=layout)
    expected = expected_triples(make_edge_case_vectors(), every=5)
    assert len(expected) > 500 and max(triple[-1] for triple in expected) > 2**53
    assert rows(miner.triples(F.col("vec_id") % 5 == 0)) == expected


def test_search_prunes_shards_of_other_clusters(spark, caplog):
    rng = np.random.default_rng(3)
    centres = np.tile(np.eye(8), 2)[rng.integers(8, size=1200)]
    vectors = centres * rng.uniform(0.8, 1, (1200, 1)) + rng.normal(0, 0.02, (1200, 16))
    input_rows = [
        (n, vector.tolist(), int(rng.integers(3))) for n, vector in enumerate(vectors)
    ]
    with caplog.at_level("INFO", "tabflow.llm.hard_negatives"):
        miner = NegativeMiner(
            embeddings(spark, input_rows), layout=IndexConfig(n_words=8, shard_rows=60)
        )
        triples = rows(miner.triples(F.col("vec_id") % 2 == 0))
    assert triples == expected_triples(input_rows, every=2) and triples.total() > 8000
    visits = [record.args for record in caplog.records if "visits" in record.msg]
    assert len(visits) == 2 and all(
        0 < actual < 0.2 * possible for actual, possible in visits
    )


def test_margin_bounds_are_inclusive(spark):
    negatives = [
        (vec_id, [score], "dog")
        for vec_id, score in enumerate([96.0, 95.0, 50.0, 49.0], 2)
    ]
    input_rows = [(0, [1.0], "cat"), (1, [100.0], "cat"), *negatives]
    miner = NegativeMiner(embeddings(spark, input_rows, "string"), scale=1)
    triples = miner.triples(F.col("vec_id") == 0)
    assert rows(triples) == multiset((0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50))


def test_empty_table_returns_no_triples(spark):
    assert NegativeMiner(embeddings(spark, [])).triples(F.lit(True)).collect() == []


def test_full_top_k_buffer_breaks_ties_by_smaller_id():
    top_k = TopKBuffers(np.array([[0]]), np.array([[9]]), n_best=2)
    for ids, scores in (([7, 5], [3, 3]), ([8, 6, -1], [3, 3, 2]), ([9], [3])):
        top_k.offer(np.zeros(len(ids), int), np.array(scores), np.array(ids))
    assert top_k.ids.tolist() == [[[5, 6]]] and top_k.scores.tolist() == [[[3, 3]]]


def test_each_cell_is_yielded_once_in_descending_bound_order():
    first, second = np.random.default_rng(1).integers(0, 9, (2, 6)).astype(float)
    bounds, cells = zip(*cells_by_bound(first, second))
    assert sorted(cells) == list(range(36)) and list(bounds) == sorted(
        bounds, reverse=True
    )
    assert list(bounds) == np.add.outer(first, second).ravel()[list(cells)].tolist()


@pytest.mark.parametrize("sizes", [(1, 5), (5, 1), (2, 7), (7, 2)])
def test_cell_order_with_unequal_codeword_counts(sizes):
    first, second = (np.random.default_rng(size).random(size) for size in sizes)
    cells = [cell for _, cell in cells_by_bound(first, second)]
    assert cells == np.argsort(-np.add.outer(first, second).ravel()).tolist()


def test_search_on_clustered_data_is_exact_and_prunes_most_candidates():
    rng = np.random.default_rng(2)
    subvectors = [
        rng.normal(0, 60, (12, 16))[rng.integers(12, size=8000)] for _ in range(2)
    ]
    vectors = np.rint(np.hstack(subvectors) + rng.normal(0, 4, (8000, 32))).astype(
        np.int64
    )
    points = Points(np.arange(8000), rng.integers(3, size=8000), vectors)
    codebooks = Codebooks.fit(vectors[:1000], 12)
    queries = points[:100]
    scores = queries.vectors @ vectors.T
    upper_bounds = scores.max(axis=1, keepdims=True) * 95 // 100
    top_k = TopKBuffers(upper_bounds // 2, upper_bounds, n_best=3)

    index = MultiIndex(codebooks, points, codebooks.cells(vectors))
    assert index.search(queries, top_k, same_label=False) < 0.1 * scores.size
    scores[(scores > upper_bounds) | (queries.labels[:, None] == points.labels)] = -1
    assert np.array_equal(top_k.ids[:, 0], np.argsort(-scores, kind="stable")[:, :3])
