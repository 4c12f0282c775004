"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabflow.llm import queries
from tabflow.llm.context_tree import byte_events, add_ctw_log_probs, assign_branches
from tabflow.llm.lm_scoring import score_documents
from tabflow.llm.words import TokenizedTexts
from tests.llm.corpora import (
    HASH_COLLISION_PAIR,
    documents,
    lower,
    make_edge_case_rows,
    split_on_whitespace,
)


def iter_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, context bytes nearest first, bit) for each bit of text."""
    data = (
        b"\xfe" * depth + " ".join(split_on_whitespace(lower(text))).encode() + b"\xff"
    )
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index]


@cache
def weighted(seen, level, depth):
    """Return a node's exact weighted probability given its observed (context, bit) pairs."""
    counts = Counter()
    estimate = Fraction(1)
    children = defaultdict(tuple)
    for context, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        children[context[level : level + 1]] += ((context, bit),)
    if level == depth or not seen:
        return estimate
    return (
        estimate + math.prod(weighted(c, level + 1, depth) for c in children.values())
    ) / 2


def compute_context_tree_score(text, training_texts, depth):
    """Sum log10(P(training bits plus this bit) / P(training bits)) over the bits of the text."""
    trees = defaultdict(tuple)
    for prefix, context, bit in (
        event
        for train_text in training_texts
        for event in iter_bit_contexts(train_text, depth)
    ):
        trees[prefix] += ((context, bit),)
    return sum(
        math.log10(
            weighted((*trees[prefix], (context, bit)), 0, depth)
            / weighted(trees[prefix], 0, depth)
        )
        for prefix, context, bit in iter_bit_contexts(text, depth)
    )


def expected_baseline(rows, is_train):
    tokens = [[*split_on_whitespace(lower(text)), None] for _, text, *_ in rows]
    counts = Counter(
        token
        for row, doc_tokens in zip(rows, tokens)
        if is_train(row[0])
        for token in doc_tokens
    )
    n_train_tokens = counts.total()

    def score(doc_tokens):
        return math.fsum(
            math.log10((counts[t] + 1) / (n_train_tokens + len(counts) + 1))
            for t in doc_tokens
        )

    return Counter(
        (
            row[0],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            n_train_tokens,
            round(score(doc_tokens), 4),
        )
        for row, doc_tokens in zip(rows, tokens)
    )


def collect_baseline(scores):
    return Counter(
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
        for r in scores
    )


@pytest.mark.parametrize(("depth", "max_frequent"), [(2, 1000), (4, 6)])
def test_scores_match_exact_ctw_reference(spark, depth, max_frequent):
    texts = [
        "the cat  the hat",
        "The bat\nthe é",
        "abab abab",
        "",
        "the rat é",
        "Zq",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    scores = score_documents(docs, F.col("doc_id") < 4, depth, max_frequent).collect()
    assert {row.doc_id: row.score for row in scores} == pytest.approx(
        {
            i: compute_context_tree_score(text, texts[:4], depth)
            for i, text in enumerate(texts)
        },
        rel=1e-7,
    )
    assert collect_baseline(scores) == expected_baseline(
        list(enumerate(texts)), lambda i: i < 4
    )


@pytest.mark.parametrize(("depth", "max_events"), [(3, 1), (4, 3), (6, 2)])
def test_skewed_contexts_are_split_without_changing_scores(spark, depth, max_events):
    texts = [
        " ".join(f"{a}{b}{c}ing" for a in "ab" for b in "cd" for c in "ef"),
        "king acein zing",
    ]
    train_events, held_out_events = (
        byte_events(TokenizedTexts(pa.array([text])), depth)[0].to_pylist()
        for text in texts
    )
    input_rows = [
        (event, n, train_events.count(event))
        for event, n in Counter(train_events + held_out_events).items()
    ]
    counts = spark.createDataFrame(input_rows, "event long, n_all long, n_train long")

    branches = (
        assign_branches(counts, depth, max_events).groupBy("branch").count().collect()
    )
    assert len({branch.bit_length() for branch, _ in branches}) == depth - 1
    assert all(n <= max_events or branch >= 256**depth for branch, n in branches)
    log_probs = dict(
        add_ctw_log_probs(counts, depth, max_events)
        .select("event", "log10_p")
        .collect()
    )
    assert [
        sum(map(log_probs.get, events)) for events in (train_events, held_out_events)
    ] == pytest.approx(
        [compute_context_tree_score(text, texts[:1], depth) for text in texts], rel=1e-7
    )


def test_scores_all_edge_case_rows(odd_docs):
    scores = score_documents(odd_docs, F.col("doc_id") % 2 == 0).collect()
    assert collect_baseline(scores) == expected_baseline(
        make_edge_case_rows(), lambda i: i is not None and i % 2 == 0
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_distinguishes_words_with_colliding_hashes(spark):
    input_rows = [*enumerate(f"{word} " * 50 for word in HASH_COLLISION_PAIR)]
    scores = score_documents(
        documents(spark, input_rows), F.col("doc_id") == 0
    ).collect()
    assert {row.doc_id: row.n_known for row in scores} == {0: 51, 1: 1}


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    (row,) = score_documents(documents(spark, [(1, "ab  c")]), F.lit(False)).collect()
    assert (row.n_bytes, row.bits_per_byte, row.base_score) == (5, pytest.approx(8), 0)
    assert score_documents(no_docs, F.lit(True)).collect() == []


def test_model_predicts_held_out_sample_texts(spark, sample_dir, sample_rows):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    scores = queries.context_tree_scores(spark, sample_dir).collect()
    assert collect_baseline(scores) == expected_baseline(sample_rows, is_train)
    assert all(row.held_out != is_train(row.doc_id) for row in scores)
    code_lengths = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert code_lengths[len(code_lengths) // 2] < 2.6
