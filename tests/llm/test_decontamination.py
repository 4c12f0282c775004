"""Tests that winnowing flags the same words as a brute-force comparison of every window."""

from collections import Counter, defaultdict

import pytest

from tabflow.llm import plain_sql, queries
from tabflow.llm.decontamination import Contamination
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    split_normalised_words,
    generate_text,
)
from tests.support.compare import assert_matches_sql, rows


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_hits(input_rows, items, width=10):
    items_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_normalised_words(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            items_by_window[tuple(words[i : i + width])].add(item_id)
    results = Counter()
    for doc_id, text, *_ in input_rows:
        words = split_normalised_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_window)):
            for i in range(len(words) - length + 1):
                if item_ids := items_by_window.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        results[
            doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids - {None}))
        ] += 1
    return results


def collect_hits(contamination):
    return Counter(
        (*row[:3], tuple(row["items"])) for row in contamination.report().collect()
    )


@pytest.mark.parametrize(("vocabulary", "gram"), [(2, 5), (3, 2), (300, 5), (300, 10)])
def test_finds_every_shared_window(spark, tiny_tasks, vocabulary, gram):
    items = [(i, generate_text(i, 6 + i, vocabulary)) for i in range(14)]
    quotes = {
        i: "-".join(items[i % 14][1].upper().split()[i % 5 :]) for i in range(100, 300)
    }
    input_rows = [
        (i, f"{generate_text(i, i % 40, vocabulary)}, {quote}")
        for i, quote in quotes.items()
    ]
    contamination = Contamination(
        documents(spark, input_rows), make_benchmark_df(spark, items), gram=gram
    )
    assert collect_hits(contamination) == expected_hits(input_rows, items)


def test_edge_case_documents_and_benchmark_items(spark, odd_docs):
    passage = " ".join(generate_text(1, 70).split()[55:])
    items = [(1, None), (2, "?!"), (3, "ONE"), (4, passage), (4, passage), (5, "école")]
    items.append((None, "y z"))
    contamination = Contamination(odd_docs, make_benchmark_df(spark, items))
    assert collect_hits(contamination) == expected_hits(make_edge_case_rows(), items)
    clean_docs = contamination.clean()
    assert clean_docs.columns == odd_docs.columns
    assert rows(clean_docs, "doc_id") == Counter(
        (i,) for i in (1, 2, 3, 9, 11, 12, None, 2**62)
    )


def test_items_with_shared_instruction_prefix(spark):
    instruction = generate_text(0, 30)
    items = [(i, f"{instruction} {generate_text(i, 12)}") for i in range(1, 400)]
    input_rows = [
        (i, f"x{i} {instruction if i % 2 else items[i][1][-70:]}") for i in range(60)
    ]
    contamination = Contamination(
        documents(spark, input_rows), make_benchmark_df(spark, items)
    )
    assert collect_hits(contamination) == expected_hits(input_rows, items)
    assert "array" not in contamination._found.schema.simpleString()


def test_empty_tables(spark, odd_docs, no_docs):
    contamination = Contamination(odd_docs, make_benchmark_df(spark, []))
    assert collect_hits(contamination) == expected_hits(make_edge_case_rows(), [])
    assert not collect_hits(
        Contamination(no_docs, make_benchmark_df(spark, [(1, "a b")]))
    )


def test_sample_matches_reference_sql(spark, sample_dir, sample_db):
    result = queries.benchmark_overlap(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_db, plain_sql.BENCHMARK_OVERLAP)
