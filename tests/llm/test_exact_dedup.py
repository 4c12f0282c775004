"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabflow.llm import exact_dedup, plain_sql, queries
from tabflow.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import documents, lower, make_edge_case_rows
from tests.support.compare import assert_matches_sql, rows


def expected_duplicates(
    input_rows, digest=lambda text: hashlib.sha256(text.encode()).hexdigest()
):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in input_rows:
        ids_by_text[lower(text)].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda i: (i is not None, i), reverse=True)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, digest(text))
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert rows(find_exact_duplicates(odd_docs)) == expected_duplicates(
        make_edge_case_rows()
    )
    assert find_exact_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("most_salted", [exact_dedup.MAX_SALTED_DIGESTS, 5])
def test_skewed_duplicates_are_merged_across_salts(spark, monkeypatch, most_salted):
    monkeypatch.setattr(exact_dedup, "MAX_SALTED_DIGESTS", most_salted)
    input_rows = [(i, "Flood" if i % 3 else f"text {i % 200}") for i in range(1500)]
    assert rows(
        find_exact_duplicates(documents(spark, input_rows), salts=2)
    ) == expected_duplicates(input_rows)


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    input_rows = list(enumerate(["ab", "AB", "cd", "ef", "cd", "xyz", "xyz", "q"]))
    duplicates = find_exact_duplicates(
        documents(spark, input_rows), digest=F.char_length
    )
    assert rows(duplicates) == expected_duplicates(input_rows, len)


def test_sample_matches_reference_sql(spark, sample_dir, sample_db):
    result = queries.exact_duplicates(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_db, plain_sql.EXACT_DUPLICATES)
