"""Test the corpus pipeline stages individually and end to end."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import rows


def write_tables(spark, data_dir, docs, labels=(), items=()):
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_filters_deduplicates_decontaminates_mixes_and_shards(spark, tmp_path):
    clean = [(i, generate_text(i, 100), "ab"[i % 2]) for i in range(60)]
    # Synthetic spam, duplicates of clean documents, and a document that quotes the benchmark.
    spam = [(i, "BUY!! NOW!! " * i, "a") for i in range(60, 80)]
    duplicates = [
        (80, clean[1][1], "a"),
        (81, replace_random_words(clean[3][1], 1, 1), "a"),
    ]
    contaminated = [(82, f"{generate_text(82, 88)} {generate_text(999, 12)}", "b")]
    docs = documents(spark, clean + spam + duplicates + contaminated)
    labels = [(i, int(i < 60)) for i in range(0, 80, 2)]
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, generate_text(999, 30))]
    )

    result = corpus_pipeline.run(spark, data_dir)
    doc_counts = rows(result, "doc_id", "text", "source")
    assert (
        set(clean[1::2]) < doc_counts.keys() < set(clean)
        and max(doc_counts.values()) == 2
    )
    assert rows(result, "source") == {("a",): 20, ("b",): 40}
    assert Counter(rows(result, "shard").values()) == {7: 4, 8: 4}
    assert len(result.inputFiles()) == 8
    for file in result.inputFiles():
        slots = pq.ParquetFile(file.removeprefix("file:")).read()["slot"].to_pylist()
        assert "/shard=" in file and slots == list(range(len(slots)))


def test_handles_edge_case_rows(spark, tmp_path, odd_docs):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, odd_docs))
    assert sorted(result.columns) == sorted(odd_docs.columns)
    assert rows(result, "doc_id", "text", "source").keys() <= set(make_edge_case_rows())
    assert {doc_id for (doc_id,) in rows(result, "doc_id")} == {-3, 4, *range(6, 13)}


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality", 18),
        ("near_duplicates", 13),
        ("decontamination", 16),
        # Three copies of the 11 documents from the small sources, plus two of the three books.
        ("mixing", 35),
        ("sharding", 18),
    ],
)
def test_stage_preserves_columns_of_any_name_and_type(
    spark, tmp_path, odd_docs, name, n_rows
):
    data_dir = write_tables(spark, tmp_path, odd_docs, items=[(1, "one")])
    docs = odd_docs.selectExpr(
        "*", "map(1, array('x')) AS `a.b c`", "date(NULL) AS `text `"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert sorted(result.columns) == sorted(docs.columns)
    passthrough_values = [(row["a.b c"], row["text "]) for row in result.collect()]
    assert passthrough_values == [({1: ["x"]}, None)] * n_rows


def test_empty_corpus_produces_no_shards(spark, tmp_path, no_docs):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_docs)).collect()
        == []
    )
