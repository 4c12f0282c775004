"""Test that built-in reports return one row per edge-case document and none for an empty corpus."""

import inspect
import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tabflow
from tabflow.llm import queries
from tests.llm.corpora import make_edge_case_rows

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def results(spark, odd_docs, tmp_path_factory):
    labels = [(4, 1), (5, 0), (9, 1), (9, 0), (None, 1), (6, None)]
    items = [("a", "one"), ("a", "one"), ("b", None), (None, "x y")]
    tables = {
        "documents": odd_docs.withColumn("lang", odd_docs.source),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id string, text string"),
    }
    data_dirs = {
        dataset: str(tmp_path_factory.mktemp(dataset)) for dataset in ("odd", "empty")
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dirs['odd']}/{name}.parquet")
        table.limit(0).write.parquet(f"{data_dirs['empty']}/{name}.parquet")

    def run_report(name: str, dataset: str):
        return REPORTS[name](spark, data_dirs[dataset]).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (name, dataset): pool.submit(run_report, name, dataset)
            for name in REPORTS
            for dataset in data_dirs
        }


@pytest.mark.parametrize("name", REPORTS)
def test_handles_edge_case_rows_and_empty_input(results, name):
    ids = Counter(row.doc_id for row in results[name, "odd"].result())
    assert ids == Counter(doc_id for doc_id, _, _ in make_edge_case_rows())
    assert results[name, "empty"].result() == []


def test_manifest_treats_null_text_as_empty(results):
    manifest = results["stratified_shards", "odd"].result()
    assert [(row.size, row.text_crc32) for row in manifest if row.doc_id in (1, 2)] == [
        (1, 0)
    ] * 2


def test_queries_import_without_tokenizers_package():
    script = "import sys; sys.modules['tokenizers'] = None; import tabflow.llm.queries"
    subprocess.check_call(
        [sys.executable, "-c", script], cwd=Path(tabflow.__file__).parents[1]
    )
