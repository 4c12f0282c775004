"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tabflow.llm.packing import MAX_FAN_OUT
from tests.llm.corpora import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def short_hops(spark):
    """Lower the fan-out so packed records need several shuffle rounds even with few buckets."""
    spark.conf.set(MAX_FAN_OUT.key, 3)
    yield
    spark.conf.unset(MAX_FAN_OUT.key)


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return ``(doc_id, text, source)`` for every sample document."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))
