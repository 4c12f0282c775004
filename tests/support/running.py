"""Discover the built-in queries and run them concurrently."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

import tabflow.queries
from tabflow import settings

_QUERY_MODULES = [
    importlib.import_module(f"tabflow.queries.{module.name}")
    for module in pkgutil.iter_modules(tabflow.queries.__path__)
]
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}


@contextmanager
def configured(
    spark: SparkSession, values: Mapping[settings.Setting, int]
) -> Iterator[None]:
    """Temporarily override settings in the Spark config, unsetting them on exit."""
    for setting, value in values.items():
        spark.conf.set(setting.key, value)
    try:
        yield
    finally:
        for setting in values:
            spark.conf.unset(setting.key)


def lowered_limits(spark: SparkSession) -> AbstractContextManager:
    """Lower the size limits so that small test data exercises the code paths for large groups."""
    limits = {
        settings.MAX_GROUP_ROWS: 7,
        settings.SHEET_BLOCK_ROWS: 16,
        settings.MAX_PACKED_EDGES: 5,
        settings.MAX_FILE_BYTES: 99,
        settings.MAX_MEMBER_BYTES: 99,
        settings.MAX_BROADCAST_BYTES: 99,
    }
    return configured(spark, limits)


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each selected test that uses the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [test.callspec.params["name"] for test in tests]


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Return a completed future for each query, holding its result as an Arrow table.

    Queries run concurrently because they spend most of their time waiting on small inputs.
    """

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in names}
