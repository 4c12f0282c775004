"""Helpers for unioning DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from tabflow.datasets import Dataset


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` fills missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to work on")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def union_datasets(
    tables: Mapping[Dataset, DataFrame],
    transform: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    """Map each dataset's table to a common schema with ``transform`` and union the results."""
    return union_all(transform(facts, dataset) for dataset, facts in tables.items())
