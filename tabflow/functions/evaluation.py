"""Helpers to avoid rebuilding and re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def evaluate_once(**columns: Column) -> Column:
    """Select ``columns`` so that each is evaluated exactly once per row.

    The optimiser inlines a regular column's expression into every filter and lambda that uses it,
    which multiplies the cost of nested array functions. Generator outputs are not inlined.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache an expression builder's results by Spark application and arguments.

    Each expression node requires a JVM call, and the sheet parsing rules have thousands of nodes.
    Without caching, a job would rebuild them for every batch.
    """
    cached_build = lru_cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
