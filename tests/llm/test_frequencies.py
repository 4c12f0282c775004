"""Tests that frequent-key selection stays within its limit and misses no hot keys."""

import pytest

from tabflow.llm.frequencies import filter_most_frequent

COUNTS = [900, 40, 33, 8, 3, 2, 2, 1]


@pytest.mark.parametrize(
    "most, n_taken", [(1, 1), (2, 1), (3, 3), (6, 4), (8, 8), (99, 8)]
)
def test_selects_whole_magnitude_buckets_within_limit(spark, most, n_taken):
    counts = spark.createDataFrame([(n,) for n in COUNTS], "n long")
    selected = sorted(
        (row.n for row in filter_most_frequent(counts, "n", most).collect()),
        reverse=True,
    )
    assert selected == COUNTS[:n_taken]
    assert all(n < 2 * sum(COUNTS) / most for n in COUNTS[n_taken:])
