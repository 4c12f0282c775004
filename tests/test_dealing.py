"""Test that partition counts scale with row count and do not affect results."""

import pytest

from tabflow.operators.dealing import repartition_by_keys
from tabflow.operators.spellings import group_spellings
from tabflow.settings import TASK_ROWS
from tests.support.compare import multiset, rows
from tests.support.effort import watched
from tests.support.running import configured


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(1_500, 150), (9_000, 200), (80_000, 1_000)]
)
def test_partition_count_scales_with_row_count(spark, n_rows, n_tasks):
    small_df = spark.range(10)
    with configured(spark, {TASK_ROWS: 10}):
        assert (
            repartition_by_keys(spark.range(n_rows), ["id"]).rdd.getNumPartitions()
            == n_tasks
        )
        assert repartition_by_keys(small_df, ["id"]) is small_df


def test_group_spellings_parallelism_scales_with_character_count(spark):
    variants = ("Harbours", "harbours", "Harbourz", "Harbourzx", "XHarbourzx")
    singletons = ("Harbour", "Harbuors", "Surveyors")
    labels = spark.createDataFrame(
        zip((*variants, *singletons, "Harbourz")), "name string"
    )
    with configured(spark, {TASK_ROWS: 2}), watched(spark) as metrics:
        groups = rows(group_spellings(labels, ["name"]).drop("n_uses"))
    expected = [(label, "Harbourz", 5) for label in variants] + [
        (label, label, 1) for label in singletons
    ]
    assert groups == multiset(*expected)
    assert metrics.widest_stage >= len("".join((*variants, *singletons))) / 2
