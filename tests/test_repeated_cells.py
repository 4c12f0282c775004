"""Duplicate cell detection scales its task count with the number of fact rows."""

from tabflow.datasets import TFW
from tabflow.operators.fact_checks import find_duplicate_cells
from tabflow.settings import TASK_ROWS
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, rows
from tests.support.effort import watched
from tests.support.running import configured


def test_finds_duplicates_when_release_spans_many_tasks(spark):
    cells = (
        [(f"P{i}", 5) for i in range(66)] + [("P1", 5), ("P2", None)] + [(None, 9)] * 2
    )
    facts = [(1, province, "A", None, False, 2020, value) for province, value in cells]
    with configured(spark, {TASK_ROWS: 2}), watched(spark) as metrics:
        duplicates_df = find_duplicate_cells(
            spark.createDataFrame(facts, SCHEMAS[TFW.table]), TFW.cell
        )
        actual = rows(
            duplicates_df, "province_territory", "n_rows", "max_value", "conflicting"
        )
    assert actual == multiset(
        ("P1", 2, 5, False), ("P2", 2, 5, True), (None, 2, 9, False)
    )
    assert metrics.widest_stage >= len(facts) / 2
