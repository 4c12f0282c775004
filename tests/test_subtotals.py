"""Subtotal reconciliation scales its task count with the number of fact rows."""

from tabflow.datasets import PR
from tabflow.operators.fact_checks import compare_subtotals
from tabflow.settings import TASK_ROWS
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, rows
from tests.support.effort import watched
from tests.support.running import configured


def test_reconciles_subtotals_per_province_and_grand_total_across_provinces(spark):
    details = [(f" P{i}", "A", 5) for i in range(60)] + [
        ("Total", "A", 7),
        ("nan", "A", 1),
    ]
    subtotals = [
        ("P1\t", None, 5),
        ("P2", "A - Total", 10),
        (" Total", "NaN", 310),
        ("Total", "A", 5),
        ("", "A", None),
        (None, None, 20),
    ]
    facts = [
        (1, province, category, None, None, is_total, "2020-03", 2020, 3, value)
        for is_total, records in ((False, details), (True, subtotals))
        for province, category, value in records
    ]
    with configured(spark, {TASK_ROWS: 2}), watched(spark) as metrics:
        report_df = compare_subtotals(spark.createDataFrame(facts, SCHEMAS[PR.table]))
        actual = rows(
            report_df,
            "province_territory",
            "category_1",
            "n_details",
            "detail_sum",
            "gap",
        )
    assert actual == multiset(
        ("P1", None, 1, 5, 0),
        ("P2", "A", 1, 5, 5),
        ("Total", None, 62, 308, 2),
        ("Total", "A", 1, 7, -2),
        (None, "A", 1, 1, -1),
        (None, None, 0, 0, 20),
    )
    assert metrics.widest_stage >= len(facts) / 2
