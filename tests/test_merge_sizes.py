"""Tests that the task count for revision upserts scales with the number of fact rows."""

from datetime import UTC, datetime

from tabflow.datasets import TFW
from tabflow.plans.releases import upsert_revisions
from tabflow.settings import TASK_ROWS
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, rows
from tests.support.effort import watched
from tests.support.running import configured


def test_upsert_for_single_publisher_runs_across_many_tasks(spark, tmp_path):
    first_ts = datetime(2024, 1, 1, tzinfo=UTC)
    second_ts = datetime(2024, 2, 1, tzinfo=UTC)
    releases = [(1, 5, first_ts, first_ts), (2, 5, second_ts, second_ts)]
    cells = [(1, i, 5) for i in range(50)] + [(2, i, None) for i in range(40, 60)]
    facts = [
        (release_id, f"P{i}", "A", None, False, 2020, value)
        for release_id, i, value in cells
    ]
    facts_df = spark.createDataFrame(facts, SCHEMAS[TFW.table])
    releases_df = spark.createDataFrame(releases, SCHEMAS["releases"])
    with configured(spark, {TASK_ROWS: 2}), watched(spark) as metrics:
        merged_df = upsert_revisions(facts_df, releases_df, TFW.cell, str(tmp_path))
        actual = rows(merged_df, "release_id", "province_territory", "value")
    assert actual == multiset(
        *(
            (release_id, f"P{i}", value)
            for release_id, i, value in cells[:40] + cells[50:]
        )
    )
    assert metrics.widest_stage >= len(facts) / 2
