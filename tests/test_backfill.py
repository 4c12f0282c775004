"""Test streaming backfills of static tables, which should use little memory at any row count."""

from tabflow.settings import STATE_PARTITIONS
from tabflow.streaming import jobs
from tabflow.streaming.backfill import backfill_tables
from tests.support.compare import multiset, rows
from tests.support.running import configured


def counting_job(spark, inbox, store):
    reader = spark.readStream.options(**jobs.INBOX_OPTIONS).schema("id bigint")
    counts = (
        reader.parquet(f"{inbox}/numbers")
        .selectExpr("id % 2 AS key")
        .groupBy("key")
        .count()
    )
    return jobs.create_upsert_job(counts, store, ["key"])


def test_large_backfill_uses_more_state_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "_ROWS_PER_STORE", 10, raising=False)
    counts = backfill_tables({"numbers": spark.range(110)}, counting_job, str(tmp_path))
    assert rows(counts) == multiset((0, 55), (1, 55))
    assert len(list(tmp_path.glob("store/progress/state/0/[0-9]*"))) == 11
    assert len(list(tmp_path.glob("store/progress/commits/[0-9]*"))) == 3
    with configured(spark, {STATE_PARTITIONS: 2}):
        assert jobs.get_state_partition_count(spark, 110) == 2


def test_backfill_handles_empty_batches(spark, tmp_path):
    counts = backfill_tables({"numbers": spark.range(1)}, counting_job, str(tmp_path))
    assert rows(counts) == multiset((0, 1))
