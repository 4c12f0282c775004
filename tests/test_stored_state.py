"""Tests for persisted tables and streaming jobs under replays, crashes and restarts."""

from datetime import datetime, timezone
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tabflow.datasets import HC, TFW
from tabflow.operators.summary import union_fact_tables
from tabflow.plans.published_charts import PublishedCharts
from tabflow.plans.releases import upsert_revisions, refresh_current_snapshot
from tabflow.sources.filesystem import Location
from tabflow.sources.snapshots import SnapshotTable
from tabflow.sources.tables import SCHEMAS
from tabflow.streaming.facts import summary_job
from tabflow.streaming.jobs import last_written, get_state_partition_count
from tabflow.streaming.sheets import assembly_job, workbook_job
from tests.support.compare import multiset, read_json_records, rows
from tests.support.sheets import PROGRAMME_SHEET
from tests.support.workbooks import workbook

KEY_BATCH_SCHEMA = "key string, batch int"


def outage(*arguments):
    raise ConnectionError("made-up outage")


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(
        spark, str(tmp_path), KEY_BATCH_SCHEMA, partial(last_written, keys=["key"])
    )


def test_merge_is_atomic_and_ignores_replayed_batches(spark, table, monkeypatch):
    assert table.version is None and table.read().isEmpty()
    initial_rows = [(None, 0), *((key, 0) for key in "abcdefgh")]
    table.merge(0, spark.createDataFrame(initial_rows, KEY_BATCH_SCHEMA))
    before_df = table.read()
    updates_df = spark.createDataFrame([(None, 1)], KEY_BATCH_SCHEMA)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_text", outage)
        table.merge(1, updates_df)
    assert rows(table.read()) == multiset(*initial_rows)

    assert table.merge(1, updates_df)
    assert not table.merge(1, spark.createDataFrame([("z", 1)], KEY_BATCH_SCHEMA))
    assert table.merge(2, updates_df.limit(0))
    assert rows(table.read()) == multiset((None, 1), *initial_rows[1:])
    assert rows(before_df) == multiset(*initial_rows)


def test_large_table_is_compacted_only_after_changes_accumulate(spark, table):
    table.merge(
        0, spark.createDataFrame([(key, 0) for key in "abcdefgh"], KEY_BATCH_SCHEMA)
    )
    base_files = set(table.read().inputFiles())
    base_retained = []
    for batch_id, key in enumerate("abcde", start=1):
        table.merge(
            batch_id, spark.createDataFrame([(key, batch_id)], KEY_BATCH_SCHEMA)
        )
        base_retained.append(base_files <= set(table.read().inputFiles()))
    assert base_retained == [True, True, True, True, False]
    assert rows(table.read()) == multiset(*zip("abcdefgh", [1, 2, 3, 4, 5, 0, 0, 0]))


def day(day_of_month):
    return datetime(2024, 1, day_of_month, tzinfo=timezone.utc)


@pytest.fixture
def late_release(spark):
    """Return facts and releases for one publisher whose oldest release arrives last.

    The late release contains a cell that is missing from the other releases.
    """
    releases = [(1, 5, day(2), day(2)), (2, 5, day(3), day(3)), (3, 5, day(1), day(9))]
    cells = [
        (1, "A", 10),
        (1, "B", 20),
        (2, "A", None),
        (2, "A", None),
        (3, "A", 5),
        (3, "C", 7),
    ]
    facts = [
        (release_id, "North", label, None, False, 2020, value)
        for release_id, label, value in cells
    ]
    return (
        spark.createDataFrame(facts, SCHEMAS[TFW.table]),
        spark.createDataFrame(releases, SCHEMAS["releases"]),
    )


def test_late_release_does_not_overwrite_current_snapshot(late_release, tmp_path):
    facts_df, releases_df = late_release
    unified_df = union_fact_tables({TFW: facts_df})
    current_df = refresh_current_snapshot(
        unified_df, releases_df, str(tmp_path), stop_after=1
    )
    assert rows(current_df, "release_id", "category_1") == multiset((1, "A"), (1, "B"))
    for _ in range(2):
        current_df = refresh_current_snapshot(unified_df, releases_df, str(tmp_path))
        assert rows(current_df, "release_id", "category_1") == multiset(
            (2, "A"), (2, "A")
        )


@pytest.mark.parametrize("n_batches", [1, 2, 3])
def test_upsert_of_late_release_only_inserts_missing_cells(
    late_release, tmp_path, n_batches
):
    merged_df = upsert_revisions(
        *late_release, TFW.cell, str(tmp_path), n_batches=n_batches
    )
    assert rows(merged_df, "category_1", "release_id", "value") == multiset(
        ("A", 2, None), ("B", 1, 20), ("C", 3, 7)
    )


@pytest.mark.parametrize("job", ["refresh", "merge"])
def test_incremental_load_includes_releases_registered_after_a_run(
    spark, tmp_path, job
):
    def load(releases, name):
        releases_df = spark.createDataFrame(releases, SCHEMAS["releases"])
        path = str(tmp_path / name)
        if job == "refresh":
            return rows(
                refresh_current_snapshot(
                    union_fact_tables({TFW: facts_df}), releases_df, path
                ),
                "release_id",
                "value",
            )
        return rows(
            upsert_revisions(facts_df, releases_df, TFW.cell, path),
            "release_id",
            "value",
        )

    # Release 2 has the same received timestamp as release 1, and release 3 has an earlier one.
    releases = [(1, 5, day(1), day(7)), (2, 6, day(2), day(7)), (3, 5, day(3), day(4))]
    cells = [
        (release_id, "North", "A", None, False, 2020, 5 * release_id)
        for release_id in (1, 2, 3)
    ]
    facts_df = spark.createDataFrame(cells, SCHEMAS[TFW.table])
    assert load(releases[:1], "resumed") == multiset((1, 5))
    assert (
        load(releases, "resumed")
        == load(releases, "at once")
        == multiset((2, 10), (3, 15))
    )


def test_latest_valid_chart_stays_published(spark, tmp_path, monkeypatch):
    cells = [
        (1, "North", "TFW", "a", False, 2020, 10),
        (2, "North", "B", None, False, 2020, 20),
        (2, None, "B", None, False, 2020, 5),
        (3, "North", "C", None, False, 2020, 30),
        (4, "North", "D", None, True, 2020, 40),
        (5, "North", "E", None, False, 2020, 50),
        (9, "North", "F", None, False, 2020, 90),
    ]
    tables = {TFW: spark.createDataFrame(cells, SCHEMAS[TFW.table])}
    # In order: valid; newer but failed; older and late; no edges; newer but registered last.
    releases = [(1, 7, day(2), day(2)), (2, 7, day(5), day(5)), (3, 7, None, day(9))]
    releases += [(4, 8, day(1), day(1)), (5, 7, day(2), day(1))]
    charts = PublishedCharts(spark, str(tmp_path))

    def refresh(n_releases, n_batches):
        releases_df = spark.createDataFrame(releases[:n_releases], SCHEMAS["releases"])
        charts.refresh(tables, releases_df, n_batches=n_batches)

    assert charts.holdings().isEmpty()
    refresh(4, n_batches=2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_text", outage)
        refresh(5, n_batches=1)
    no_edges_row = (8, "TFW", 4, None, None, None)
    assert rows(charts.holdings()) == multiset((7, "TFW", 2, 1, 2, 10), no_edges_row)
    reports = tmp_path.glob("exports/*/quarantine/mismatches.json")
    assert {
        record["release_id"]
        for report in reports
        for record in read_json_records(report)
    } == {2}

    for _ in range(2):
        refresh(5, n_batches=1)
    assert rows(charts.holdings()) == multiset((7, "TFW", 2, 5, 1, 50), no_edges_row)
    assert rows(charts.nodes(), "publisher_id", "label") == multiset(
        (7, "TFW"), (7, "E")
    )
    assert rows(charts.colours(), "label") == multiset(("E",))


def test_cluster_state_partition_count_uses_config_not_initial_cores():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, defaultParallelism=2)
        return SimpleNamespace(sparkContext=context, conf=conf)

    shuffle_conf = {"spark.sql.shuffle.partitions": "40"}
    assert get_state_partition_count(make_fake_session("local[2]", {})) == 2
    assert get_state_partition_count(make_fake_session("yarn", {})) == 200
    assert get_state_partition_count(make_fake_session("yarn", shuffle_conf)) == 40
    assert (
        get_state_partition_count(
            make_fake_session(
                "yarn", {**shuffle_conf, "spark.tabflow.statePartitions": "9"}
            )
        )
        == 9
    )


def deliver(spark, inbox, table_name, *records):
    spark.createDataFrame(records, SCHEMAS[table_name]).write.parquet(
        f"{inbox}/{table_name}", mode="append"
    )


def test_batch_written_but_not_acknowledged_is_counted_exactly_once(
    spark, tmp_path, monkeypatch
):
    inbox = str(tmp_path / "inbox")
    store = str(tmp_path / "store")
    fact = (1, "Arcadia", "2020-01", 2020, 1, 5)
    deliver(spark, inbox, HC.table, fact, fact)
    original_publish = Location.publish_text

    def publish_and_crash(location, text):
        original_publish(location, text)
        outage()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "publish_text", publish_and_crash)
        summary_job(spark, inbox, store, [HC]).catch_up()

    deliver(spark, inbox, HC.table, fact)
    job = summary_job(spark, inbox, store, [HC])
    job.catch_up()
    assert rows(job.result()) == multiset((1, "hc", 2020, 15, 3))


def test_deduplicates_rows_across_restarts(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    store = str(tmp_path / "store")
    deliver(spark, inbox, "sheet_rows", (1, "pr", 4, ["a"]))
    assembly_job(spark, inbox, store).catch_up()

    job = assembly_job(spark, inbox, store)
    query = job.follow("100 milliseconds")
    deliver(spark, inbox, "sheet_rows", (1, "pr", 4, ["a"]), (1, "pr", 1, [None, "b"]))
    query.processAllAvailable()
    query.stop()
    assert rows(job.result()) == multiset((1, "pr", 2, 1, 4, 2, 2))


def test_workbook_stream_reports_status_of_every_file(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    store = str(tmp_path / "store")
    inbox.mkdir()
    job = workbook_job(spark, str(inbox), store)
    (inbox / "1_pr_1.xlsx").touch()
    job.catch_up()
    assert rows(job.result(), "workbook_id", "status") == multiset((1, "unreadable"))

    files = {
        "1_imp_2": {"Data": PROGRAMME_SHEET},
        "1_imp_3": {"Data": PROGRAMME_SHEET},
        "1_hc_4": {"Renamed": [["a"]]},
        "1_hc_5": {"TR - HC CITZ": []},
        "1_pr_6": {"Empty": []},
    }
    for name, tabs in files.items():
        (inbox / f"{name}.xlsx").write_bytes(workbook(tabs))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "publish_text", outage)
        job.catch_up()
    job.catch_up()
    assert rows(
        job.result(), "workbook_id", "status", "fact_rows", "detail_value"
    ) == multiset(
        (1, "unreadable", 0, 0),
        (2, "loaded", 60, 1237),
        (3, "loaded", 60, 1237),
        (4, "no_sheet", 0, 0),
        (5, "loaded", 0, 0),
        (6, "rejected", 0, 0),
    )
