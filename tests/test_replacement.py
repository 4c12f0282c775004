"""Previous output survives a failure at any point, and outputs of different runs never mix."""

from itertools import count
from pathlib import Path

import pytest

from tabflow import cli
from tabflow.datasets import IMP
from tabflow.errors import RejectedSheetError
from tabflow.operators.flows import FlowGraphs
from tabflow.plans.editions import publish_edition
from tabflow.plans.flows import export_flows
from tabflow.sources.filesystem import Location
from tabflow.sources.formats import write_csv, write_json, write_parquet
from tabflow.sources.replacement import replacing, roll_back
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, read_csv_records, read_json_records, rows
from tests.support.sheets import FLAT_SHEET, OFFICE_SHEET
from tests.support.workbooks import workbook


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination, with no chance to clean up."""


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return file contents by relative path, skipping files and folders prefixed with . or _."""
    paths = (path.relative_to(folder) for path in folder.rglob("*") if path.is_file())
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (folder / path).read_bytes() for path in visible_paths}


@pytest.fixture
def publish(spark):
    def write_tables(folder, text, *tables):
        with replacing(spark, str(folder)) as staging_dir:
            for table in tables:
                Path(staging_dir, table).mkdir(parents=True)
                Path(staging_dir, table, "part-0").write_text(text)

    return write_tables


@pytest.mark.parametrize("write", [write_csv, write_json, write_parquet])
def test_failed_write_preserves_previous_table(spark, tmp_path, write):
    write(spark.range(5), f"{tmp_path}/table")
    before = read_visible_files(tmp_path)
    failing_df = spark.range(80).selectExpr(
        "IF(id < 79, id, raise_error('out of luck')) AS id"
    )
    with pytest.raises(Exception, match="out of luck"):
        write(failing_df, f"{tmp_path}/table")
    assert read_visible_files(tmp_path) == before

    write(spark.range(7), f"{tmp_path}/table")
    assert read_visible_files(tmp_path).keys().isdisjoint(before)
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert read_visible_files(backup_dir) == before


def test_graph_tables_are_replaced_all_or_nothing(spark, tmp_path, monkeypatch):
    def export(label):
        facts = [(1, "North", label, None, None, False, 2020, 5)]
        export_flows(
            {IMP: spark.createDataFrame(facts, SCHEMAS[IMP.table])}, str(tmp_path)
        )

    export("Earlier")
    before = read_visible_files(tmp_path)
    monkeypatch.setattr(FlowGraphs, "colours", lambda graphs: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        export("Later")
    assert read_visible_files(tmp_path) == before and not list(tmp_path.glob("_*"))


@pytest.mark.parametrize("failure", [OSError, SimulatedCrash])
def test_swap_recovers_from_failure_at_any_rename(
    publish, tmp_path, monkeypatch, failure
):
    move_to = Location.move_to

    def publish_with_failure(n_moves, folder, *tables):
        move_counter = count()

        def move_or_fail(source, target):
            if next(move_counter) == n_moves:
                raise failure
            move_to(source, target)
            assert len(set(read_visible_files(folder).values()) - {b"other job"}) <= 1

        with monkeypatch.context() as patch, pytest.raises(failure):
            patch.setattr(Location, "move_to", move_or_fail)
            publish(folder, "new", *tables)

    for n_moves in range(7):
        folder = tmp_path / str(n_moves)
        publish(folder, "other job", "summary", "quarantine/records")
        publish(folder, "old", "links", "nodes", "quarantine/mismatches")
        before = read_visible_files(folder)
        publish_with_failure(
            n_moves, folder, "colours", "links", "nodes", "quarantine/mismatches"
        )
        if failure is SimulatedCrash:
            publish_with_failure(n_moves // 2, folder)
            publish(folder, "nothing")
        assert read_visible_files(folder) == before
        publish(folder, "next", "links")
        assert read_visible_files(folder) == before | {"links/part-0": b"next"}


def test_folder_with_staging_prefix_is_replaced_normally(publish, tmp_path):
    for text in ("old", "new"):
        publish(tmp_path / "_draft-charts", text, "links")
    assert read_visible_files(tmp_path / "_draft-charts") == {"links/part-0": b"new"}


def test_runs_roll_back_one_at_a_time_without_data_loss(spark, publish, tmp_path):
    states = []
    for text, *tables in (
        ("1", "links", "nodes"),
        ("2", "links"),
        ("3", "links", "colours"),
    ):
        publish(tmp_path, text, *tables)
        states.append(read_visible_files(tmp_path))
    for state in states[-2::-1]:
        assert (
            roll_back(spark, str(tmp_path)) == ["links"]
            and read_visible_files(tmp_path) == state
        )
    with pytest.raises(FileNotFoundError, match="keeps no earlier output"):
        roll_back(spark, str(tmp_path))
    assert sorted(path.read_text() for path in tmp_path.rglob("part-0")) == list(
        "11233"
    )


def test_rollback_fails_without_changes_if_a_backup_table_has_expired(
    spark, publish, tmp_path
):
    for text in ("old", "new"):
        publish(tmp_path / "site", text, "links", "nodes")
    before = read_visible_files(tmp_path / "site")
    next(tmp_path.glob("site/_replaced/*/nodes")).rename(tmp_path / "archived")
    with pytest.raises(FileNotFoundError, match="no longer there"):
        roll_back(spark, str(tmp_path / "site"))
    assert read_visible_files(tmp_path / "site") == before


@pytest.mark.parametrize("n_moves", range(7))
def test_rollback_recovers_from_crash_at_any_rename(
    spark, publish, tmp_path, monkeypatch, n_moves
):
    publish(tmp_path, "oldest", "links", "nodes")
    publish(tmp_path, "old", "links", "nodes")
    before = read_visible_files(tmp_path)
    move_counter = count()
    move_to = Location.move_to
    publish(tmp_path, "new", "colours", "links", "nodes")

    def move_or_fail(source, target):
        if next(move_counter) == n_moves:
            raise SimulatedCrash
        move_to(source, target)
        assert len(set(read_visible_files(tmp_path).values())) <= 1

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    with pytest.raises(SimulatedCrash):
        roll_back(spark, str(tmp_path))
    roll_back(spark, str(tmp_path))
    assert read_visible_files(tmp_path) == before


def test_edition_is_replaced_all_or_nothing(spark, tmp_path, monkeypatch):
    downloads = {
        "first/1_asylum_1": workbook({"Data": OFFICE_SHEET}),
        "first/1_asylum_2": b"",
        "first/1_hc_3": workbook({"Renamed": FLAT_SHEET}),
        "first/1_pr_4": workbook({"Cover": [["Notes"]]}),
        "first/1_tfw_5": b"",
        "second/2_hc_6": workbook({"TR - HC CITZ": FLAT_SHEET}),
    }
    for name, content in downloads.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    first_input, second_input, site = (
        tmp_path / name for name in ("first", "second", "site")
    )
    edition = publish_edition(spark, str(first_input), str(site))
    null_chart_fields = [None] * 4
    before = read_visible_files(site)

    def reject_summary(step, draft):
        if step == "summary":
            raise ValueError(f"only {draft.summary().first().value} people")

    with pytest.raises(ValueError, match="only 1252 people"):
        publish_edition(spark, str(second_input), str(site), review=reject_summary)
    with pytest.raises(RejectedSheetError):
        publish_edition(spark, str(first_input), str(site), strict=True)
    assert read_visible_files(site) == before and [
        path.name for path in site.iterdir()
    ] == ["current"]
    assert rows(edition.contents().drop("fact_rows")) == multiset(
        (1, "asylum", 1, "loaded", 47, 3, 3, 2, 47),
        (1, "hc", 3, "no_sheet", 0, *null_chart_fields),
        (1, "pr", 4, "rejected", 0, *null_chart_fields),
        (1, "tfw", None, "unreadable", 0, *null_chart_fields),
    )
    assert len(read_json_records(site / "current/quarantine/workbooks.json")) == 3

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["publish", str(second_input), str(site)]) == 0
    assert rows(edition.contents()) == multiset(
        (2, "hc", 6, "loaded", 24, 1252, *null_chart_fields)
    )
    assert len(read_csv_records(site / "current/facts_hc.csv/release_id=2")) == 24
    assert read_visible_files(site).keys().isdisjoint(before)
    assert cli.main(["rollback", str(site)]) == 0 and read_visible_files(site) == before
