"""Tests for fact extraction from hand-verified sheets of each type, and for job outputs."""

import logging
import re

import pytest

from tabflow.datasets import ASYLUM, HC, IMP, PR, STUDY, TFW, YEARLY_DATASETS
from tabflow.errors import RejectedSheetError
from tabflow.operators.layout import SHEET_KEYS, detect_layouts
from tabflow.operators.sheets import Extraction, Sheets
from tabflow.plans.extract import extract_grid, extract_in_batches
from tabflow.plans.fact_store import FactStore
from tabflow.sources.filesystem import Location
from tests.support.compare import multiset, read_csv_records, read_json_records, rows
from tests.support.sheets import (
    CATEGORY_SHEET,
    FLAT_SHEET,
    LEVEL_SHEET,
    OFFICE_SHEET,
    PROGRAMME_SHEET,
    make_grid_df,
    monthly_header,
    parse_sheet,
    quarterly_header,
    yearly_header,
)

NON_CONTIGUOUS_GROUP_SHEET = yearly_header(2) + parse_sheet(
    "North|x|5\nSouth|y|5\nNorth||5"
)


@pytest.fixture(scope="module")
def extraction(spark):
    grid_df = make_grid_df(
        spark,
        ("imp", PROGRAMME_SHEET),
        ("pr", CATEGORY_SHEET),
        ("asylum", OFFICE_SHEET),
        ("study", LEVEL_SHEET),
        ("hc", FLAT_SHEET),
        ("tfw", NON_CONTIGUOUS_GROUP_SHEET),
    )
    return Extraction(Sheets(grid_df.union(grid_df).repartition(3)))


def first_period(extraction, dataset):
    """Return the dataset's facts for the first period, in sheet row order."""
    facts_df = extraction.facts(dataset).filter("year = 2015")
    facts_df = facts_df.filter("month = 1") if dataset.monthly else facts_df
    flag_cols = ["total_flag"] if dataset.flagged else []
    return list(
        rows(
            facts_df.orderBy("row_idx"), *dataset.labels, *flag_cols, "value"
        ).elements()
    )


def test_programme_sheet_distinguishes_shallow_leaves_from_subtotals(extraction):
    assert first_period(extraction, IMP) == [
        ("North", "Agreements", "Treaty", "Traders", False, 1200),
        ("North", "Agreements", "Treaty", "Investors", False, 2),
        ("North", "Agreements", "Treaty", None, True, 1205),
        ("North", "Agreements", None, None, True, 1205),
        ("North", "Research", "Research (subcategory)", None, False, 30),
        ("North", "Research", None, None, True, 30),
        ("North", "Other", None, None, False, 0),
        ("North", None, None, None, True, 1240),
        ("Area not stated", "Not stated", None, None, False, 5),
        ("Total", None, None, None, True, 1245),
    ]


def test_category_sheet_drops_repeated_headings_and_renames_collisions(extraction):
    assert first_period(extraction, PR) == [
        ("North", "Economic", "Worker", "Skilled", False, 100),
        ("North", "Economic", "Worker", "Worker (subcategory)", False, 20),
        ("North", "Economic - Total", "Worker", None, True, 120),
        ("North", "Economic - Total", None, None, True, 120),
        ("North", "Other", "Other (subcategory)", "Other", False, 10),
        ("North", "Other - Total", "Other", None, True, 10),
        ("North", "Other - Total", None, None, True, 10),
        ("North", None, None, None, True, 130),
        ("Total", None, None, None, True, 130),
    ]


def test_office_sheet_keeps_office_without_provinces_as_detail_row(extraction):
    assert first_period(extraction, ASYLUM) == [
        ("North", "Airport", False, 40),
        ("South", "Airport", False, 2),
        (None, "Airport - Total", True, 45),
        (None, "Other Offices", False, 5),
        (None, "Total", True, 50),
    ]


def test_level_sheet_keeps_unknown_province_as_detail_row(extraction):
    assert first_period(extraction, STUDY) == [
        ("North", "School", False, 30),
        ("North", "College", False, 70),
        ("North", None, True, 100),
        ("Province/territory not stated Total", "Education level not stated", False, 5),
        ("Total", None, True, 105),
    ]


def test_flat_sheet_drops_total_and_unlabelled_rows(extraction):
    assert first_period(extraction, HC) == [
        ("Arcadia", 1250),
        ("Borduria, Republic of", 2),
    ]


def test_non_contiguous_group_is_not_flagged_as_subtotal(extraction):
    assert first_period(extraction, TFW)[-1] == ("North", None, None, False, 5)


def test_provinces_are_filled_even_without_categories(spark):
    sheet = quarterly_header(1, range(2015, 2020)) + parse_sheet(
        "|5\nNorth - Total|10\n|15\nTotal|30"
    )
    assert first_period(
        Extraction(Sheets(make_grid_df(spark, ("pr", sheet)), [PR])), PR
    ) == [
        ("North", None, None, None, False, 5),
        ("North", None, None, None, False, 10),
        ("Total", None, None, None, False, 15),
        ("Total", None, None, None, True, 30),
    ]


def test_dataset_read_uses_partition_pruning(extraction, capsys):
    extraction.facts(HC).explain("formatted")
    assert re.search(r"PartitionFilters: .*dataset#\d+ = hc", capsys.readouterr().out)


def test_audit_accounts_for_every_row(extraction):
    columns = (
        "dataset",
        "body_rows",
        "footer_rows",
        "stray_rows",
        "last_period",
        "fact_rows",
    )
    assert rows(extraction.audit(), *columns) == multiset(
        ("imp", 11, 1, 0, "2020", 60),
        ("pr", 10, 0, 1, "2019-12", 540),
        ("asylum", 6, 1, 0, "2017-12", 180),
        ("study", 5, 0, 0, "2018-12", 240),
        ("hc", 6, 2, 2, "2015-12", 24),
        ("tfw", 3, 0, 0, "2020", 18),
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_deduplicates_heavily_repeated_row(spark):
    grid_df = make_grid_df(spark, ("hc", FLAT_SHEET))
    duplicated_df = grid_df.selectExpr(
        "*", "explode(sequence(1, IF(row_idx = 6, 5000, 1))) AS copy"
    )
    sheets = Sheets(duplicated_df.drop("copy"), [HC])
    assert sheets.grid.count() == len(FLAT_SHEET)
    assert first_period(Extraction(sheets), HC) == [
        ("Arcadia", 1250),
        ("Borduria, Republic of", 2),
    ]


def test_long_sheet_is_unpivoted_across_multiple_partitions(spark):
    sheet = (
        yearly_header(2)
        + [[None, f"Trade {n}", "5"] for n in range(3000)]
        + [["North Total"]]
    )
    facts_df = Extraction(Sheets(make_grid_df(spark, ("tfw", sheet)), [TFW])).facts(TFW)
    assert facts_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert rows(facts_df, "province_territory", "total_flag") == {
        ("North", False): 3000 * 6,
        ("North", True): 6,
    }


def test_detect_layouts_reports_status_for_each_invalid_header(spark):
    five_month_sheet = [
        row[:8] if row_idx == 4 else row for row_idx, row in enumerate(LEVEL_SHEET)
    ]
    cases = [
        ("imp", yearly_header(2, range(2015, 2020)), "no_years"),
        ("imp", [[]] * 11 + yearly_header(2), "no_years"),
        ("imp", [[]] * 10 + yearly_header(2), "ok"),
        ("tfw", yearly_header(5), "bad_depth"),
        ("pr", quarterly_header(4, range(2015, 2019)), "no_years"),
        ("pr", quarterly_header(0, range(2015, 2020)), "bad_depth"),
        ("asylum", monthly_header(2, [2015, 2016]), "no_years"),
        ("study", five_month_sheet, "no_months"),
        ("hc", [["nothing else"]], "ok"),
        ("visitors", PROGRAMME_SHEET, "unknown_dataset"),
    ]
    grid_df = make_grid_df(spark, *(case[:2] for case in cases))
    statuses = [
        layout.status
        for layout in detect_layouts(grid_df).orderBy("release_id").collect()
    ]
    assert statuses == [status for *_, status in cases]
    with pytest.raises(
        RejectedSheetError, match="(?s)8 sheets were rejected.*no_months"
    ):
        detect_layouts(grid_df, strict=True)


def test_job_writes_facts_and_reports_and_overwrites_previous_output(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tabflow")
    grid_df = make_grid_df(spark, ("imp", PROGRAMME_SHEET), ("imp", [["no header"]]))
    extract_grid(grid_df, str(tmp_path), YEARLY_DATASETS, trim=False)

    facts = read_csv_records(tmp_path / "facts_imp.csv")
    assert len(facts) == 66
    assert {
        fact["value"] for fact in facts if fact["province_territory"] == "A footnote"
    } == {"0"}
    (rejected,) = read_json_records(tmp_path / "quarantine/sheets.json")
    assert (rejected["release_id"], rejected["status"]) == (2, "no_years")
    assert [
        record["first_period"]
        for record in read_csv_records(tmp_path / "load_report.csv")
    ] == ["2015"]
    assert "kept 11 of 11 rows and reshaped them into 66 facts" in caplog.text
    assert "No usable tfw sheet" in caplog.text
    assert not (tmp_path / "facts_tfw.csv").exists()

    extract_grid(
        make_grid_df(spark, ("tfw", NON_CONTIGUOUS_GROUP_SHEET)),
        str(tmp_path),
        YEARLY_DATASETS,
    )
    assert read_csv_records(tmp_path / "facts_imp.csv") == []
    assert len(read_csv_records(tmp_path / "facts_tfw.csv")) == 18
    assert read_json_records(tmp_path / "quarantine/sheets.json") == []


def test_strict_job_writes_nothing_when_sheet_is_rejected(spark, tmp_path):
    with pytest.raises(RejectedSheetError):
        extract_grid(
            make_grid_df(spark, ("imp", [["no header"]])),
            str(tmp_path),
            [IMP],
            strict=True,
        )
    assert list(tmp_path.iterdir()) == []


def test_batch_extraction_resumes_after_failure_before_commit(
    spark, tmp_path, monkeypatch
):
    grid_path = str(tmp_path / "grid")
    store_path = str(tmp_path / "store")
    grid_df = make_grid_df(
        spark, ("pr", [["no header"]]), ("imp", PROGRAMME_SHEET), ("hc", FLAT_SHEET)
    )
    grid_df.write.parquet(grid_path)
    first_batch_report = multiset(
        (1, "pr", "rejected", 0, 0, 0), (2, "imp", "loaded", 60, 30, 1237)
    )
    extract_in_batches(spark, grid_path, store_path, n_batches=2, stop_after=1)

    def fail_publish(location, text):
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_text", fail_publish)
        extract_in_batches(spark, grid_path, store_path)
    store = FactStore(spark, store_path, SHEET_KEYS)
    assert spark.read.parquet(f"{store_path}/facts_hc").count() == 24
    assert store.facts(HC).isEmpty()
    assert rows(store.report()) == first_batch_report

    for _ in range(2):
        extract_in_batches(spark, grid_path, store_path)
        assert store.next_batch == 2
    assert rows(store.report()) == first_batch_report + multiset(
        (3, "hc", "loaded", 24, 0, 1252)
    )
    assert rows(store.quarantine(), "reason") == multiset(
        ("no row near the top holds enough years",)
    )
