"""Tests for workbook decoding and the jobs that read workbooks."""

from collections import Counter
from io import BytesIO
from itertools import product

import pyarrow as pa
import pytest

from tabflow.datasets import DATASETS
from tabflow.plans.editions import publish_edition
from tabflow.plans.workbooks import (
    ingest_folder,
    publish_downloads,
    read_manifest,
    summarise_folder,
)
from tabflow.queries import streams, workbooks
from tabflow.queries.plain_sql import plain_sql
from tabflow.settings import MAX_MEMBER_BYTES
from tabflow.sources.decoding import TabChoice
from tabflow.sources.downloads import WORKBOOKS
from tabflow.sources.tables import SCHEMAS, read_facts, read_table
from tabflow.sources.workbooks import ALL_TABS, DecodedWorkbooks
from tabflow.sources.xlsx import DECODE_ERRORS, Workbook
from tests.support.compare import (
    assert_matches_sql,
    multiset,
    read_csv_records,
    read_json_records,
    rows,
)
from tests.support.running import configured
from tests.support.sheets import FLAT_SHEET, OFFICE_SHEET, PROGRAMME_SHEET
from tests.support.workbooks import read_reference_workbook, build_sheet_xml, workbook

SQL = plain_sql()


def test_decodes_all_cell_types():
    shared_strings = (
        "<si><t> NA </t></si><si><t/></si>"
        "<si><r><t>rich</t></r><r><t> text</t></r><rPh><t>hint</t></rPh></si>"
    )
    sheet_xml = """<sheetData>
        <row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
        <row><c><v>2015.0</v></c><c><v>1E2</v></c><c><v>1.50E-3</v></c><c><v>-0.0</v></c></row>
        <row r="5"><c r="B5" t="str"><f>A1</f><v>a_x000D_b</v></c><c t="b"><v>1</v></c>
                   <c t="e"><v>#N/A</v></c><c><f>1+1</f></c></row>
        <row r="6"><c><v>1</v></c><c><v>2</v></c><c><v>3</v></c></row>
        <row r="7"><c><v>4</v></c><c><v>5</v></c></row>
        <row r="9"><c r="AA9"><v>6</v></c></row>
    </sheetData><mergeCells><mergeCell ref="A6:B7"/></mergeCells>"""
    book = Workbook(
        BytesIO(workbook({"Counts & totals": sheet_xml, "Notes": []}, shared_strings))
    )
    assert [name for name, _ in book.tabs] == ["Counts & totals", "Notes"]
    assert dict(book.rows(book.tabs[0][1])) == {
        1: [" NA ", None, "rich text"],
        2: ["2015", "100", "0.0015", "0"],
        4: [None, "a\rb", "TRUE"],
        5: ["1", None, "3"],
        8: [*[None] * 26, "6"],
    }


def test_corruption_at_any_offset_raises_only_decode_errors():
    valid_content = workbook({"Data": PROGRAMME_SHEET})
    error_count = 0
    for offset, bit_mask in product(range(len(valid_content)), (1, 4, 6, 255)):
        corrupt_content = bytearray(valid_content)
        corrupt_content[offset] ^= bit_mask
        try:
            book = Workbook(BytesIO(corrupt_content))
            list(book.rows(book.tabs[0][1]))
        except DECODE_ERRORS:
            error_count += 1
    assert error_count > len(valid_content)


def test_ingest_quarantines_invalid_files_and_overwrites_grid_on_rerun(spark, tmp_path):
    # Synthetic files, some deliberately corrupted.
    valid_content = workbook(
        {"Data": [[], ["a"], [], [None, "b"], [None]], "Empty": []}
    )
    truncated_sheet_content = workbook(
        {"Broken": build_sheet_xml([["y"]] * 3000)[:-30]}
    )
    downloads = [
        (1, 7, "a/b_c *%~é", valid_content),
        (2, 7, "pr", None),
        (3, 7, "pr", valid_content[:200]),
        (4, -7, "", truncated_sheet_content),
    ]
    source_dir = tmp_path / "source folder"
    WORKBOOKS.land(
        spark.createDataFrame(downloads, SCHEMAS["workbooks"]), str(source_dir)
    )
    (source_dir / "notes.xlsx").write_bytes(valid_content)

    for _ in range(2):
        grid_df = ingest_folder(spark, str(source_dir), str(tmp_path / "out"))
    assert [row.cells for row in grid_df.orderBy("row_idx").collect()] == [
        [None, None],
        ["a", None],
        [None, None],
        [None, "b"],
    ]
    assert set(rows(grid_df, *WORKBOOKS.keys, "sheet_name")) == {
        (7, "a/b_c *%~é", 1, "Data")
    }
    quarantined = read_json_records(tmp_path / "out/quarantine/workbooks.json")
    assert {
        record["workbook_id"]: record["reason"].split(":")[0] for record in quarantined
    } == {
        2: "the file is empty",
        3: "BadZipFile",
        4: "ParseError",
        None: "the file name does not give a release and a dataset",
    }


@pytest.mark.parametrize(
    ("choice", "verdict"),
    [
        (TabChoice(), ("ok", "Cover", 0, 0)),
        (TabChoice(1), ("ok", "Data", 2, 3)),
        (TabChoice(by_dataset={"pr": "Data"}), ("ok", "Data", 2, 3)),
        (TabChoice("data"), ("no_sheet", None, None, None)),
    ],
)
def test_selects_tab_by_index_or_name(spark, choice, verdict):
    content = workbook({"Cover": [], "Data": [[None, None, "a"], ["b"]]})
    files_df = WORKBOOKS.named(
        spark.createDataFrame([(1, 1, "pr", content)], SCHEMAS["workbooks"])
    )
    status_df = DecodedWorkbooks(files_df, choice).verdicts()
    assert rows(status_df, "status", "sheet_name", "n_rows", "n_cols") == multiset(
        verdict
    )


def make_files_df(spark, *contents):
    downloads = [
        (workbook_id, 1, "pr", content) for workbook_id, content in enumerate(contents)
    ]
    return WORKBOOKS.named(spark.createDataFrame(downloads, SCHEMAS["workbooks"]))


@pytest.mark.parametrize(
    ("choice", "statuses"),
    [
        (TabChoice(None), ["ok", "unreadable"]),
        (TabChoice(0), ["ok"]),
        (TabChoice("Broken"), ["unreadable"]),
        (TabChoice("Absent"), ["no_sheet"]),
    ],
)
def test_tab_status_is_independent_of_tab_selection(spark, choice, statuses):
    # Synthetic workbook with a deliberately corrupted second tab.
    content = workbook(
        {"Fine": [["x"]], "Broken": build_sheet_xml([["y"]] * 3000)[:-30]}
    )
    decoded = DecodedWorkbooks(make_files_df(spark, content), choice)
    assert sorted(row.status for row in decoded.verdicts().collect()) == statuses
    assert [row.cells for row in decoded.grid().collect()] == [["x"]] * statuses.count(
        "ok"
    )


def test_unselected_tab_is_not_read():
    class CountingBytesIO(BytesIO):
        n_read = 0

        def read(self, size=-1):
            data = super().read(size)
            self.n_read += len(data)
            return data

    large_sheet = [[str(n**9)] for n in range(30_000)]
    file = CountingBytesIO(workbook({"Huge": large_sheet, "Wanted": [["x"]]}))
    book = Workbook(file)
    assert list(book.rows(book.tabs[1][1])) == [(0, ["x"])]
    assert file.n_read < len(file.getvalue()) / 100


def build_shared_string_rows(*sheet_rows):
    """Build sheet XML from rows, treating integers as shared string indices."""
    cell_templates = {
        int: '<c t="s"><v>{}</v></c>',
        str: '<c t="str"><v>{}</v></c>',
        type(None): "<c/>",
    }
    xml_rows = (
        "".join(cell_templates[type(value)].format(value) for value in row)
        for row in sheet_rows
    )
    return f"<sheetData><row>{'</row><row>'.join(xml_rows)}</row></sheetData>"


def test_per_tab_tasks_and_shared_string_join_produce_same_output(spark, tmp_path):
    shared_strings = "".join(
        f"<si><t>{text}</t></si>" for text in ["--", "", *range(2, 500)]
    )
    merged_cells_xml = '<mergeCells><mergeCell ref="A1:B1"/></mergeCells>'
    tabs = {
        "Tall": build_shared_string_rows(*([n, 0, None, "own", 0] for n in range(500))),
        "Blank ends": build_shared_string_rows(
            [1, 1], [], [2, 1, 1], [1], [], [None, 1]
        ),
        "All blank": build_shared_string_rows([], [1]),
        "Merged": build_shared_string_rows([2, 3, 4]) + merged_cells_xml,
        "Inline": [["a"]],
        "Empty": [],
    }
    # Synthetic workbooks with invalid shared string indices or a truncated string table.
    corrupt = [
        workbook({"Data": build_shared_string_rows([2], [ref])}, shared_strings)
        for ref in (500, -1, 2**40)
    ]
    corrupt += [workbook({"Data": [["a"]]}, shared_strings[:-5])]
    WORKBOOKS.land(
        make_files_df(spark, workbook(tabs, shared_strings), *corrupt), str(tmp_path)
    )

    def decoded(max_bytes, choice=ALL_TABS, **options):
        with configured(spark, {MAX_MEMBER_BYTES: max_bytes}):
            books = DecodedWorkbooks(
                WORKBOOKS.find(spark, str(tmp_path)), choice, **options
            )
        return rows(books.verdicts().drop("reason")), sorted(books.sheets().collect())

    status_rows, sheet_rows = decoded(10**6)
    assert Counter(status_row[4] for status_row in status_rows) == {
        "ok": 6,
        "unreadable": 4,
    }
    assert [row.cells for row in sheet_rows if row.sheet_name == "Blank ends"] == [
        [],
        [],
        ["2"],
    ]
    assert (
        decoded(len(shared_strings) + 200) == decoded(99) == (status_rows, sheet_rows)
    )

    (tmp_path / "last").mkdir()
    for workbook_id, content in (
        (8, workbook({"Data": build_shared_string_rows([7])}, shared_strings)),
        (9, corrupt[0]),
    ):
        (tmp_path / f"last/1_pr_{workbook_id}.xlsx").write_bytes(content)
    for max_bytes in (10**6, 99):
        status_rows, (row,) = decoded(max_bytes, TabChoice(), latest_only=True)
        assert {status_row[3:5] for status_row in status_rows} == {
            (9, "unreadable"),
            (8, "ok"),
        }
        assert row.cells == ["7"]


def test_publishes_downloads_listed_in_manifest(spark, tmp_path, caplog):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "out"
    files = {
        "Données/permis de travail (1).xlsx": workbook({"Data": PROGRAMME_SHEET}),
        "_countries [final] 100%": workbook({"TR - HC CITZ": FLAT_SHEET}),
        "retry.xlsx": b"",
        "unlisted.xlsx": b"",
    }
    for name, content in files.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(content)
    keys = ["1,tfw,1", "2,hc,2", "2,hc,3"]
    manifest_lines = [
        "path,release_id,dataset,workbook_id",
        *map("{},{}".format, files, keys),
    ]
    (tmp_path / "manifest.csv").write_text(
        "\n".join([*manifest_lines, "lost,1,pr,4"]), "utf-8"
    )
    manifest = read_manifest(spark, str(tmp_path / "manifest.csv"))
    for _ in range(2):
        tables = publish_downloads(spark, str(source_dir), manifest, str(output_dir))

    row_counts = {
        dataset.name: facts_df.count() for dataset, facts_df in tables.items()
    }
    assert row_counts == {
        "asylum": 0,
        "hc": 24,
        "imp": 0,
        "pr": 0,
        "study": 0,
        "tfw": 60,
    }
    header = ",".join(read_csv_records(output_dir / "facts_tfw.csv/release_id=1")[0])
    assert header == "province_territory,category_1,category_2,total_flag,year,value"
    header = ",".join(read_csv_records(output_dir / "facts_hc.csv/release_id=2")[0])
    assert header == "country_citizenship,year_month,year,month,value"
    assert rows(read_facts(spark, f"{output_dir}/facts_hc.csv"), "release_id") == {
        (2,): 24
    }
    quarantined = read_json_records(output_dir / "quarantine/downloads.json")
    assert {record["path"] for record in quarantined} == {"unlisted.xlsx", "lost"}
    assert "Set aside 2 downloads" in caplog.text
    (unreadable,) = read_json_records(output_dir / "quarantine/workbooks.json")
    assert unreadable["file"] == "retry.xlsx"


def test_summary_uses_latest_readable_download(spark, tmp_path):
    files = {
        "1_imp_1": workbook({"Data": OFFICE_SHEET}),
        "1_imp_2": workbook({"Data": PROGRAMME_SHEET}),
        "1_imp_3": b"<html>A made-up error page</html>",
        "1_hc_4": workbook({"Cover": [["Notes"]], "TR - HC CITZ": FLAT_SHEET}),
        "2_hc_5": workbook({"TR - HC CITZ": FLAT_SHEET}),
        "2_hc_6": workbook({"Renamed": FLAT_SHEET}),
        "2_pr_7": workbook({"Cover": [["Notes"]]}),
    }
    for name, content in files.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    summary_df = summarise_folder(spark, str(tmp_path), str(tmp_path / "out"))

    assert rows(summary_df.filter("value != 0")) == multiset(
        (1, "imp", 2015, 1237), (1, "hc", 2015, 1252)
    )
    assert len(read_csv_records(tmp_path / "out/summary.csv")) == 7
    quarantined = read_json_records(tmp_path / "out/quarantine/workbooks.json")
    assert {record["workbook_id"]: record["status"] for record in quarantined} == {
        3: "unreadable",
        6: "no_sheet",
    }
    assert [
        sheet["dataset"]
        for sheet in read_json_records(tmp_path / "out/quarantine/sheets.json")
    ] == ["pr"]


@pytest.fixture
def downloads(sample_db):
    """Return the sample workbooks sorted by ID, each with its tabs and data tab name."""
    records = []
    for workbook_id, release_id, dataset, content in sample_db.sql(
        "FROM workbooks"
    ).fetchall():
        tabs = read_reference_workbook(content)
        data_tab = "TR - HC CITZ" if dataset == "hc" else next(iter(tabs or [None]))
        records.append((workbook_id, release_id, dataset, tabs, data_tab))
    return sorted(records)


def extract_with_sql(database, sheets):
    """Create the sheet and fact views from ``sheets``, a mapping keyed by release and dataset."""
    sheet_rows = [
        {
            "release_id": release_id,
            "dataset": dataset,
            "row_idx": row_idx,
            "cells": cells,
        }
        for (release_id, dataset), sheet in sheets.items()
        for row_idx, cells in enumerate(sheet)
    ]
    database.from_arrow(pa.Table.from_pylist(sheet_rows)).create_view("sheet_rows")
    for dataset in DATASETS:
        yearly_sql = f"FROM ({SQL['extract_imp_tfw']}) WHERE dataset = '{dataset.name}'"
        facts = database.sql(SQL.get(f"extract_{dataset.name}", yearly_sql)).select(
            *dataset.columns
        )
        database.from_arrow(facts.to_arrow_table()).create_view(dataset.table)


def get_latest_sheets(downloads):
    return {
        (release_id, dataset): tabs.get(tab, [])
        for _, release_id, dataset, tabs, tab in downloads
        if tabs
    }


def test_ingest_matches_reference_reader(spark, sample_dir, downloads):
    expected = [
        (workbook_id, sheet_index, name, row_idx, cells)
        for workbook_id, _, _, tabs, _ in downloads
        for sheet_index, (name, sheet) in enumerate((tabs or {}).items())
        for row_idx, cells in enumerate(sheet)
    ]
    assert (
        sorted(map(tuple, workbooks.ingest_workbooks(spark, sample_dir).collect()))
        == expected
    )


def test_selected_worksheets_match_reference_reader(spark, sample_dir, downloads):
    expected = Counter()
    for workbook_id, _, _, tabs, tab in downloads:
        if tabs and tab in tabs:
            shape = len(tabs[tab]), max(map(len, tabs[tab]), default=0)
            expected[(workbook_id, "ok", list(tabs).index(tab), tab, *shape)] += 1
        else:
            expected[
                (workbook_id, "no_sheet" if tabs else "unreadable", *[None] * 4)
            ] += 1
    assert rows(workbooks.select_worksheets(spark, sample_dir)) == expected


def test_summary_pipeline_matches_sql(spark, sample_dir, sample_db, downloads):
    extract_with_sql(sample_db, get_latest_sheets(downloads))
    summary_df = workbooks.workbooks_to_summary(spark, sample_dir)
    assert_matches_sql(summary_df.toArrow(), sample_db, SQL["summarise_datasets"])


def test_published_downloads_match_sql(spark, sample_dir, sample_db, downloads):
    extract_with_sql(sample_db, get_latest_sheets(downloads))
    published_df = workbooks.publish_named_downloads(spark, sample_dir)
    facts_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, '{dataset.name}' AS dataset FROM {dataset.table}"
        for dataset in DATASETS
    )
    columns = (
        f"nullif({c}, '') AS {c}" if dtype == "string" else c
        for c, dtype in published_df.dtypes
    )
    sql = f"SELECT {', '.join(columns)} FROM ({facts_sql})"
    assert_matches_sql(published_df.toArrow(), sample_db, sql)


def test_workbook_stream_matches_sql(spark, sample_dir, sample_db, downloads):
    expected, sheets = {}, {}
    for workbook_id, _, dataset, tabs, tab in downloads:
        expected[workbook_id] = (
            workbook_id,
            "no_sheet" if tabs else "unreadable",
            0,
            0,
        )
        if tabs and tab in tabs:
            sheets[workbook_id, dataset] = tabs[tab] or [[]]
    extract_with_sql(sample_db, sheets)
    load_results = sample_db.sql(SQL["resume_batch_extract"])
    for result in load_results.select(
        "release_id", "status", "fact_rows", "detail_value"
    ).fetchall():
        expected[result[0]] = result
    assert rows(streams.stream_workbook_extract(spark, sample_dir)) == multiset(
        *expected.values()
    )
