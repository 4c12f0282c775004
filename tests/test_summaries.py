"""Tests for fact CSV reads and writes, schema alignment, and the summary jobs."""

import csv
import io
import logging
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabflow.datasets import ASYLUM, DATASETS_BY_NAME, HC, IMP, PR
from tabflow.operators.summary import union_fact_tables, compute_yearly_totals
from tabflow.plans.summary import (
    load_files,
    publish_csv,
    recover_records,
    summarise_files,
    summarise_tables,
    unify_tables,
)
from tabflow.queries import summaries
from tabflow.sources.csv_files import CsvFiles, field
from tabflow.sources.fact_files import LABEL_COLUMNS
from tabflow.sources.formats import write_parquet
from tabflow.sources.tables import SCHEMAS, read_facts
from tests.support.compare import multiset, read_csv_records, read_json_records, rows

# Synthetic, deliberately malformed files.
EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    "year,value",
    '\ufeff\n"year","value",stream\r\n\r\n2020,15.0,x\r\n"",5,\r\n2020,,\n2020,5\n2020,5,x,y',
    'category_1,value\n"a,""b""\r\n\nc",1\n \\ ,2\nsix" nail,3\n"""",4\nNA,5\n"",6\n,\n \n',
    "year_month,total_flag,value\n2021-01,TRUE,1\n2021-02,false,2\n21-02,,3\n2021-03,no,4\n,,5\n",
    "year,month,value\n2020,1,1.5\n2020, 1,5\n2020,1,1234567890\n-0.0,1,-7\n2020,1,+5\n",
    'Year, value,"a,b"\n1,2,3\n',
    'value,total_flag,year\n" 1,200 ",,1\n--,True\n1e15\n-.5e1,no,1\nx,,y\n7,maybe\n1d,,\n',
    'study_level,value\n"' + 'long ""text"",\n' * 5000 + '",7\n',
]


@pytest.fixture(scope="module")
def files_dir(sample_dir, tmp_path_factory):
    """Return a directory with the sample fact files followed by the edge cases."""
    table = pq.read_table(f"{sample_dir}/fact_files.parquet")
    edge_case_rows = [
        {"release_id": -index, "dataset": dataset, "content": content}
        for index, content in enumerate(EDGE_CASE_FILES)
        for dataset in ("pr", "visitors")
    ]
    data_dir = tmp_path_factory.mktemp("files")
    combined = pa.concat_tables(
        [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
    )
    pq.write_table(combined, data_dir / "fact_files.parquet")
    return str(data_dir)


def parse_fact_files(data_dir):
    """Yield each file's key, header and valid typed records, parsed with Python's CSV reader."""
    for file in pq.read_table(f"{data_dir}/fact_files.parquet").to_pylist():
        buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
        header, *lines = [line for line in csv.reader(buffer) if line] or [None]
        records = []
        for line in lines:
            record = {name: field for name, field in zip(header, line) if field}
            numeric = {
                name: record[name]
                for name in {"year", "month", "value"} & record.keys()
            }
            flag = record.get("total_flag", "").lower()
            all_ints = all(
                re.fullmatch(r"-?[0-9]{1,9}(\.0)?", field) for field in numeric.values()
            )
            if len(line) == len(header) and all_ints and flag in ("", "true", "false"):
                typed = {name: int(float(field)) for name, field in numeric.items()}
                records.append(
                    {**record, **typed, "total_flag": flag == "true" if flag else None}
                )
        yield file["release_id"], file["dataset"], header, records


@pytest.mark.parametrize("fixtures", [[], ["tiny_tasks"]], ids=["whole", "split"])
def test_scan_matches_python_csv_reader(spark, files_dir, request, fixtures):
    for name in fixtures:
        request.getfixturevalue(name)
    columns = (*LABEL_COLUMNS, "total_flag", "year_month", "year", "month", "value")
    assert rows(summaries.scan_fact_files(spark, files_dir)) == Counter(
        (release_id, dataset, *map(record.get, columns))
        for release_id, dataset, _, records in parse_fact_files(files_dir)
        for record in records
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path):
    rng = Random(0)
    tokens = ["a", ",", '"', "\n", "\r\n", '",\n"', "word\n" * 9, "é"]
    records = [
        [str(n), "".join(rng.choices(tokens, k=n % 7)) + "x"] for n in range(3000)
    ]
    records[1500][1] = "a very long field\n" * 2000
    path = tmp_path / "one + only 100%.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([["place", "label"], *records])
        file.write('3000,six" nail\n3001,"never closed\n3002,last')
    records += [["3000", 'six" nail'], ["3001", '"never closed'], ["3002", "last"]]

    parsed_df = (
        CsvFiles(spark, str(path))
        .records(["place", "label"])
        .select(field(0), field(1))
    )
    partition_counts = rows(parsed_df.selectExpr("spark_partition_id()"))
    assert len(partition_counts) == spark.sparkContext.defaultParallelism
    assert rows(parsed_df) == multiset(*map(tuple, records))


def test_file_summary_matches_python_csv_reader(spark, files_dir):
    totals = Counter()
    for release_id, dataset, header, records in parse_fact_files(files_dir):
        for record in records:
            year = record.get("year") if {"year", "year_month"} & set(header) else 2023
            if "year" not in header and re.match(
                "[0-9]{4}", record.get("year_month", "")
            ):
                year = int(record["year_month"][:4])
            if (
                dataset in DATASETS_BY_NAME
                and year is not None
                and not record["total_flag"]
            ):
                totals[release_id, dataset, year] += record.get("value", 0)
    expected = multiset(*((*key, value) for key, value in totals.items()))
    assert rows(summaries.summarise_fact_files(spark, files_dir)) == expected


def test_input_report_matches_python_csv_reader(spark, files_dir):
    headers = {
        (release, name): header
        for release, name, header, _ in parse_fact_files(files_dir)
    }
    expected = {
        (release, name): ("missing", None)
        for release, _ in headers
        for name in DATASETS_BY_NAME
    }
    for key in expected.keys() & headers.keys():
        header = headers[key] or []
        missing_columns = [
            name for name in ("year", "value", "total_flag") if name not in header
        ]
        expected[key] = ("present", missing_columns) if header else ("empty", None)
    report = summaries.missing_input_report(spark, files_dir).collect()
    assert len(report) == len(expected)
    assert {row[:2]: row[2:] for row in report} == expected


def test_file_summary_quarantines_and_warns(spark, tmp_path, caplog):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    source_dir.mkdir()
    (source_dir / "1_pr.csv").write_text("year,value\n2020,5\n2020,x\n2020\n")
    (source_dir / "1_hc.csv").touch()
    assert rows(summarise_files(spark, str(source_dir), str(output_dir))) == multiset(
        (1, "pr", 2020, 5)
    )

    quarantined = read_json_records(output_dir / "quarantine/records.json")
    assert [
        (record["file"], record["record"], record["reason"]) for record in quarantined
    ] == [
        ("1_pr.csv", "2020,x", "value is not a whole number"),
        ("1_pr.csv", "2020", "1 fields, but the header has 2"),
    ]
    report = {
        row["stream"]: row
        for row in read_json_records(output_dir / "missing_inputs.json")
    }
    assert (report["hc"]["status"], report["pr"]["missing_columns"]) == (
        "empty",
        ["total_flag"],
    )
    assert "5 expected files are missing or empty and 1 lack columns" in caplog.text


@pytest.mark.parametrize("fixtures", [[], ["tiny_tasks"]], ids=["whole", "split"])
def test_recovery_matches_python_csv_reader(spark, files_dir, request, fixtures):
    for name in fixtures:
        request.getfixturevalue(name)
    int_re = r"-?[0-9]{1,9}(\.0)?"
    float_re = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    rules = {
        "year": int_re,
        "month": int_re,
        "total_flag": "(?i)true|false",
        "value": int_re,
    }
    expected = Counter()
    for file in pq.read_table(f"{files_dir}/fact_files.parquet").to_pylist():
        buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
        header, *lines = [line for line in csv.reader(buffer) if line] or [None]
        for record_no, line in enumerate(lines, 1):
            fields = {name: text for name, text in zip(header, line) if text}
            errors = ["long"] * (len(line) > len(header)) + ["short"] * (
                len(line) < len(header)
            )
            errors += [
                n
                for n in rules
                if n in fields and not re.fullmatch(rules[n], fields[n])
            ]
            is_recoverable = set(errors) <= {"short", "value"}
            facts = [None] * 12
            if is_recoverable:
                amount = fields.get("value", "").replace(",", "").strip()
                amount = float(amount) if re.fullmatch(float_re, amount) else 0
                flag = {"true": True, "false": False}.get(
                    fields.get("total_flag", "").lower()
                )
                period = (
                    n in fields and int(float(fields[n])) for n in ("year", "month")
                )
                facts = [
                    *map(fields.get, LABEL_COLUMNS),
                    flag,
                    fields.get("year_month"),
                ]
                facts += [None if part is False else part for part in period]
                facts += [amount if abs(amount) < 1e15 else 0]
            if errors:
                key = file["release_id"], file["dataset"], record_no
                expected[*key, errors[0], is_recoverable, *facts] += 1
    assert len({row[3:5] for row in expected}) == 7
    assert rows(summaries.recover_quarantined_records(spark, files_dir)) == expected


def test_recovery_leaves_only_unrecoverable_records_in_quarantine(spark, tmp_path):
    # Synthetic, deliberately malformed records.
    lines = [
        "category_1,year,value",
        '"A\nB",2020,5',
        "",
        "C,2020",
        'D,2020,"1,200.5"',
        "E,x,5",
    ]
    (tmp_path / "1_pr.csv").write_text("\n".join(lines))
    output_dir = tmp_path / "output"
    load_files(spark, str(tmp_path), str(output_dir))
    assert len(read_json_records(output_dir / "quarantine/records.json")) == 3

    for _ in range(2):
        recover_records(spark, str(tmp_path), str(output_dir))
    recovered_df = spark.read.parquet(f"{output_dir}/recovered.parquet")
    assert rows(recovered_df, "record_no", "category_1", "value") == multiset(
        (2, "C", 0), (3, "D", 1200.5)
    )
    (rejected,) = read_json_records(output_dir / "quarantine/records.json")
    assert (rejected["file"], rejected["record_no"], rejected["reason"]) == (
        "1_pr.csv",
        4,
        "year",
    )
    assert spark.read.parquet(f"{output_dir}/facts.parquet").count() == 1


def test_table_summary_tolerates_short_and_malformed_records(spark, tmp_path):
    # Synthetic, deliberately malformed records.
    lines = [
        "year,value,total_flag",
        "2020,5,false",
        "2020,7",
        "2020,1,false,x",
        "MMXX,1,false",
    ]
    (tmp_path / "facts_imp.csv").write_text("\n".join(lines))
    summary_df = summarise_tables(spark, str(tmp_path), str(tmp_path))
    assert rows(summary_df) == multiset((0, "imp", 2020, 12))
    quarantined = read_json_records(tmp_path / "quarantine/facts_imp_records.json")
    assert {record["record_no"]: record["reason"] for record in quarantined} == {
        3: "4 fields, but the header has 3",
        4: "year is malformed",
    }
    with pytest.raises(Exception, match="4 fields, but the header has 3"):
        read_facts(spark, f"{tmp_path}/facts_imp.csv").collect()


def test_published_csv_round_trips_special_characters(spark, tmp_path):
    labels = [" a\t", "a,b", '"', '""', 'a\\"', "\\", "\r", "a\r\n\nb", "nan", "#x"]
    labels += ["é\U0001f600", None]
    facts_df = spark.createDataFrame(
        list(enumerate([*labels, ""])), "place int, label string"
    )
    path = tmp_path / "new" / "folder"
    for _ in range(2):
        published_df = publish_csv(facts_df, str(path))
    assert rows(published_df) == multiset(*enumerate([*labels, None]))
    assert [record["label"] or None for record in read_csv_records(path)] == [
        *labels,
        None,
    ]


def test_publish_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            publish_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "foreign", ["notes.txt", ".profile", "a=b", "year=2020/notes.txt"]
)
def test_unrelated_file_in_existing_output_blocks_overwrite(spark, tmp_path, foreign):
    facts_df = spark.range(1).selectExpr("id", "2020 AS year")
    write_parquet(facts_df, str(tmp_path), "year")
    write_parquet(facts_df, str(tmp_path), "year")
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_parquet(facts_df, str(tmp_path), "year")
    assert (tmp_path / foreign).read_text() == "keep me"


def test_missing_columns_get_defaults(spark, caplog):
    def make_df(schema, *records):
        return spark.createDataFrame(records, schema).selectExpr(
            "1L AS release_id", "*"
        )

    flagged_rows = [(2020, 10, False), (2020, 5, None), (2020, 15, True)]
    tables = {
        IMP: make_df("year int, value long, total_flag boolean", *flagged_rows),
        HC: make_df(
            "year_month string, value long", ("2021-01", 3), ("2021-02", 4), ("?", 1)
        ),
        PR: make_df("value long", (9,)),
        ASYLUM: make_df("year int", (2020,)),
    }
    assert rows(
        compute_yearly_totals(union_fact_tables(tables)), "stream", "year", "value"
    ) == multiset(
        ("imp", 2020, 15), ("hc", 2021, 7), ("pr", 2023, 9), ("asylum", 2020, 0)
    )
    assert "The hc facts lack country_citizenship, year, month" in caplog.text


def test_summary_job_skips_missing_tables(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tabflow")
    output_dir = tmp_path / "output"
    assert summarise_tables(spark, str(tmp_path), str(output_dir)).isEmpty()
    assert not output_dir.exists()

    facts = [
        (10, False, 2020, 1),
        (9, None, 2021, None),
        (9, False, 2020, 3),
        (9, True, 2019, 3),
    ]
    records = [(release_id, "North", "A", None, *rest) for release_id, *rest in facts]
    path = f"{tmp_path}/facts_tfw.parquet"
    spark.createDataFrame(records, SCHEMAS["facts_tfw"]).write.parquet(path)
    summarise_tables(spark, str(tmp_path), str(output_dir))
    assert [
        ",".join(line.values()) for line in read_csv_records(output_dir / "summary.csv")
    ] == [
        "9,tfw,2020,3",
        "9,tfw,2021,0",
        "10,tfw,2020,1",
    ]
    assert "No facts_pr table" in caplog.text
    assert "Stacked 4 rows and kept 3 details" in caplog.text

    unify_tables(spark, str(tmp_path), str(output_dir / "unified"))
    assert spark.read.parquet(f"{output_dir}/unified/stream=tfw/year=2020").count() == 2
