"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import csv
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def assert_matches_sql(
    result: pa.Table, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = conn.from_arrow(result)
    expected = conn.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )

    actual_rows = actual.order("ALL").fetchall()
    expected_rows = expected.order("ALL").fetchall()
    assert expected_rows, "the comparison would be empty"
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-7)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Read CSV part files in filename order, as a non-Spark consumer would."""
    records = []
    for part_file in sorted(directory.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_json_records(directory: Path) -> list[dict]:
    """Read all records from a directory of JSON Lines part files."""
    part_files = sorted(directory.glob("part-*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
