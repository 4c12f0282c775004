"""Tables partitioned by release preserve text and are read without a task per partition folder."""

import pytest
from pyspark.errors import PythonException

from tabflow.datasets import TFW
from tabflow.plans.editions import Edition
from tabflow.sources.formats import write_csv
from tabflow.sources.release_files import read_release_files, write_release_files
from tabflow.sources.tables import SCHEMAS, get_fact_csv_path
from tests.support.compare import multiset, rows
from tests.support.effort import watched

SCHEMA = (
    "release_id bigint, label string, total_flag boolean, value bigint, remark string"
)

# Synthetic strings that CSV readers and writers tend to alter.
LABELS = (
    " a ",
    "\tb\t",
    "c,d",
    'e"f',
    '"',
    "g\nh",
    "i\r\nj",
    "k\r",
    "\\",
    "#l",
    "NA",
    "nan",
    "é𝒳",
)


def read_partition_files(folder):
    return {file.parent.name: file.read_bytes() for file in folder.glob("*/part-*.csv")}


def test_files_match_spark_csv_writer_and_round_trip(spark, tmp_path):
    labels = (*LABELS, "", None)
    facts = [
        (key, label, key == 1, key, label) for label in labels for key in (1, -2, None)
    ]
    df = spark.createDataFrame(facts, SCHEMA).coalesce(1)
    write_release_files(df, f"{tmp_path}/direct")
    write_csv(df, f"{tmp_path}/committed", "release_id")
    assert len(read_partition_files(tmp_path / "direct")) == 3
    assert read_partition_files(tmp_path / "direct") == read_partition_files(
        tmp_path / "committed"
    )
    expected = (
        tuple(None if field == "" else field for field in fact) for fact in facts
    )
    assert rows(read_release_files(spark, f"{tmp_path}/direct", SCHEMA)) == multiset(
        *expected
    )


def test_release_can_span_batches_and_tasks_and_is_fully_overwritten(spark, tmp_path):
    path = f"{tmp_path}/facts"
    df = spark.range(0, 70_000, 1, 2).selectExpr(
        "id DIV 60000 AS release_id", "id AS value"
    )
    write_release_files(df, path)
    assert rows(read_release_files(spark, path, df.schema)) == rows(df)
    write_release_files(df.limit(0), path)
    assert read_release_files(spark, path, df.schema).isEmpty()


@pytest.mark.parametrize("text", ["other\n5\n", "value\nfive\n", "value\n5,6\n"])
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    # Synthetic malformed files.
    (tmp_path / "release_id=1").mkdir()
    (tmp_path / "release_id=1/part-00000.csv").write_text(text)
    with pytest.raises(PythonException):
        read_release_files(
            spark, str(tmp_path), "release_id bigint, value bigint"
        ).collect()


def test_edition_is_read_without_a_task_per_release(spark, tmp_path):
    n_releases = 10 * max(spark.sparkContext.defaultParallelism, 8)
    facts = [
        (release_id, "North", "A", None, False, 2020, 5)
        for release_id in range(n_releases)
    ]
    df = spark.createDataFrame(facts, SCHEMAS[TFW.table])
    write_release_files(df, get_fact_csv_path(str(tmp_path), TFW))
    with watched(spark) as metrics:
        assert rows(Edition(spark, str(tmp_path)).facts()["tfw"]) == multiset(*facts)
    assert metrics.widest_stage <= n_releases / 10
