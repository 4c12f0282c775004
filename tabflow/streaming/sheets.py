"""Streaming ingestion of raw workbooks and individual sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.layout import SHEET_KEYS
from tabflow.operators.sheets import Sheets
from tabflow.plans.fact_store import FactStore
from tabflow.sources.downloads import WORKBOOKS
from tabflow.sources.tables import read_grid
from tabflow.sources.workbooks import DecodedWorkbooks, build_empty_file_failures
from tabflow.streaming.jobs import (
    INBOX_OPTIONS,
    StreamJob,
    list_batch_files,
    read_table_stream,
)


def workbook_job(spark: SparkSession, inbox: str, store: str) -> StreamJob:
    """Extract every workbook that arrives in ``inbox`` into a :class:`FactStore`.

    Each file is processed independently and its facts are tagged with its ID. A file that yields no
    facts is quarantined without stopping the stream. The job's result is the fact store's report,
    with one row per file.
    """
    fact_store = FactStore(spark, store, WORKBOOKS.keys)

    def extract_batch(files: DataFrame, batch_id: int) -> None:
        if batch_id < fact_store.next_batch:
            return
        workbooks = DecodedWorkbooks(files)
        batch_files = WORKBOOKS.identified(
            list_batch_files(spark, store, batch_id)
        ).dropna()
        empty_file_failures = build_empty_file_failures(
            batch_files.join(workbooks.verdicts(), fact_store.keys, "left_anti")
        )
        sheets = Sheets(workbooks.sheets(), keys=fact_store.keys)
        fact_store.append(
            batch_id, sheets, workbooks.failures().unionByName(empty_file_failures)
        )

    file_stream = WORKBOOKS.watch(spark.readStream.options(**INBOX_OPTIONS), inbox)
    return StreamJob(
        spark,
        file_stream.writeStream.foreachBatch(extract_batch),
        store,
        fact_store.report,
    )


def assembly_job(spark: SparkSession, inbox: str, store: str) -> StreamJob:
    """Append sheet rows to ``<store>/grid``, dropping duplicates however late they arrive.

    The job's result is :func:`compute_sheet_coverage` applied to that table.
    """
    path = f"{store}/grid"
    rows = read_table_stream(spark, inbox, "sheet_rows").dropDuplicates(
        [*SHEET_KEYS, "row_idx"]
    )
    writer = rows.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, store, lambda: compute_sheet_coverage(read_grid(spark, path))
    )


def compute_sheet_coverage(grid: DataFrame) -> DataFrame:
    """Return each sheet's size, row range and missing row count. ``grid`` must be deduplicated."""
    return grid.groupBy(*SHEET_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.min("row_idx").alias("first_row"),
        F.max("row_idx").alias("last_row"),
        F.max(F.size("cells")).alias("width"),
        F.expr("bigint(max(row_idx)) - min(row_idx) + 1 - count(*) AS missing_rows"),
    )
