"""Queries that backfill the streaming jobs from full tables, restarting after each input batch."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import DATASETS, HC, PR
from tabflow.runtime import new_run_folder
from tabflow.sources.tables import read_table
from tabflow.streaming.backfill import JobFactory, backfill_tables, backfill_workbooks
from tabflow.streaming.facts import flow_edges_job, summary_job
from tabflow.streaming.releases import arrivals_job, latest_figures_job
from tabflow.streaming.sheets import assembly_job, workbook_job


def stream_workbook_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks from a watched folder and return the extraction status of each."""
    workbooks = read_table(spark, data_dir, "workbooks")
    report = backfill_workbooks(
        workbooks, workbook_job, new_run_folder(spark, "stream")
    )
    return report.select("workbook_id", "status", "fact_rows", "detail_value")


def stream_sheet_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's dimensions and gaps from a stream of out-of-order and duplicate rows."""
    return _run_backfill(spark, data_dir, ["sheet_rows"], assembly_job)


def stream_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain yearly totals per release and dataset from fact streams with six schemas."""
    return _run_backfill(
        spark, data_dir, (dataset.table for dataset in DATASETS), summary_job
    )


def stream_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the edges of the permanent-resident graphs as facts arrive."""
    return _run_backfill(spark, data_dir, [PR.table], flow_edges_job).drop("root")


def stream_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest published value per country and month as releases arrive out of order."""
    job_factory = partial(
        latest_figures_job, releases=read_table(spark, data_dir, "releases")
    )
    return _run_backfill(spark, data_dir, [HC.table], job_factory)


def stream_release_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track release counts and arrival delays per publication month."""
    return _run_backfill(spark, data_dir, ["releases"], arrivals_job)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    job_factory: JobFactory,
) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return backfill_tables(tables, job_factory, new_run_folder(spark, "stream"))
