"""Queries that process the downloaded workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.stacking import union_all
from tabflow.plans.workbooks import (
    export_folder_flows,
    ingest_folder,
    publish_downloads,
    summarise_folder,
)
from tabflow.runtime import new_run_folder
from tabflow.sources.decoding import TabChoice
from tabflow.sources.downloads import WORKBOOKS
from tabflow.sources.fact_files import FACT_COLUMNS
from tabflow.sources.folders import save_files, build_sharded_path
from tabflow.sources.tables import read_table
from tabflow.sources.workbooks import DATA_TABS, DecodedWorkbooks


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all rows from every readable workbook tab as a headerless grid."""
    grid = ingest_folder(spark, *_stage_downloads(spark, data_dir))
    return grid.select("workbook_id", "sheet_index", "sheet_name", "row_idx", "cells")


def select_worksheets(
    spark: SparkSession, data_dir: str, tabs: TabChoice = DATA_TABS
) -> DataFrame:
    """Return each workbook's data tab and its dimensions, or the reason none could be selected."""
    files = WORKBOOKS.named(read_table(spark, data_dir, "workbooks"))
    statuses = DecodedWorkbooks(files, tabs).verdicts()
    return statuses.select(
        "workbook_id", "status", "sheet_index", "sheet_name", "n_rows", "n_cols"
    )


def workbooks_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from workbooks, via six fact tables, to totals per dataset and year."""
    return summarise_folder(spark, *_stage_downloads(spark, data_dir))


def workbooks_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from workbooks to validated edges for the five charted datasets."""
    return export_folder_flows(spark, *_stage_downloads(spark, data_dir))


def publish_named_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all workbook facts to CSV files in the published layout and read them back.

    The downloads are saved under opaque file names and identified through a manifest.
    """
    downloads = read_table(spark, data_dir, "workbooks")
    folder = new_run_folder(spark, "downloads")
    file_name = F.format_string(
        "Open data (%s).xlsx", F.md5(F.col("workbook_id").cast("string"))
    )
    downloads = downloads.withColumn("path", build_sharded_path(downloads, file_name))
    save_files(downloads, f"{folder}/source")
    manifest = downloads.drop("content")
    tables = publish_downloads(
        spark, f"{folder}/source", manifest, f"{folder}/published"
    )
    tagged_facts = (
        facts.withColumn("dataset", F.lit(dataset.name))
        for dataset, facts in tables.items()
    )
    return union_all(tagged_facts, fill_missing=True).select(
        "release_id", "dataset", *FACT_COLUMNS
    )


def _stage_downloads(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Stage the downloads as files and return the source and output folders."""
    folder = new_run_folder(spark, "workbooks")
    WORKBOOKS.land(read_table(spark, data_dir, "workbooks"), f"{folder}/source")
    return f"{folder}/source", f"{folder}/processed"
