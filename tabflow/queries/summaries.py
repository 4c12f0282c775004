"""Queries that load, conform and aggregate the fact tables and fact files."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import IMP
from tabflow.operators.summary import (
    rank_streams,
    build_release_profiles,
    union_fact_tables,
    compute_yearly_totals,
)
from tabflow.plans.summary import (
    load_files,
    publish_csv,
    recover_records,
    summarise_files,
    summarise_tables,
    unify_tables,
)
from tabflow.runtime import new_run_folder
from tabflow.sources.csv_files import parse_header
from tabflow.sources.downloads import FACT_FILES
from tabflow.sources.fact_files import build_input_report
from tabflow.sources.tables import read_fact_tables, read_table


def summarise_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the detail rows of the six fact tables by release, dataset and year."""
    return summarise_tables(spark, data_dir, new_run_folder(spark, "summary"))


def summarise_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum detail rows by release, dataset and year directly from CSV files with varying schemas."""
    return summarise_files(spark, *_stage_downloads(spark, data_dir))


def scan_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all well-formed records from the fact CSV files into one typed table."""
    return load_files(spark, *_stage_downloads(spark, data_dir))


def recover_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed fact CSV record with its error and any recoverable facts."""
    return recover_records(spark, *_stage_downloads(spark, data_dir))


def missing_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each release's missing fact files and any missing columns that the summary needs."""
    files = read_table(spark, data_dir, "fact_files")
    return build_input_report(
        files.withColumn("header", parse_header(files["content"]))
    )


def publish_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``imp`` facts as CSV and read them back."""
    return publish_csv(
        read_table(spark, data_dir, IMP.table), new_run_folder(spark, "published")
    )


def build_unified_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of the six fact tables and store them as one table with a common schema."""
    return unify_tables(spark, data_dir, new_run_folder(spark, "unified"))


def summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's dataset coverage, year range and grand total."""
    return build_release_profiles(
        compute_yearly_totals(union_fact_tables(read_fact_tables(spark, data_dir)))
    )


def rank_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each release's datasets by their total over all years."""
    return rank_streams(
        compute_yearly_totals(union_fact_tables(read_fact_tables(spark, data_dir)))
    )


def _stage_downloads(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Stage the downloads as files and return the source and output folders."""
    folder = new_run_folder(spark, "fact-files")
    FACT_FILES.land(read_table(spark, data_dir, "fact_files"), f"{folder}/source")
    return f"{folder}/source", f"{folder}/processed"
