"""Queries across the successive releases of each publisher."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import CATEGORISED_DATASETS, CHARTED_DATASETS, IMP, PR
from tabflow.operators.layout import detect_layouts
from tabflow.operators.releases import (
    diff_layouts,
    diff_category_paths,
    count_revisions_by_year,
    compute_totals_as_of,
)
from tabflow.operators.summary import union_fact_tables, union_detail_rows
from tabflow.plans.published_charts import PublishedCharts
from tabflow.plans.releases import (
    get_current_releases,
    upsert_revisions,
    refresh_current_snapshot,
    write_history,
)
from tabflow.runtime import new_run_folder
from tabflow.sources.tables import read_fact_tables, read_table


def refresh_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot table and return its current releases.

    Each newer release fully overwrites its publisher's dataset. The load stops after its first
    batch and is then resumed.
    """
    unified = union_fact_tables(read_fact_tables(spark, data_dir))
    releases = _read_releases(spark, data_dir)
    path = new_run_folder(spark, "current")
    refresh_current_snapshot(unified, releases, path, n_batches=3, stop_after=1)
    return get_current_releases(
        refresh_current_snapshot(unified, releases, path, n_batches=2)
    )


def refresh_published_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each publisher's exported charts and return the releases they show.

    Each chart uses the latest release with a valid graph. The load stops after its first batch and
    is then resumed.
    """
    tables = read_fact_tables(spark, data_dir, CHARTED_DATASETS)
    releases = _read_releases(spark, data_dir)
    charts = PublishedCharts(spark, new_run_folder(spark, "charts"))
    charts.refresh(tables, releases, n_batches=3, stop_after=1)
    charts.refresh(tables, releases, n_batches=2)
    return charts.holdings()


def upsert_revised_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert permanent-resident facts, keeping the latest value of every cell ever published."""
    facts = read_table(spark, data_dir, PR.table)
    path = new_run_folder(spark, "revised")
    return upsert_revisions(facts, _read_releases(spark, data_dir), PR.cell, path)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each ``imp`` value with its valid release range (SCD Type 2)."""
    facts = read_table(spark, data_dir, IMP.table)
    path = new_run_folder(spark, "history")
    return write_history(facts, _read_releases(spark, data_dir), IMP.cell, path)


def summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time yearly totals across all publishers as of each past year end."""
    return compute_totals_as_of(
        union_fact_tables(read_fact_tables(spark, data_dir)),
        _read_releases(spark, data_dir),
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revisions to permanent-resident values between consecutive releases, by year."""
    facts = read_table(spark, data_dir, PR.table)
    return count_revisions_by_year(facts, _read_releases(spark, data_dir), PR.cell)


def category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category paths added or removed between consecutive releases."""
    unified = union_detail_rows(read_fact_tables(spark, data_dir, CATEGORISED_DATASETS))
    return diff_category_paths(unified, _read_releases(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sheet layout shifts and added or removed periods between a publisher's releases."""
    layouts = detect_layouts(read_table(spark, data_dir, "sheet_rows"))
    return diff_layouts(layouts, _read_releases(spark, data_dir))


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "releases")
