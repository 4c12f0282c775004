"""Data quality queries for sheets and facts."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import (
    ASYLUM,
    CATEGORIES,
    CATEGORISED_DATASETS,
    MONTHLY_DATASETS,
    PR,
)
from tabflow.operators.fact_checks import (
    find_ambiguous_labels,
    compare_subtotals,
    compute_disclosure_bounds,
    find_missing_months,
    find_duplicate_cells,
)
from tabflow.operators.sheet_checks import cell_quality, find_year_total_mismatches
from tabflow.operators.sheets import Sheets, filter_grid_by_datasets
from tabflow.operators.spellings import group_spellings
from tabflow.operators.summary import union_fact_tables, union_detail_rows
from tabflow.sources.tables import read_fact_tables, read_table


def profile_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet's suppressed, blank and unparseable cells (extracted as 2 or 0)."""
    return cell_quality(Sheets(read_table(spark, data_dir, "sheet_rows")))


def check_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find year totals that differ from the sum of their months beyond the rounding tolerance."""
    grid = filter_grid_by_datasets(
        read_table(spark, data_dir, "sheet_rows"), MONTHLY_DATASETS
    )
    return find_year_total_mismatches(Sheets(grid, MONTHLY_DATASETS))


def reconcile_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published permanent-resident subtotal against its detail rows."""
    return compare_subtotals(read_table(spark, data_dir, PR.table))


def repeated_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate permanent-resident cell keys within each release."""
    return find_duplicate_cells(read_table(spark, data_dir, PR.table), PR.cell)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing months in each time series of asylum claims."""
    return find_missing_months(read_table(spark, data_dir, ASYLUM.table), ASYLUM.labels)


def suppression_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each yearly total's error bounds due to suppressed and rounded counts."""
    return compute_disclosure_bounds(
        union_fact_tables(read_fact_tables(spark, data_dir))
    )


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category labels that a flow graph would merge into one node."""
    return find_ambiguous_labels(
        union_detail_rows(read_fact_tables(spark, data_dir, CATEGORISED_DATASETS))
    )


def group_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category label to its most frequent spelling variant."""
    unified = union_detail_rows(read_fact_tables(spark, data_dir, CATEGORISED_DATASETS))
    return group_spellings(unified, CATEGORIES)
