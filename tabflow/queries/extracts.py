"""Queries that extract facts from decoded sheets and audit the extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import ASYLUM, HC, PR, STUDY, YEARLY_DATASETS, Dataset
from tabflow.operators.layout import SHEET_KEYS, detect_layouts, explode_period_columns
from tabflow.operators.sheets import Sheets
from tabflow.operators.stacking import union_datasets
from tabflow.plans.extract import extract_in_batches, extract_sheets
from tabflow.runtime import new_run_folder
from tabflow.sources.tables import read_table, get_table_path


def extract_hc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract humanitarian permits per country and month from flat sheets."""
    return _run_extraction(spark, data_dir, [HC])[HC]


def extract_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract permanent residents per province, category path and month, with subtotals flagged."""
    return _run_extraction(spark, data_dir, [PR])[PR]


def extract_asylum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract asylum claims per office, province and month, with subtotals flagged."""
    return _run_extraction(spark, data_dir, [ASYLUM])[ASYLUM]


def extract_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract study permits per province, study level and month, with subtotals flagged."""
    return _run_extraction(spark, data_dir, [STUDY])[STUDY]


def extract_imp_tfw(
    spark: SparkSession, data_dir: str, *, trim: bool = True
) -> DataFrame:
    """Extract both work-permit programmes per province, category path and year, with subtotals flagged."""
    return union_datasets(
        _run_extraction(spark, data_dir, YEARLY_DATASETS, trim=trim),
        lambda facts, dataset: facts.selectExpr(
            "release_id", f"'{dataset.name}' AS dataset", "* EXCEPT (release_id)"
        ),
    )


def extract_imp_tfw_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`extract_imp_tfw`, keeping any rows below the grand total."""
    return extract_imp_tfw(spark, data_dir, trim=False)


def resume_batch_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a batch extraction halfway, resume it, and return the per-sheet load report."""
    grid_path = get_table_path(data_dir, "sheet_rows")
    store_path = new_run_folder(spark, "facts")
    extract_in_batches(spark, grid_path, store_path, n_batches=2, stop_after=1)
    return extract_in_batches(spark, grid_path, store_path, n_batches=1).report()


def detect_sheet_layouts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each sheet's header rows and number of label columns, or its rejection reason."""
    layouts = detect_layouts(read_table(spark, data_dir, "sheet_rows"), strict=strict)
    return layouts.select(*SHEET_KEYS, "status", "year_row", "month_row", "n_labels")


def flatten_period_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each data column's period from the merged year, quarter and month headers."""
    return explode_period_columns(
        detect_layouts(read_table(spark, data_dir, "sheet_rows"))
    )


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how each accepted sheet's rows and periods are converted to facts."""
    return Sheets(read_table(spark, data_dir, "sheet_rows")).audit()


def _run_extraction(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    *,
    trim: bool = True,
) -> dict[Dataset, DataFrame]:
    grid_path = get_table_path(data_dir, "sheet_rows")
    output = new_run_folder(spark, "extract")
    return extract_sheets(spark, grid_path, output, datasets, trim=trim)
