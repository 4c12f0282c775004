"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import COUNTRY, HC, PROVINCE, STUDY
from tabflow.models.clustering import cluster_profiles, build_seasonal_profiles
from tabflow.models.imputation import impute_hidden_cells
from tabflow.models.raking import rake_sheets
from tabflow.models.seasonal import backtest_forecast, fit_trend
from tabflow.models.sheet_kinds import cross_validate, route_sheets, train
from tabflow.operators.sheets import Sheets, filter_grid_by_datasets
from tabflow.operators.trends import compute_monthly_sums
from tabflow.sources.downloads import WORKBOOKS
from tabflow.sources.tables import read_table
from tabflow.sources.workbooks import ALL_TABS, DecodedWorkbooks

SERIES_KEYS = ("release_id", PROVINCE)


def rake_to_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake the cells of the humanitarian-permit sheets toward their row and column totals."""
    grid = filter_grid_by_datasets(read_table(spark, data_dir, "sheet_rows"), [HC])
    return rake_sheets(Sheets(grid, [HC]), COUNTRY).drop("dataset")


def impute_hidden_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each suppressed count from its neighbours, siblings and published totals."""
    return impute_hidden_cells(Sheets(read_table(spark, data_dir, "sheet_rows")))


def classify_sheet_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled sheet's actual and predicted kind, cross-validated by release."""
    return cross_validate(read_table(spark, data_dir, "sheet_rows"))


def route_workbook_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tab of the readable workbooks by table kind, or report why it has no table.

    This finds data after a cover tab or on a renamed tab, which the default tab selection misses.
    """
    files = WORKBOOKS.named(read_table(spark, data_dir, "workbooks"))
    workbooks = DecodedWorkbooks(files, ALL_TABS)
    model = train(read_table(spark, data_dir, "sheet_rows"))
    return route_sheets(
        workbooks.sheets(), model, ["workbook_id", "sheet_index", "sheet_name"]
    )


def fit_seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonally adjusted trend to each province's study permits."""
    return fit_trend(
        compute_monthly_sums(_read_study_permits(spark, data_dir), SERIES_KEYS),
        SERIES_KEYS,
    )


def forecast_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the study-permit forecast against each province's last twelve months."""
    return backtest_forecast(
        compute_monthly_sums(_read_study_permits(spark, data_dir), SERIES_KEYS),
        SERIES_KEYS,
    )


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provinces into up to four clusters by the seasonal profile of their study permits."""
    return cluster_profiles(
        build_seasonal_profiles(_read_study_permits(spark, data_dir), SERIES_KEYS)
    )


def _read_study_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STUDY.table).filter(f"{PROVINCE} IS NOT NULL")
