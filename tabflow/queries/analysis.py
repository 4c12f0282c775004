"""Reports over the fact tables: roll-ups, trends and statistics across all releases."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import (
    ASYLUM,
    CATEGORIES,
    CHARTED_DATASETS,
    COUNTRY,
    HC,
    MONTHLY_DATASETS,
    PR,
    PROVINCE,
    YEARLY_DATASETS,
)
from tabflow.operators.rollups import (
    rank_top_labels,
    pivot_years,
    roll_up,
    pivot_streams_by_province,
    sum_subtotals_by_year,
)
from tabflow.operators.sketches import (
    estimate_distinct_series,
    find_heavy_hitter_paths,
    estimate_value_percentiles,
)
from tabflow.operators.summary import union_fact_tables, union_detail_rows
from tabflow.operators.trends import (
    detect_spikes,
    compute_rolling_totals,
    compare_year_to_date,
    compute_yearly_growth,
)
from tabflow.sources.tables import read_fact_tables, read_table

REPORT_YEARS = range(2015, 2026)


def published_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's own permanent-resident subtotals per hierarchy node and year."""
    return sum_subtotals_by_year(read_table(spark, data_dir, PR.table), PR.labels)


def detail_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up permanent residents per year at every level of the province and category hierarchy."""
    return roll_up(read_table(spark, data_dir, PR.table), PR.labels)


def detail_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot permanent-resident counts into a category-by-year table."""
    return pivot_years(
        read_table(spark, data_dir, PR.table), CATEGORIES[:2], REPORT_YEARS
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work-permit category's yearly total, share of its programme, and growth."""
    return compute_yearly_growth(
        union_detail_rows(read_fact_tables(spark, data_dir, YEARLY_DATASETS)),
        CATEGORIES[0],
    )


def rolling_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admissions per province and category, with a trailing twelve-month total."""
    series_keys = ["release_id", PROVINCE, CATEGORIES[0]]
    return compute_rolling_totals(read_table(spark, data_dir, PR.table), series_keys)


def year_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's partial final year with the same months of the previous year."""
    return compare_year_to_date(
        union_fact_tables(read_fact_tables(spark, data_dir, MONTHLY_DATASETS)),
        ["release_id", "stream"],
    )


def top_countries(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` countries of citizenship per release and year, with their shares."""
    return rank_top_labels(
        read_table(spark, data_dir, HC.table), COUNTRY, "country_rank", top_n
    )


def province_dataset_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five province-level datasets into columns for each province and year."""
    detail_rows = union_detail_rows(read_fact_tables(spark, data_dir, CHARTED_DATASETS))
    return pivot_streams_by_province(
        detail_rows, [dataset.name for dataset in CHARTED_DATASETS]
    )


def monthly_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the months in which a province's asylum claims spike far above their baseline."""
    return detect_spikes(
        read_table(spark, data_dir, ASYLUM.table), ["release_id", PROVINCE]
    )


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series per dataset and year, across all releases."""
    return estimate_distinct_series(
        union_fact_tables(read_fact_tables(spark, data_dir))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cell value quantiles per dataset and year, to show the impact of rounding."""
    tables = read_fact_tables(spark, data_dir)
    non_null_tables = {
        dataset: facts.filter("value IS NOT NULL") for dataset, facts in tables.items()
    }
    return estimate_value_percentiles(union_fact_tables(non_null_tables))


def approx_heavy_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category paths with at least 0.5% of all admissions, across all releases."""
    return find_heavy_hitter_paths(read_table(spark, data_dir, PR.table), CATEGORIES)
