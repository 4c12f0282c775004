"""Time series metrics for counts.

Facts are pre-aggregated by series and period before window functions are applied, so each window
partition holds at most one row per calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.counts import ROUNDING_STEP, growth_percent, percent_of, total
from tabflow.functions.periods import month_index
from tabflow.operators.summary import SUMMARY_KEYS, filter_detail_rows


def compute_monthly_sums(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Sum detail rows by ``series_keys``, year and month. Missing months are not filled in."""
    return (
        filter_detail_rows(facts)
        .groupBy(*series_keys, "year", "month")
        .agg(total().alias("value"))
    )


def compute_yearly_growth(unified_facts: DataFrame, label_column: str) -> DataFrame:
    """Compute each label's yearly total, share of its stream and year-over-year growth."""
    series_keys = ["release_id", "stream", label_column]
    label_totals = unified_facts.groupBy(*series_keys, "year").agg(
        total().alias("value")
    )
    stream_totals = label_totals.groupBy(*SUMMARY_KEYS).agg(total().alias("overall"))
    value = F.col("value")
    previous_value = F.max(value).over(
        Window.partitionBy(*series_keys).orderBy("year").rangeBetween(-1, -1)
    )
    return label_totals.join(stream_totals, list(SUMMARY_KEYS)).select(
        *series_keys,
        "year",
        value,
        percent_of(value, F.col("overall")).alias("share_pct"),
        previous_value.alias("previous_value"),
        growth_percent(value, previous_value).alias("growth_pct"),
    )


def compute_rolling_totals(
    facts: DataFrame, series_keys: Sequence[str], n_months: int = 12
) -> DataFrame:
    """Return monthly sums with a rolling total over ``n_months`` calendar months ending in each."""
    trailing_window = (
        Window.partitionBy(*series_keys)
        .orderBy(month_index())
        .rangeBetween(1 - n_months, 0)
    )
    return compute_monthly_sums(facts, series_keys).withColumns(
        {
            "rolling_value": F.sum("value").over(trailing_window),
            "months_present": F.count("*").over(trailing_window).cast("int"),
        }
    )


def compare_year_to_date(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compare each series' latest year-to-date total with the same period of the previous year."""
    latest_period = F.max(F.struct("year", "month")).over(
        Window.partitionBy(*series_keys)
    )
    return (
        compute_monthly_sums(facts, series_keys)
        .withColumn("latest", latest_period)
        .groupBy(*series_keys, "latest")
        .agg(
            F.expr("sum(value) FILTER (WHERE year = latest.year) AS value"),
            F.expr(
                "sum(value) FILTER (WHERE year = latest.year - 1 AND month <= latest.month)"
            ).alias("previous_value"),
        )
        .select(
            *series_keys,
            "latest.year",
            F.col("latest.month").alias("through_month"),
            "value",
            "previous_value",
            growth_percent(F.col("value"), F.col("previous_value")).alias("growth_pct"),
        )
    )


def detect_spikes(
    facts: DataFrame,
    series_keys: Sequence[str],
    *,
    mad_threshold: float = 6,
    min_months: int = 12
) -> DataFrame:
    """Return the months more than ``mad_threshold`` times the MAD above their series' median.

    The median absolute deviation (MAD) is robust to the spikes themselves. It has a lower bound of
    one rounding step, so small changes in a flat series are not flagged.
    """
    series_window = Window.partitionBy(*series_keys)
    value = F.col("value")
    median = F.col("median_value")
    return (
        compute_monthly_sums(facts, series_keys)
        .withColumns(
            {
                "n_months": F.count("*").over(series_window),
                "median_value": F.median(value).over(series_window),
            }
        )
        .filter(F.col("n_months") >= min_months)
        .withColumn("mad", F.median(F.abs(value - median)).over(series_window))
        .filter(
            value > median + mad_threshold * F.greatest("mad", F.lit(ROUNDING_STEP))
        )
        .drop("n_months")
    )
