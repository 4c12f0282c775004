"""Closed-form trend and forecast models, fitted independently for each monthly time series.

Both models expect one row per ``series_keys``, year and month, with a ``value`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.periods import month_index


def fit_trend(
    monthly_df: DataFrame, series_keys: Sequence[str], min_months: int = 24
) -> DataFrame:
    """Fit ``value = calendar month intercept + slope_per_year * time`` by least squares.

    Centring time and value within each calendar month eliminates the twelve intercepts, leaving a
    regression through the origin. Series with fewer than ``min_months`` rows are excluded.
    """
    month_window = Window.partitionBy(*series_keys, "month")
    series_window = Window.partitionBy(*series_keys)
    time, value = F.col("time"), F.col("value")
    sum_xy, sum_xx = (
        F.sum(time * column).over(series_window) for column in (value, time)
    )
    slope = F.try_divide(sum_xy, sum_xx)
    return (
        monthly_df.repartition(*series_keys)
        .select(
            *series_keys,
            (F.col("year") - F.avg("year").over(month_window)).alias("time"),
            (value - F.avg(value).over(month_window)).alias("value"),
        )
        .withColumn("slope", slope)
        .groupBy(*series_keys)
        .agg(
            F.expr("int(count(*)) AS n_months"),
            F.expr("max(slope) AS slope_per_year"),
            F.expr("sqrt(avg(pow(value - slope * time, 2))) AS rmse"),
        )
        .filter(F.col("n_months") >= min_months)
    )


def forecast_year(
    monthly_df: DataFrame,
    series_keys: Sequence[str],
    *,
    decay: float = 0.9,
    shrinkage: float = 0.2,
) -> DataFrame:
    """Forecast each calendar month of the coming year as a recent level times a seasonal index.

    A month's index is the ratio of its values to the means of their twelve-month periods, shrunk
    toward 1 by a prior equivalent to ``shrinkage`` years of data. The level is the exponentially
    weighted mean of the seasonally adjusted values, with a factor of ``decay`` per month.

    Returns ``series_keys``, ``n_months`` and ``predictions`` (twelve values, January first).
    """
    series_window = Window.partitionBy(*series_keys)
    age = F.max(month_index()).over(series_window) - month_index()
    prior = (
        shrinkage * F.sum("actual").over(series_window) / F.sum("n").over(series_window)
        + 1
    )
    period_window = Window.partitionBy(*series_keys, F.expr("age DIV 12"))
    return (
        monthly_df.withColumns({"value": F.greatest("value", F.lit(0)), "age": age})
        .withColumn("span_mean", F.avg("value").over(period_window))
        .groupBy(*series_keys, "month")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(value) AS actual"),
            F.expr(f"{_deterministic_sum_sql('span_mean')} AS usual"),
            F.expr(f"{_deterministic_sum_sql(f'pow({decay}, age)')} AS weight"),
            F.expr(
                f"{_deterministic_sum_sql(f'pow({decay}, age) * value')} AS weighted"
            ),
        )
        .withColumn("season", (F.col("actual") + prior) / (F.col("usual") + prior))
        .groupBy(*series_keys)
        .agg(
            F.expr("int(sum(n)) AS n_months"),
            F.expr(
                f"{_deterministic_sum_sql('weighted')} / {_deterministic_sum_sql('weight * season')} AS level"
            ),
            F.expr("map_from_entries(collect_list(struct(month, season))) AS seasons"),
        )
        .selectExpr(
            *series_keys,
            "n_months",
            "transform(sequence(1, 12), m -> level * coalesce(try_element_at(seasons, m), 1))"
            " AS predictions",
        )
    )


def backtest_forecast(
    monthly_df: DataFrame, series_keys: Sequence[str], min_months: int = 24
) -> DataFrame:
    """Hold out each series' last twelve months and return ``actual`` and ``predicted`` values.

    Only earlier months are used for training. Series with fewer than ``min_months`` training rows
    are excluded.
    """
    latest_month = F.max(month_index()).over(Window.partitionBy(*series_keys))
    flagged_df = monthly_df.withColumn("held_out", latest_month - month_index() < 12)
    forecasts = forecast_year(flagged_df.filter("NOT held_out"), series_keys)
    return (
        flagged_df.filter("held_out")
        .join(forecasts.filter(F.col("n_months") >= min_months), list(series_keys))
        .selectExpr(
            *series_keys,
            "year",
            "month",
            "value AS actual",
            "predictions[month - 1] AS predicted",
        )
    )


def _deterministic_sum_sql(expr: str) -> str:
    """Build SQL that sums doubles as decimals, so the result does not depend on row order."""
    return f"double(sum(CAST({expr} AS DECIMAL(38, 15))))"
