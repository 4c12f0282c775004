"""Cluster time series by their seasonal profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.summary import filter_detail_rows
from tabflow.runtime import materialise_counted

_MONTHS = range(12)


def build_seasonal_profiles(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute a ``profile`` per series: each calendar month's share of its positive detail values.

    ``peak_quarter`` is the zero-based quarter with the largest share. Ties go to the earliest.
    """
    monthly_sums_sql = ", ".join(
        f"sum(IF(month = {month + 1}, value, 0))" for month in _MONTHS
    )
    return (
        filter_detail_rows(facts)
        .filter("value > 0")
        .groupBy(*series_keys)
        .agg(
            F.expr(f"array({monthly_sums_sql}) AS sums"), F.sum("value").alias("total")
        )
        .withColumn(
            "quarters",
            F.expr(
                "transform(array(0, 3, 6, 9), m -> sums[m] + sums[m + 1] + sums[m + 2])"
            ),
        )
        .selectExpr(
            *series_keys,
            "transform(sums, month_sum -> month_sum / total) AS profile",
            "int(array_position(quarters, array_max(quarters))) - 1 AS peak_quarter",
        )
    )


def cluster_profiles(profiles: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Run k-means initialised from ``peak_quarter`` and replace that column with ``cluster``.

    Initialisation needs no random seed, and every iteration improves the fit. The loop stops once
    the fraction of profiles closer to another cluster's centroid is at most ``tolerance``. Each
    iteration is one aggregation that collects only the four centroids to the driver.
    """
    profiles, n_profiles = materialise_counted(profiles)
    # Decimal averages are independent of row order, so reruns produce the same clusters.
    centroid_sql = ", ".join(
        f"double(avg(CAST(profile[{m}] AS DECIMAL(16, 15))))" for m in _MONTHS
    )
    previous = F.lit(-1)
    current = F.col("peak_quarter")
    while True:
        clusters = (
            profiles.select(
                "profile", current.alias("cluster"), previous.alias("previous")
            )
            .groupBy("cluster")
            .agg(
                F.expr(f"array({centroid_sql}) AS mean"),
                F.expr("count_if(cluster != previous) AS moved"),
            )
            .collect()
        )
        if sum(row.moved for row in clusters) <= tolerance * n_profiles:
            return profiles.withColumn("cluster", previous).drop("peak_quarter")
        previous = current
        current = _nearest({row.cluster: row.mean for row in clusters})


def _nearest(centroids: dict[int, list[float]]) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        coordinates = ", ".join(f"{share!r}D" for share in centroid)
        squared_diffs = (
            f"zip_with(profile, array({coordinates}), (x, c) -> (x - c) * (x - c))"
        )
        return f"aggregate({squared_diffs}, 0D, (so_far, square) -> so_far + square)"

    candidates = ", ".join(
        f"({squared_distance_sql(centroid)} AS d, {k} AS k)"
        for k, centroid in sorted(centroids.items())
    )
    return F.expr(f"array_min(array({candidates})).k")
