"""Statistics across all releases, computed from mergeable sketches and partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.summary import UNIFIED_LABELS, filter_detail_rows
from tabflow.runtime import materialise


def estimate_distinct_series(unified: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the exact detail row count and approximate distinct series count per stream and year.

    A series is identified by its release and label path. At 14 bits the HyperLogLog sketch has a
    standard error of 0.8%.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    series_hash = F.xxhash64(
        "release_id", *UNIFIED_LABELS, *map(F.isnull, UNIFIED_LABELS)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("series", precision_bits))
    return (
        filter_detail_rows(unified)
        .select("stream", "year", series_hash.alias("series"))
        .groupBy("stream", "year")
        .agg(F.count("*").alias("n_rows"), estimate.alias("approx_series"))
    )


def estimate_value_percentiles(
    unified: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Count detail values and estimate their percentiles (e.g. ``p50``) per stream and year."""
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        filter_detail_rows(unified)
        .groupBy("stream", "year")
        .agg(
            F.count("value").alias("n_values"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_paths(
    facts: DataFrame, label_cols: Sequence[str], share_denominator: int = 200
) -> DataFrame:
    """Find label paths with at least ``1 / share_denominator`` of the total positive detail value.

    Each task pre-aggregates its rows by path, so shuffle size scales with the number of paths
    rather than facts. This is as cheap as a frequent-items sketch and gives exact results.
    """
    path_totals = materialise(
        filter_detail_rows(facts)
        .filter("value > 0")
        .groupBy(*label_cols)
        .agg(F.sum("value").alias("approx_value"))
    )
    grand_total = path_totals.agg(F.sum("approx_value")).scalar()
    return path_totals.withColumn("total_value", grand_total).filter(
        f"CAST(approx_value AS DECIMAL(20, 0)) * {share_denominator} >= total_value"
    )
