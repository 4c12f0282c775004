"""Data quality checks on long facts: subtotal mismatches, duplicates, gaps and ambiguous labels."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import CATEGORIES, HIERARCHY
from tabflow.functions.counts import (
    SUPPRESSED_RANGE,
    SUPPRESSED_FILL_VALUE,
    MAX_ROUNDING_ERROR,
    ROUNDING_STEP,
    is_within_rounding_tolerance,
    total,
)
from tabflow.functions.labels import GRAND_TOTAL, drop_dash_total, normalise, strip
from tabflow.functions.periods import month_index, format_month_index
from tabflow.operators.dealing import repartition_by_keys
from tabflow.operators.summary import SUMMARY_KEYS, filter_detail_rows


def compare_subtotals(
    facts: DataFrame, label_cols: Sequence[str] = HIERARCHY
) -> DataFrame:
    """Compare each subtotal of a monthly table with the count and sum of its detail rows.

    A detail row contributes to each of its ancestors and to the grand total. Subtotals and details
    are matched by aggregation, which avoids joining a grand total to every row it covers. All other
    subtotals fall within one province and year, so they are computed after repartitioning by those
    keys. Grand totals are aggregated separately, without that repartition.
    """
    province_col, *category_cols = label_cols
    df = (
        facts.filter("total_flag IS NOT NULL")
        .select("release_id", *label_cols, "year", "month", "total_flag", "value")
        .fillna(0, ["value"])
    )
    cleaned = df.withColumn(province_col, normalise(province_col))
    subtotals = _join_detail_totals(
        repartition_by_keys(cleaned, ["release_id", province_col, "year"]), label_cols
    )

    is_total = F.col("total_flag")
    grand_total_input = df.filter(
        ~is_total | (strip(province_col) == GRAND_TOTAL)
    ).withColumns(
        {
            province_col: F.lit(GRAND_TOTAL),
            **{name: F.when(is_total, F.col(name)) for name in category_cols},
        }
    )
    is_grand_total = (
        F.col(province_col).eqNullSafe(GRAND_TOTAL)
        & F.coalesce(*category_cols).isNull()
    )
    return subtotals.filter(~is_grand_total).unionByName(
        _join_detail_totals(grand_total_input, label_cols).filter(is_grand_total)
    )


def _join_detail_totals(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`compare_subtotals` for ``df``, whose first label is already normalised.

    Months are pivoted into columns, so labels are normalised and exploded per year, not per month.
    """
    months, (province_col, *category_cols) = range(1, 13), label_cols
    pivoted = (
        df.groupBy("release_id", *label_cols, "year", "total_flag")
        .agg(
            *(F.expr(f"count_if(month = {m}) AS n_{m}") for m in months),
            *(F.expr(f"sum(IF(month = {m}, value, 0)) AS sum_{m}") for m in months),
            *(F.expr(f"max(IF(month = {m}, value, NULL)) AS max_{m}") for m in months),
        )
        .withColumns({name: normalise(name) for name in category_cols})
        .withColumn(label_cols[1], drop_dash_total(F.col(label_cols[1])))
    )
    monthly_metrics_sql = ", ".join(
        f"""struct({m} AS month, max(IF(total_flag, max_{m}, NULL)) AS published,
                   sum(IF(total_flag, 0, n_{m})) AS n_details,
                   sum(IF(total_flag, 0, sum_{m})) AS detail_sum)""" for m in months
    )
    node_cols = (F.col(f"node.{name}").alias(name) for name in category_cols)
    return (
        pivoted.withColumn("node", F.explode(_get_subtotal_keys(label_cols)))
        .filter("node IS NOT NULL")
        .groupBy("release_id", province_col, *node_cols, "year")
        .agg(F.expr(f"array({monthly_metrics_sql}) AS figures"))
        .selectExpr("* EXCEPT (figures)", "inline_outer(figures)")
        .filter("published IS NOT NULL")
        .withColumn("gap", F.expr("published - detail_sum"))
        .withColumn(
            "within_rounding",
            is_within_rounding_tolerance(F.col("gap"), F.col("n_details")),
        )
    )


def _get_subtotal_keys(label_cols: Sequence[str]) -> Column:
    """Return the category keys to group by: a subtotal's own, or those of a detail's ancestors."""

    def key_struct_sql(*path: str) -> str:
        fields = zip_longest(path[1:], label_cols[1:], fillvalue="CAST(NULL AS STRING)")
        return f"struct({', '.join(f'{expr} AS {name}' for expr, name in fields)})"

    ancestor_keys = [
        f"IF({name} IS NOT NULL, {key_struct_sql(*label_cols[:depth])}, NULL)"
        for depth, name in enumerate(label_cols, start=1)
    ]
    return F.expr(
        f"IF(total_flag, array({key_struct_sql(*label_cols)}), array({', '.join(ancestor_keys)}))"
    )


def find_duplicate_cells(facts: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Find duplicate detail cells per release, flagged ``conflicting`` if their values differ."""
    keys = ["release_id", *cell]
    return (
        repartition_by_keys(filter_detail_rows(facts).select(*keys, "value"), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr(
                "count(value) > 0 AND (count(value) < count(*) OR min(value) < max(value))"
            ).alias("conflicting"),
        )
        .filter("n_rows > 1")
    )


def find_missing_months(facts: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Find the ranges of missing months between non-null values in each detail series."""
    series_keys = ["release_id", *label_cols]
    current_month = F.col("present")
    prev_month = F.col("before")
    return (
        filter_detail_rows(facts)
        .filter("value IS NOT NULL")
        .select(*series_keys, month_index().alias("present"))
        .distinct()
        .withColumn(
            "before",
            F.lag(current_month).over(
                Window.partitionBy(*series_keys).orderBy(current_month)
            ),
        )
        .filter(current_month - prev_month > 1)
        .select(
            *series_keys,
            format_month_index(prev_month + 1).alias("gap_start"),
            format_month_index(current_month - 1).alias("gap_end"),
            (current_month - prev_month - 1).alias("n_months"),
        )
    )


def find_ambiguous_labels(unified: DataFrame) -> DataFrame:
    """Find labels with multiple levels or parents, which a flow graph would merge into one node."""
    keys = ("release_id", "stream")
    return (
        unified.select(*keys, *CATEGORIES)
        .distinct()
        .select(*keys, F.array(*map(normalise, CATEGORIES)).alias("path"))
        .selectExpr("*", "posexplode_outer(path) AS (place, label)")
        .filter("label IS NOT NULL")
        .groupBy(*keys, "label")
        .agg(
            F.expr("sort_array(collect_set(place + 1)) AS levels"),
            F.expr("sort_array(collect_set(get(path, place - 1))) AS parents"),
        )
        .filter("size(levels) > 1 OR size(parents) > 1")
    )


def compute_disclosure_bounds(unified: DataFrame) -> DataFrame:
    """Compute yearly totals with ``low`` and ``high`` bounds for rounding and suppression."""
    value = F.col("value")
    is_suppressed = value == SUPPRESSED_FILL_VALUE
    is_rounded = value >= ROUNDING_STEP
    lower_bound = F.when(is_suppressed, min(SUPPRESSED_RANGE)).when(
        is_rounded, F.greatest(value - MAX_ROUNDING_ERROR, F.lit(ROUNDING_STEP))
    )
    upper_bound = F.when(is_suppressed, max(SUPPRESSED_RANGE)).when(
        is_rounded, value + MAX_ROUNDING_ERROR
    )
    return (
        filter_detail_rows(unified)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            total().alias("value"),
            total(lower_bound.otherwise(value)).alias("low"),
            total(upper_bound.otherwise(value)).alias("high"),
            F.count_if(is_suppressed).alias("n_hidden"),
        )
    )
