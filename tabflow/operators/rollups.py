"""Report tables: hierarchy rollups, pivots by year and dataset, and top-N label rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import PROVINCE
from tabflow.functions.counts import percent_of, total
from tabflow.functions.evaluation import evaluate_once
from tabflow.functions.labels import NOT_STATED, is_not_stated, strip
from tabflow.operators.summary import filter_detail_rows


def sum_subtotals_by_year(facts: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Sum the published subtotal rows of a monthly table per node and year."""
    # A bitmask counts distinct months without the second shuffle that count_distinct needs.
    n_months = F.expr("bit_count(bit_or(shiftleft(1, month))) AS n_months")
    return (
        facts.filter("total_flag = true")
        .groupBy("release_id", *label_cols, "year")
        .agg(total().alias("value"), n_months)
    )


def roll_up(facts: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Sum detail rows per release and year at every ``depth`` of the ``label_cols`` hierarchy.

    Depth 0 is the grand total. ``depth`` distinguishes rolled-up labels from nulls in the data.
    """
    keys = ["release_id", "year"]
    # Pre-aggregate the months so that only yearly sums are replicated for each grouping set.
    leaf_totals = (
        filter_detail_rows(facts)
        .groupBy(*keys, *label_cols)
        .agg(total().alias("value"))
    )
    grouping_sets = [
        [*keys, *label_cols[:depth]] for depth in range(len(label_cols) + 1)
    ]
    depth = len(label_cols) - F.bit_count(F.grouping_id())
    return (
        leaf_totals.groupingSets(grouping_sets, *keys, *label_cols)
        .agg(depth.alias("depth"), total().alias("value"))
        .select(*keys, "depth", *label_cols, "value")
    )


def pivot_years(
    facts: DataFrame, label_cols: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Pivot detail totals into one column per year, plus ``other_years`` and ``all_years``.

    Null means that nothing was published for the year, and 0 that nothing was counted.
    """
    keys = ["release_id", *label_cols]
    year_col = F.col("year")
    value = F.coalesce("value", F.lit(0))
    return (
        filter_detail_rows(facts)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(F.when(year_col == year, value)).alias(f"y{year}")
                for year in years
            ),
            F.sum(F.when(~year_col.isin(*years), value)).alias("other_years"),
            total().alias("all_years"),
        )
    )


def rank_top_labels(
    facts: DataFrame, label_col: str, rank_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` labels per release and year, with their rank and percentage share."""
    keys = ["release_id", "year"]
    label_totals = (
        facts.select(*keys, "value", evaluate_once(**{label_col: strip(label_col)}))
        .filter(F.col(label_col) != "")
        .groupBy(*keys, label_col)
        .agg(total().alias("value"))
    )
    year_totals = label_totals.groupBy(*keys).agg(total().alias("overall"))
    # Spark applies the rank limit before the shuffle, so no task receives a large group in full.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("value"), label_col)
    )
    share = percent_of(F.col("value"), F.col("overall"))
    return (
        label_totals.withColumn(rank_col, rank)
        .filter(F.col(rank_col) <= top_n)
        .join(year_totals, keys)
        .select(*keys, rank_col, label_col, "value", share.alias("share_pct"))
    )


def pivot_streams_by_province(unified: DataFrame, streams: Sequence[str]) -> DataFrame:
    """Pivot streams into columns per release, province and year, and add ``leading_stream``.

    Datasets label unknown provinces differently, so these are normalised to "Not stated".
    """
    province = strip(PROVINCE)
    normalised_province = F.when(
        (province != "") & ~is_not_stated(province), province
    ).otherwise(NOT_STATED)
    max_value = F.greatest(*streams, F.lit(None))
    leading_stream = F.coalesce(
        *(F.when(F.col(name) == max_value, name) for name in sorted(streams))
    )
    return (
        unified.groupBy("release_id", PROVINCE, "year", "stream")
        .agg(total().alias("value"))
        .groupBy("release_id", normalised_province.alias(PROVINCE), "year")
        .agg(
            *(
                F.expr(f"sum(IF(stream = '{name}', value, NULL)) AS {name}")
                for name in streams
            )
        )
        .withColumn("leading_stream", leading_stream)
    )
