"""Data quality checks on sheet cells, for issues that extraction would silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.counts import (
    SUPPRESSED_MARKER,
    ROUNDING_STEP,
    clean_cell,
    is_within_rounding_tolerance,
    parse_count,
    parse_number,
)
from tabflow.operators.layout import get_accepted_sheets
from tabflow.operators.sheets import Sheets

_CELL_KINDS = {
    "n_blank": "coalesce(text, '') = ''",
    "n_hidden": f"text = '{SUPPRESSED_MARKER}'",
    "n_numbers": "number IS NOT NULL",
    "n_unreadable": f"number IS NULL AND text NOT IN ('', '{SUPPRESSED_MARKER}')",
    "n_irregular": f"number < 0 OR number % {ROUNDING_STEP} != 0",
}


def cell_quality(sheets: Sheets) -> DataFrame:
    """Count the blank, suppressed, numeric and unparseable period cells of each accepted sheet.

    ``n_irregular`` counts numbers that are negative or not a multiple of the rounding step (5).
    """
    # Cell values repeat often, so group first and parse each distinct value once per sheet.
    distinct_cells = (
        sheets.evened_out(sheets.body())
        .selectExpr(*sheets.keys, "cells", "explode(periods.col_idx) AS col_idx")
        .groupBy(*sheets.keys, F.get("cells", "col_idx").alias("cell"))
        .count()
        .withColumn("text", clean_cell(F.col("cell")))
        .withColumn("number", parse_number(F.col("text")))
    )
    counts = distinct_cells.groupBy(*sheets.keys).agg(
        *(
            F.expr(f"sum(IF({condition}, count, 0)) AS {kind}")
            for kind, condition in _CELL_KINDS.items()
        )
    )
    accepted = get_accepted_sheets(sheets.layouts).select(*sheets.keys)
    return accepted.join(counts, sheets.keys, "left").fillna(0, list(_CELL_KINDS))


def find_year_total_mismatches(sheets: Sheets) -> DataFrame:
    """Find ``YYYY Total`` cells that differ from the row's month sum beyond rounding tolerance."""
    checks = F.expr(
        """transform(
            filter(year_totals, t -> t.col_idx >= n_labels
                                     AND NOT array_contains(periods.col_idx, t.col_idx)
                                     AND array_contains(periods.year, t.year)),
            t -> struct(
                t.col_idx, t.year, filter(periods, p -> p.year = t.year).col_idx AS month_cols))"""
    )
    layouts = sheets.layouts.filter("month_row IS NOT NULL").withColumn(
        "checks", checks
    )

    def parse_count_at(col_idx: Column) -> Column:
        return parse_count(F.get("cells", col_idx))

    month_sum = F.aggregate(
        "month_cols",
        F.lit(0).cast("bigint"),
        lambda acc, col_idx: acc + parse_count_at(col_idx),
    )
    return (
        sheets.evened_out(sheets.with_layouts(layouts).body())
        .select(*sheets.keys, "row_idx", "cells", F.inline_outer("checks"))
        .select(
            *sheets.keys,
            "row_idx",
            "col_idx",
            "year",
            parse_count_at(F.col("col_idx")).alias("published"),
            month_sum.alias("month_sum"),
            F.array_size("month_cols").alias("n_months"),
        )
        .withColumn("gap", F.expr("published - month_sum"))
        .filter(~is_within_rounding_tolerance(F.col("gap"), F.col("n_months")))
    )
