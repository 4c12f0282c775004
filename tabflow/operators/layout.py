"""Detect each sheet's header and flatten it into one period per data column.

A *grid* has one row per sheet row, with the sheet's key columns (including ``dataset``),
``row_idx`` and ``cells``. Its *layouts* have one row per sheet.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, Dataset, dispatch_by_dataset
from tabflow.errors import RejectedSheetError
from tabflow.functions.evaluation import built_once, evaluate_once
from tabflow.functions.labels import strip
from tabflow.functions.periods import (
    is_month,
    is_quarter_total,
    is_year,
    leading_year,
    month_number,
    period_text,
    totalled_year,
)
from tabflow.operators.body_rules import MAX_LABELS

SHEET_KEYS = ("release_id", "dataset")
HEADER_COLUMNS = ("year_row", "month_row", "n_labels")

ACCEPTED = "ok"
REJECTION_REASONS = {
    "unknown_dataset": "there are no header rules for this dataset",
    "no_years": "no row near the top holds enough years",
    "no_months": "no row below the years holds enough month names",
    "bad_depth": f"the number of label columns is not 1 to {MAX_LABELS}",
}

# The consecutive year cells that start immediately after the label columns.
_YEAR_COLUMNS = """transform(
    filter(filter(year_line.year_cols, c -> c >= n_labels), (c, place) -> c = n_labels + place),
    c -> struct(c AS col_idx, years[c] AS year, int(NULL) AS month))"""

# The month cells after the labels. Each non-null year row cell is forward-filled up to the next.
_MONTH_COLUMNS = """filter(
    flatten(zip_with(written, slice(written, 2, size(years)), (start, stop) -> transform(
        slice(months, start + 1, coalesce(stop - start, size(months))),
        (month, step) -> struct(start + step AS col_idx, years[start] AS year, month AS month)))),
    p -> p.col_idx >= n_labels AND p.year IS NOT NULL AND p.month IS NOT NULL)"""

_YEAR_TOTAL_COLUMNS = """filter(
    transform(totalled_years, (year, c) -> struct(c AS col_idx, year AS year)),
    t -> t.year IS NOT NULL)"""


def detect_layouts(
    grid: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    keys: Sequence[str] = SHEET_KEYS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Detect each sheet's layout in one aggregation of ``grid`` that shuffles only header rows.

    Besides ``keys``, the result has:

    * ``status``: ``ok`` or a key of :data:`REJECTION_REASONS`;
    * ``year_row``, ``month_row`` and ``n_labels``, null for a rejected sheet;
    * ``n_rows`` and ``last_row``: the sheet's row count, including duplicates, and last row index;
    * ``periods``: its year or month columns as ``(col_idx, year, month)``, from left to right;
    * ``year_totals``: its ``YYYY Total`` columns as ``(col_idx, year)``;
    * ``quarter_totals``: the indexes of its quarter total columns.

    With ``strict``, a rejected sheet raises :class:`RejectedSheetError`.
    """
    header_rules = {dataset.name: dataset.header for dataset in datasets}
    status_sql = f"""CASE WHEN header IS NULL THEN 'unknown_dataset'
                      WHEN header.year_row IS NULL THEN 'no_years'
                      WHEN header.monthly AND header.month_row IS NULL THEN 'no_months'
                      WHEN header.n_labels NOT BETWEEN 1 AND {MAX_LABELS} THEN 'bad_depth'
                      ELSE '{ACCEPTED}' END"""
    layouts = (
        _collect_header_rows(
            grid, keys, max(rule.last_row for rule in header_rules.values())
        )
        .select(
            "*",
            evaluate_once(
                header=dispatch_by_dataset(header_rules, lambda rule: rule.locate())
            ),
        )
        .selectExpr(
            "*",
            f"{status_sql} AS status",
            *(
                f"IF(status = '{ACCEPTED}', header.{name}, NULL) AS {name}"
                for name in HEADER_COLUMNS
            ),
        )
        .selectExpr(
            "*",
            "get(filter(head, r -> r.row_idx = year_row), 0) AS year_line",
            "get(filter(head, r -> r.row_idx = month_row), 0) AS month_line",
        )
        .select("*", _parse_header_cells())
        .selectExpr(
            *keys,
            "status",
            *HEADER_COLUMNS,
            "n_rows",
            "last_row",
            f"coalesce(IF(header.monthly, {_MONTH_COLUMNS}, {_YEAR_COLUMNS}), array()) AS periods",
            f"coalesce({_YEAR_TOTAL_COLUMNS}, array()) AS year_totals",
            "coalesce(quarter_cols, array()) AS quarter_totals",
        )
    )
    if strict:
        RejectedSheetError.raise_for(
            get_rejected_sheets(layouts, keys), "sheets were rejected"
        )
    return layouts


def get_accepted_sheets(layouts: DataFrame) -> DataFrame:
    """Return the layouts of the sheets that can be parsed."""
    return layouts.filter(f"status = '{ACCEPTED}'")


def get_rejected_sheets(
    layouts: DataFrame, keys: Sequence[str] = SHEET_KEYS
) -> DataFrame:
    """Return the rejected sheets with their ``status`` and a human-readable ``reason``."""
    rejected = layouts.filter(f"status != '{ACCEPTED}'")
    return rejected.selectExpr(*keys, "status", "status AS reason").replace(
        REJECTION_REASONS, subset="reason"
    )


def explode_period_columns(
    layouts: DataFrame, keys: Sequence[str] = SHEET_KEYS
) -> DataFrame:
    """Return one row per year or month column, with its ``period`` as a string."""
    return (
        layouts.select(*keys, evaluate_once(periods=F.col("periods")))
        .select(*keys, F.inline("periods"))
        .withColumn("period", period_text(F.col("year"), F.col("month")))
    )


def find_cell_indexes(
    cells: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the column indexes of the cells that match ``predicate``."""
    return F.array_compact(
        F.transform(cells, lambda cell, col_idx: F.when(predicate(cell), col_idx))
    )


def _collect_header_rows(
    grid: DataFrame, keys: Sequence[str], last_header_row: int
) -> DataFrame:
    """Aggregate each sheet's dimensions and candidate header rows."""
    n_months, header_candidate = _parse_header_candidate(last_header_row)
    aggregates = (
        "sort_array(collect_set(head)) AS head",
        "max(width) AS width",
        "count(*) AS n_rows",
        "max(row_idx) AS last_row",
    )
    return (
        grid.withColumn("n_months", n_months)
        .withColumns({"head": header_candidate, "width": F.size("cells")})
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )


@built_once
def _parse_header_candidate(last_header_row: int) -> tuple[Column, Column]:
    """Return a candidate row's month count, and its ``head`` entry if it has a year or month."""
    candidate_cells = F.expr(
        f"IF(row_idx BETWEEN 0 AND {last_header_row}, cells, NULL)"
    )
    has_period = F.expr(
        "IF(n_months = 0, array_join(cells, ' ') RLIKE '[0-9]{4}', n_months > 0)"
    )
    year_cols = find_cell_indexes("cells", is_year).alias("year_cols")
    return (
        F.array_size(F.filter(candidate_cells, is_month)),
        F.when(has_period, F.struct("row_idx", year_cols, "n_months", "cells")),
    )


@built_once
def _parse_header_cells() -> Column:
    """Parse the year and month rows into the arrays used to classify the sheet's columns."""
    return evaluate_once(
        years=F.transform("year_line.cells", lambda cell: leading_year(strip(cell))),
        totalled_years=F.transform("year_line.cells", totalled_year),
        written=find_cell_indexes("year_line.cells", F.isnotnull),
        months=F.transform("month_line.cells", month_number),
        quarter_cols=find_cell_indexes("month_line.cells", is_quarter_total),
    )
