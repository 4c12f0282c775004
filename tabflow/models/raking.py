"""Iterative proportional fitting of a flat sheet's cells to its own row and column totals.

There is one matrix per sheet and year: the sheet's rows by that year's months. A fitted cell is its
initial value times a row factor times a column factor, and row factors are derived from the column
factors. The state of a matrix is therefore just twelve numbers, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.counts import parse_count
from tabflow.operators.body_rules import LABELS
from tabflow.operators.hierarchy import KEPT
from tabflow.operators.joins import join_lookup
from tabflow.operators.sheets import Sheets
from tabflow.runtime import materialise, materialise_counted


def rake_sheets(sheets: Sheets, label_column: str, n_iterations: int = 20) -> DataFrame:
    """Return every cell with its ``start_value`` and its ``fitted_value`` after ``n_iterations``.

    An iteration scales each row to its ``YYYY Total`` cell, then each column to its cell in the
    grand total row. A row or column is left unscaled if its target is missing or not positive, or
    if it sums to 0.
    """
    matrix_keys = [*sheets.keys, "year"]
    is_large = f"last_row >= {sheets.block_rows}"
    yearly_rows, n_large = materialise_counted(_build_yearly_rows(sheets), is_large)

    small_sheets = yearly_rows.filter(f"NOT {is_large}")
    rows = small_sheets.filter("NOT is_grand_total").join(
        _fit_factors_packed(small_sheets, matrix_keys, n_iterations), matrix_keys
    )
    if n_large:
        large_sheets = yearly_rows.filter(is_large)
        factors = _fit_factors_distributed(large_sheets, matrix_keys, n_iterations)
        rows = rows.unionByName(
            _join_factors(
                large_sheets.filter("NOT is_grand_total"), factors, matrix_keys
            )
        )
    fitted_sql = f"zip_with({_scaled_row_sql('start', 'target', 'before')}, after, (x, c) -> x * c)"
    return (
        rows.withColumn("fitted", F.expr(fitted_sql))
        .selectExpr("*", "posexplode(months) AS (place, period)")
        .selectExpr(
            *sheets.keys,
            "row_idx",
            "period.col_idx",
            f"{LABELS[0]} AS {label_column}",
            "year",
            "period.month",
            "start[place] AS start_value",
            "fitted[place] AS fitted_value",
        )
    )


def _build_yearly_rows(sheets: Sheets) -> DataFrame:
    """Return each retained or grand total row's monthly ``start`` values and ``target`` by year."""
    total_col_idx = F.expr("array_min(filter(year_totals, t -> t.year = year).col_idx)")
    start_values = F.transform(
        "months.col_idx",
        lambda col_idx: F.greatest(parse_count(F.get("cells", col_idx)), F.lit(0)),
    )
    return (
        sheets.evened_out(sheets.labelled())
        .filter(f"fate = '{KEPT}' OR is_grand_total")
        .selectExpr("*", "explode(array_distinct(periods.year)) AS year")
        .withColumn("months", F.expr("filter(periods, p -> p.year = year)"))
        .select(
            *sheets.keys,
            "year",
            "row_idx",
            "last_row",
            LABELS[0],
            "is_grand_total",
            "months",
            start_values.alias("start"),
            parse_count(F.get("cells", total_col_idx)).alias("target"),
        )
    )


def _scaled_row_sql(start_values: str, target: str, column_factors: str) -> str:
    """Build SQL that scales ``start_values`` by the row factor derived from ``column_factors``."""
    return f"""aggregate(
        zip_with({start_values}, {column_factors}, (a, c) -> a * c), 0D, (so_far, x) -> so_far + x,
        row_sum -> transform(
            {start_values}, a -> IF({target} > 0 AND row_sum > 0, a / row_sum * {target}, a))
    )"""


def _column_factors_sql(column_sums: str) -> str:
    """Build SQL for the factors that scale the row-adjusted ``column_sums`` to ``targets``."""
    return f"zip_with(targets, {column_sums}, (t, s) -> IF(t > 0 AND s > 0, t / s, 1D))"


_COLUMN_TARGETS = (
    "coalesce(max(IF(is_grand_total, start, NULL)), array_repeat(0L, max(size(start))))"
)
_INITIAL_FACTORS = "array_repeat(1D, size(targets))"


def _fit_factors_packed(
    yearly_rows: DataFrame, matrix_keys: Sequence[str], n_iterations: int
) -> DataFrame:
    """Return the column factors ``before`` and ``after`` the last iteration, for small sheets."""
    scaled_sql = _scaled_row_sql("r.start", "r.target", "state.after")
    sums_sql = f"""aggregate(
        rows, array_repeat(0D, size(targets)),
        (sums, r) -> zip_with(sums, {scaled_sql}, (s, x) -> s + x)
    )"""
    fit_sql = f"""aggregate(
        sequence(1, {n_iterations}), named_struct('before', {_INITIAL_FACTORS}, 'after', {_INITIAL_FACTORS}),
        (state, sweep) -> named_struct('before', state.after, 'after', {_column_factors_sql(sums_sql)})
    )"""
    return (
        yearly_rows.groupBy(*matrix_keys)
        .agg(
            F.expr(_COLUMN_TARGETS).alias("targets"),
            F.expr(
                "collect_list(struct(start, target)) FILTER (WHERE NOT is_grand_total) AS rows"
            ),
        )
        .selectExpr(*matrix_keys, f"inline(array({fit_sql}))")
    )


def _fit_factors_distributed(
    yearly_rows: DataFrame, matrix_keys: Sequence[str], n_iterations: int
) -> DataFrame:
    """Fit column factors for matrices of any size, with one join and aggregation per iteration."""
    yearly_rows = materialise(
        yearly_rows.select(*matrix_keys, "row_idx", "is_grand_total", "start", "target")
    )
    rows = yearly_rows.filter("NOT is_grand_total")
    state = yearly_rows.groupBy(*matrix_keys).agg(
        F.expr(_COLUMN_TARGETS).alias("targets")
    )
    state = state.withColumn("after", F.expr(_INITIAL_FACTORS))
    column_stats_sql = "struct(place, max(targets[place]) AS t, max(after[place]) AS c, sum(x) AS s) AS col"
    for _ in range(n_iterations):
        state = (
            _join_factors(rows, state.drop("before"), matrix_keys)
            .selectExpr(
                "*",
                f"posexplode({_scaled_row_sql('start', 'target', 'after')}) AS (place, x)",
            )
            .groupBy(*matrix_keys, "place")
            .agg(F.expr(column_stats_sql))
            .groupBy(*matrix_keys)
            .agg(F.expr("sort_array(collect_list(col)) AS cols"))
            .selectExpr(
                *matrix_keys, "cols.t AS targets", "cols.c AS before", "cols.s AS sums"
            )
            .selectExpr(
                *matrix_keys,
                "targets",
                "before",
                f"{_column_factors_sql('sums')} AS after",
            )
        )
    return state.drop("targets")


def _join_factors(
    rows: DataFrame, factors: DataFrame, matrix_keys: Sequence[str]
) -> DataFrame:
    """Materialise the factors and join them to the rows without shuffling a matrix to one task."""
    return join_lookup(rows, factors, matrix_keys, ["row_idx"])
