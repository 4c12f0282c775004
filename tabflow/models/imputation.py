"""Impute counts suppressed by the publisher, improving on the constant placeholder 2.

A suppressed count is between 1 and 4. Its prior is a Poisson distribution truncated to that range,
with the rate estimated from neighbouring periods. The prior is then updated with every published
total that includes the cell: its quarter total, its year total, and the subtotal or grand total
over its sibling rows. A total minus its other components is a noisy observation of the suppressed
count, and is more precise when fewer of those components are rounded or suppressed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.counts import (
    SUPPRESSED_MARKER,
    SUPPRESSED_RANGE,
    ROUNDING_STEP,
    clean_cell,
    is_within_rounding_tolerance,
    is_plain_count,
    parse_number,
)
from tabflow.functions.evaluation import evaluate_once, let
from tabflow.functions.labels import SUBCATEGORY_SUFFIX, drop_dash_total, strip
from tabflow.operators.body_rules import LABELS
from tabflow.operators.hierarchy import KEPT
from tabflow.operators.sheets import POSITION_COLUMNS, Sheets
from tabflow.runtime import materialise

_HIDDEN_MIDPOINT = sum(SUPPRESSED_RANGE) / len(SUPPRESSED_RANGE)

# Unnormalised Poisson probability of each possible suppressed count.
_PRIOR = {k: f"pow(rate, {k}) / factorial({k})" for k in SUPPRESSED_RANGE}

# Variances of discrete uniform distributions over the suppressed range and over a rounding step.
_HIDDEN_VARIANCE = (len(SUPPRESSED_RANGE) ** 2 - 1) / 12
_ROUNDING_VARIANCE = (ROUNDING_STEP**2 - 1) / 12
# Prevents any single sum constraint from ruling out a candidate value.
_MIN_VARIANCE = 0.25

# Mean of the sorted values ``around`` a cell. Outliers are capped at the median plus an allowance
# for noise (three standard deviations) and rounding.
_ROBUST_MEAN = let(
    "middle",
    "around[size(around) DIV 2]",
    f"""aggregate(
        around, 0D, (total, x) -> total + least(x, middle + 3 * sqrt(middle) + {ROUNDING_STEP})
    ) / size(around)""",
)

# A sheet's period columns, each with the totals it rolls up to, followed by the total columns.
_COLUMN_METADATA = """concat(
    transform(periods, p -> struct(
        p.col_idx, p.year, p.month,
        array_min(filter(quarter_totals, q -> q - p.col_idx IN (1, 2, 3))) AS quarter_col,
        array_min(filter(year_totals, t -> t.year = p.year).col_idx) AS year_col)),
    transform(concat(quarter_totals, year_totals.col_idx), c -> struct(
        c AS col_idx, NULL AS year, NULL AS month, NULL AS quarter_col, NULL AS year_col)))"""

# The row and column sum constraints in which a cell is a component (1) or the total (-1).
_CONSTRAINT_MEMBERSHIPS = """stack(5,
    IF(hides AND year IS NULL, xxhash64('row', row_idx, col_idx), NULL), -1,
    IF(hides AND quarter_col >= 0, xxhash64('row', row_idx, quarter_col), NULL), 1,
    IF(hides AND year_col >= 0, xxhash64('row', row_idx, year_col), NULL), 1,
    IF(year IS NOT NULL AND total_flag, xxhash64(line_id, col_idx), NULL), -1,
    IF(year IS NOT NULL AND NOT is_grand_total, xxhash64(parent_id, col_idx), NULL), 1
) AS (sum_id, sign)"""


def impute_hidden_cells(sheets: Sheets, window_radius: int = 4) -> DataFrame:
    """Return one row per suppressed period cell, using ``window_radius`` periods on either side.

    ``neighbour_estimate`` is the prior mean, based only on neighbouring periods. ``imputed_value``
    is the posterior mean, best suited to aggregation, and ``likeliest_value`` is the posterior mode.
    A sum constraint is used only if all its cells parse and rounding can explain its residual.
    """
    members = materialise(_cells(sheets, window_radius)).selectExpr(
        "*", _CONSTRAINT_MEMBERSHIPS
    )
    block = F.expr(f"row_idx DIV {sheets.block_rows}")
    members = members.filter("sum_id IS NOT NULL").withColumn("block", block)
    constraints = (
        members.groupBy(*sheets.keys, "sum_id")
        .agg(
            F.expr("sum(sign * mean) AS excess"),
            F.expr("sum(variance) AS sum_variance"),
            F.expr("count_if(sign > 0) AS n_parts"),
            F.expr("count(rate) AS n_hidden"),
            F.expr("count_if(sign < 0) = 1 AND count(mean) = count(*) AS is_complete"),
            F.expr("sequence(min(block), max(block)) AS block"),
        )
        .filter("is_complete AND n_parts > 0 AND n_hidden > 0")
        .filter(is_within_rounding_tolerance(F.round("excess", 6), F.col("n_parts")))
        # Replicate each constraint to every row block it spans to avoid join skew on large sheets.
        .withColumn("block", F.explode("block"))
    )
    evidence = (
        members.filter(f"rate IS NOT NULL AND fate = '{KEPT}'")
        .join(constraints, [*sheets.keys, "sum_id", "block"], "left")
        .withColumn(
            "weight", F.expr(f"1 / (sum_variance - variance + {_MIN_VARIANCE})")
        )
        .groupBy(*sheets.keys, *POSITION_COLUMNS, "year", "month", "rate", "mean")
        .agg(
            F.expr("coalesce(sum(weight), 0) AS weight"),
            F.expr("coalesce(sum(weight * (mean - sign * excess)), 0) AS pull"),
            F.expr("int(count(excess)) AS n_totals_used"),
        )
    )
    # Subtract the maximum log-likelihood before exponentiating, for numerical stability.
    log_likelihoods = {k: f"(pull * {k} - weight * {k * k / 2})" for k in _PRIOR}
    evidence = evidence.withColumn(
        "best_fit", F.greatest(*map(F.expr, log_likelihoods.values()))
    )
    posterior = {
        k: f"{prior} * exp({log_likelihoods[k]} - best_fit)"
        for k, prior in _PRIOR.items()
    }
    candidates = ", ".join(
        f"({weight} AS chance, {k} AS k)" for k, weight in posterior.items()
    )
    return evidence.selectExpr(
        *sheets.keys,
        *POSITION_COLUMNS,
        "year",
        "month",
        "round(mean, 6) AS neighbour_estimate",
        "n_totals_used",
        f"round({_moment_sql(posterior, 1)}, 6) AS imputed_value",
        f"greatest({candidates}).k AS likeliest_value",
    )


def _moment_sql(weights: dict[int, str], order: int) -> str:
    """Build SQL for a raw moment of a suppressed count, given each candidate value's weight."""
    weighted_sum = " + ".join(f"{k**order} * {weight}" for k, weight in weights.items())
    return f"({weighted_sum}) / ({' + '.join(weights.values())})"


def _parse_cell(cell: Column) -> Column:
    """Parse a cell into its value ``figure`` (null if none) and the suppression flag ``hidden``."""

    def to_struct(value: Column, is_suppressed: bool) -> Column:
        return F.struct(
            value.cast("double").alias("figure"), F.lit(is_suppressed).alias("hidden")
        )

    return (
        F.when(is_plain_count(cell), to_struct(cell, False))
        .when(
            clean_cell(cell) == SUPPRESSED_MARKER,
            to_struct(F.lit(_HIDDEN_MIDPOINT), True),
        )
        .otherwise(to_struct(parse_number(clean_cell(cell)), False))
    )


def _cells(sheets: Sheets, window_radius: int) -> DataFrame:
    """Return every period and total cell of the retained and grand total rows.

    Each cell has a ``mean`` and a ``variance``. A suppressed period cell takes both from its prior
    and also has a Poisson ``rate``.
    """
    # With suffixes removed, a subtotal's label path is its children's path minus the last label.
    path = F.transform(
        F.array_compact(F.array(*LABELS)),
        lambda label: F.replace(
            drop_dash_total(strip(label)), F.lit(SUBCATEGORY_SUFFIX)
        ),
    )
    path = F.when(F.col("is_grand_total"), F.array()).otherwise(path)
    parsed_cells = F.transform(
        "columns.col_idx", lambda col_idx: _parse_cell(F.get("cells", col_idx))
    )
    window_indices = f"sequence(greatest(at - {window_radius}, 0), least(at + {window_radius}, size(periods) - 1))"
    window_values = (
        f"array_compact(transform({window_indices}, other -> readings[other].figure))"
    )
    rate = let(
        "around",
        f"sort_array(transform({window_values}, x -> greatest(x, 0)))",
        _ROBUST_MEAN,
    )
    rates = f"transform(readings, (r, at) -> IF(r.hidden AND at < size(periods), {rate}, NULL))"
    row_columns = [*sheets.keys, "row_idx", "fate", "total_flag", "is_grand_total"]
    return (
        sheets.with_layouts(
            sheets.layouts.withColumn("columns", F.expr(_COLUMN_METADATA))
        )
        .labelled()
        .filter(f"fate = '{KEPT}' OR is_grand_total")
        .withColumn("total_flag", F.expr("total_flag OR is_grand_total"))
        .transform(sheets.evened_out)
        .select(
            *row_columns,
            "columns",
            "periods",
            evaluate_once(path=path, readings=parsed_cells),
        )
        .selectExpr(
            *row_columns,
            "xxhash64(path) AS line_id",
            "xxhash64(slice(path, 1, greatest(size(path) - 1, 0))) AS parent_id",
            "exists(readings, r -> r.hidden) AS hides",
            "columns",
            "readings",
            f"{rates} AS rate",
        )
        .selectExpr(
            "* EXCEPT (columns, readings, rate)",
            "inline(arrays_zip(columns, readings, rate))",
        )
        .selectExpr(
            "* EXCEPT (columns, readings)",
            "columns.*",
            f"coalesce({_moment_sql(_PRIOR, 1)}, readings.figure) AS mean",
            f"""CASE WHEN rate IS NOT NULL THEN {_moment_sql(_PRIOR, 2)} - mean * mean
                     WHEN readings.hidden THEN {_HIDDEN_VARIANCE}
                     WHEN mean >= {ROUNDING_STEP} THEN {_ROUNDING_VARIANCE}
                     ELSE 0 END AS variance""",
        )
    )
