"""Classify sheets by their cells to determine which kind of extract each one needs.

The model is naive Bayes over a few layout features. It stores only counts, so training is a single
aggregation, and a release can be held out by subtracting its counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, dispatch_by_dataset
from tabflow.functions.counts import (
    SUPPRESSED_MARKER,
    clean_cell,
    is_plain_count,
    parse_number,
)
from tabflow.functions.evaluation import let
from tabflow.functions.periods import is_month, is_year
from tabflow.operators.joins import join_lookup
from tabflow.operators.layout import SHEET_KEYS, find_cell_indexes
from tabflow.runtime import materialise

KIND_OF_DATASET = {
    dataset.name: dataset.name if dataset.monthly else "yearly" for dataset in DATASETS
}
KINDS = tuple(sorted(set(KIND_OF_DATASET.values())))

# Additive smoothing constant, and the assumed number of distinct values per feature.
_SMOOTHING, _SMOOTHED_VALUES = 0.1, 26
# Minimum number of year or month cells for a row to count as a header.
_MIN_PERIODS = 3

_FEATURES = {
    "any_sheet": "0",
    "first_year_col": "years.cols[0]",
    "year_spacing": "get(years.cols, 1) - years.cols[0]",
    "first_month_col": "months.cols[0]",
    "month_row_offset": "years.height - months.height",
    "total_suffix": "total_suffix",
    "inner_total_suffix": "inner_total_suffix",
}


def extract_sheet_features(
    grid: DataFrame, keys: Sequence[str] = SHEET_KEYS
) -> DataFrame:
    """Return one ``value`` row per sheet and ``feature``, using only cells and row indexes."""
    return _compute_features(_find_header_candidates(grid, keys), keys)


def _find_header_candidates(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Search all rows of each sheet for the most likely ``years`` and ``months`` header rows."""

    def select_best_row(indexes_col: str, score_sql: str) -> Column:
        row_sql = (
            f"struct({score_sql} AS merit, -row_idx AS height, {indexes_col} AS cols)"
        )
        return F.expr(f"max(IF(size({indexes_col}) > 0, {row_sql}, NULL))")

    def detect_suffix_style(col_idx: int) -> Column:
        label = F.get("cells", col_idx)
        is_dashed = label.rlike(r"(?i)- total\s*\z")
        is_plain = label.rlike(r"(?i)\S total\s*\z")
        return F.max(F.when(is_dashed, 2).when(is_plain, 1))

    # Counts near 2,000 also look like years, but are rounded to multiples of 5, so never consecutive.
    consecutive_years_sql = let(
        "found",
        "transform(year_cols, c -> int(regexp_substr(cells[c], '[0-9]+')))",
        "size(array_intersect(found, transform(found, year -> year + 1)))",
    )
    return (
        grid.withColumns(
            {
                "year_cols": find_cell_indexes(F.col("cells"), is_year),
                "month_cols": find_cell_indexes(F.col("cells"), is_month),
            }
        )
        .groupBy(*keys)
        .agg(
            select_best_row("year_cols", consecutive_years_sql).alias("years"),
            select_best_row("month_cols", "size(month_cols)").alias("months"),
            detect_suffix_style(0).alias("total_suffix"),
            detect_suffix_style(1).alias("inner_total_suffix"),
        )
    )


def _compute_features(header_candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', coalesce({expr}, -1)" for name, expr in _FEATURES.items()
    )
    return header_candidates.selectExpr(
        *keys, f"stack({len(_FEATURES)}, {stack_args}) AS (feature, value)"
    )


def train(labelled_grid: DataFrame) -> DataFrame:
    """Train on sheets with a known ``dataset`` by counting them per kind and feature value."""
    return _count_kinds_by_feature(_extract_labelled_features(labelled_grid))


def predict(grid: DataFrame, model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``predicted_kind`` of each sheet. The grid needs no ``dataset`` column."""
    return _select_most_likely_kind(
        _join_model_counts(extract_sheet_features(grid, keys), model), keys
    )


def route_sheets(grid: DataFrame, model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify sheets like :func:`predict`, adding ``is_table`` to identify the data tables.

    A table has a row of several period cells with a numeric value below them, and gets a
    ``predicted_kind``. Any other sheet, such as a cover or notes page, gets a rejection ``reason``.
    """
    header_candidates = materialise(_find_header_candidates(grid, keys))
    predictions = _select_most_likely_kind(
        _join_model_counts(_compute_features(header_candidates, keys), model), keys
    )
    return predictions.join(
        _get_rejection_reasons(grid, header_candidates, keys), list(keys)
    ).selectExpr(
        *keys,
        "reason IS NULL AS is_table",
        "IF(reason IS NULL, predicted_kind, NULL) AS predicted_kind",
        "reason",
    )


def _get_rejection_reasons(
    grid: DataFrame, header_candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``reason`` each sheet is not a table, or null for sheets that are tables."""
    periods_sql = f"IF(size(months.cols) >= {_MIN_PERIODS}, months, years)"
    headers = header_candidates.selectExpr(
        *keys, f"IF(years IS NULL, NULL, {periods_sql}) AS periods"
    )

    def is_value_cell(col_idx: Column) -> Column:
        cell = F.get("cells", col_idx)
        text = clean_cell(cell)
        return (
            is_plain_count(cell)
            | (text == SUPPRESSED_MARKER)
            | parse_number(text).isNotNull()
        )

    is_data_row = F.expr("row_idx > -periods.height") & F.exists(
        "periods.cols", is_value_cell
    )
    reason_sql = f"""CASE
        WHEN n_periods IS NULL THEN 'no cell holds a year'
        WHEN n_periods < {_MIN_PERIODS} THEN 'too few years or months stand side by side'
        WHEN n_lines = 0 THEN 'no figure stands beneath the periods' END AS reason"""
    return (
        join_lookup(grid, headers, keys, spread_by=["row_idx"])
        .groupBy(*keys)
        .agg(
            F.max(F.array_size("periods.cols")).alias("n_periods"),
            F.count_if(is_data_row).alias("n_lines"),
        )
        .selectExpr(*keys, reason_sql)
    )


def cross_validate(labelled_grid: DataFrame) -> DataFrame:
    """Run leave-one-release-out cross-validation.

    Returns the true ``kind`` and the ``predicted_kind`` of each labelled sheet.
    """
    features = materialise(_extract_labelled_features(labelled_grid))
    release_window = Window.partitionBy("release_id", "feature", "value")
    training_counts = {
        kind: F.col(kind) - _count_if_kind(kind).over(release_window) for kind in KINDS
    }
    feature_counts = _join_model_counts(
        features, _count_kinds_by_feature(features)
    ).withColumns(training_counts)
    return _select_most_likely_kind(feature_counts, [*SHEET_KEYS, "kind"])


def _extract_labelled_features(grid: DataFrame) -> DataFrame:
    features = extract_sheet_features(
        grid.filter(F.col("dataset").isin(*KIND_OF_DATASET))
    )
    return features.withColumn("kind", dispatch_by_dataset(KIND_OF_DATASET, F.lit))


def _count_if_kind(kind: str) -> Column:
    return F.count_if(F.col("kind") == kind)


def _count_kinds_by_feature(features: DataFrame) -> DataFrame:
    counts = (_count_if_kind(kind).alias(kind) for kind in KINDS)
    return features.groupBy("feature", "value").agg(*counts)


def _join_model_counts(features: DataFrame, model: DataFrame) -> DataFrame:
    feature_counts = join_lookup(
        features, model, ["feature", "value"], features.columns, "left"
    )
    return feature_counts.fillna(0, list(KINDS))


def _select_most_likely_kind(
    feature_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def score_sql(kind: str) -> str:
        # The "any_sheet" count is the class size, used as the prior and the likelihood denominator.
        denominator = (
            f"{len(_FEATURES) - 1} * ln({kind} + {_SMOOTHING * _SMOOTHED_VALUES})"
        )
        term = (
            f"ln({kind} + {_SMOOTHING}) - IF(feature = 'any_sheet', {denominator}, 0)"
        )
        return f"(sum(CAST({term} AS DECIMAL(18, 9))) AS score, '{kind}' AS kind)"

    predicted_kind = F.expr(
        f"greatest({', '.join(map(score_sql, KINDS))}).kind AS predicted_kind"
    )
    return feature_counts.groupBy(*keys).agg(predicted_kind)
