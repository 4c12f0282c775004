"""Tests for the models against reference implementations, and for accuracy on held-out data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabflow.datasets import HC, STUDY
from tabflow.models.clustering import cluster_profiles, build_seasonal_profiles
from tabflow.models.imputation import impute_hidden_cells
from tabflow.models.seasonal import backtest_forecast, fit_trend
from tabflow.models.sheet_kinds import (
    KIND_OF_DATASET,
    cross_validate,
    predict,
    route_sheets,
    train,
)
from tabflow.operators.sheets import Sheets
from tabflow.queries import models
from tabflow.queries.plain_sql import plain_sql
from tabflow.sources.tables import read_table
from tests.support.compare import multiset, connect, rows
from tests.support.running import lowered_limits
from tests.support.sheets import (
    CATEGORY_SHEET,
    PROGRAMME_SHEET,
    make_grid_df,
    quarterly_header,
)
from tests.support.workbooks import read_reference_workbook

SUMS_SCHEMA = "series int, year int, month int, value bigint"


def parse_count(cell):
    text = (cell or "").translate(dict.fromkeys(map(ord, ",\u00a0\u202f"))).strip()
    number = pd.to_numeric(text, errors="coerce") if text.isascii() else np.nan
    return 2 if text == "--" else int(number) if abs(number) < 1e15 else 0


def compute_reference_raking(conn):
    """Return each cell's fitted value using in-memory iterative proportional fitting."""
    grid = defaultdict(dict)
    for release_id, dataset, row_idx, cells in conn.sql("FROM sheet_rows").fetchall():
        grid[release_id, dataset][row_idx] = dict(
            enumerate((cell or "").strip() for cell in cells)
        )
    facts_pdf = conn.sql(plain_sql()["extract_hc"]).df()
    fitted = {}
    for (release_id, year), cells in facts_pdf.groupby(["release_id", "year"]):
        sheet = grid[release_id, "hc"]
        total_cols = [col for col, cell in sheet[2].items() if cell == f"{year} Total"]
        total_rows = [
            i for i in sheet if i > 4 and sheet[i].get(0, "").lower() == "total"
        ]
        total_row = sheet[max(total_rows)] if total_rows else {}
        table = cells.pivot(index="row_idx", columns="col_idx", values="value").clip(
            lower=0
        )
        row_targets = [
            parse_count(sheet[i].get(min(total_cols, default=None)))
            for i in table.index
        ]
        col_targets = [parse_count(total_row.get(col)) for col in table.columns]
        matrix = table.to_numpy(float)
        for _ in range(20):
            for vector, target in [
                *zip(matrix, row_targets),
                *zip(matrix.T, col_targets),
            ]:
                if target > 0 and vector.sum() > 0:
                    vector *= target / vector.sum()
        for (row, col), value in np.ndenumerate(matrix):
            fitted[release_id, table.index[row], table.columns[col]] = value
    return fitted


@pytest.mark.parametrize(
    "fixtures", [["sample_dir"], ["awkward_dir", "tiny_tasks"]], ids="+".join
)
def test_raking_matches_reference_implementation(spark, request, fixtures):
    data_dir, *_ = map(request.getfixturevalue, fixtures)
    with connect(data_dir) as conn:
        expected = compute_reference_raking(conn)
    cells = models.rake_to_published_totals(spark, data_dir).collect()
    assert len(cells) == len(expected) > 0
    assert {cell[:3]: cell.fitted_value for cell in cells} == pytest.approx(
        expected, rel=1e-9
    )


def test_trend_matches_least_squares_with_month_fixed_effects(spark):
    rng = np.random.default_rng(3)
    months = np.sort(rng.choice(60, 30, replace=False))
    noisy = rng.integers(-20, 500, 30)
    exact = 10**9 + 7 * months + 40 * (months % 12 == 3)
    monthly_totals = [
        (series_id, 2019 + int(month) // 12, int(month) % 12 + 1, int(value))
        for series_id, values in enumerate([noisy, exact, noisy[:23]])
        for month, value in zip(months, values)
    ]
    design_matrix = np.column_stack([months / 12, np.eye(12)[months % 12]])
    coefficients = np.linalg.lstsq(design_matrix, noisy, rcond=None)[0]
    rmse = np.sqrt(np.mean((noisy - design_matrix @ coefficients) ** 2))
    fits_df = fit_trend(spark.createDataFrame(monthly_totals, SUMS_SCHEMA), ["series"])
    assert sorted(rows(fits_df).elements()) == [
        (0, 30, pytest.approx(coefficients[0]), pytest.approx(rmse)),
        (1, 30, pytest.approx(84), pytest.approx(0, abs=1e-6)),
    ]


@pytest.mark.parametrize(("size", "allowance"), [("sf0.01", 1.1), ("sf0.1", 0.97)])
def test_forecast_error_against_seasonal_naive_baseline(
    spark, data_root, size, allowance
):
    forecasts = models.forecast_monthly_counts(spark, str(data_root / size)).toArrow()
    with connect(data_root / size) as conn:
        conn.register("forecasts", forecasts)
        [(n_unmatched, forecast_error, baseline_error)] = conn.sql("""WITH sums AS (
                SELECT release_id, province_territory, year, month, year * 12 + month AS t,
                       coalesce(sum(value), 0) AS value
                FROM facts_study
                WHERE NOT total_flag AND province_territory IS NOT NULL
                GROUP BY ALL
            ), marked AS (
                SELECT *, t > max(t) OVER (PARTITION BY release_id, province_territory) - 12 AS held
                FROM sums
            ), wanted AS (
                FROM marked QUALIFY held
                    AND count_if(NOT held) OVER (PARTITION BY release_id, province_territory) >= 24
            )
            SELECT count_if(actual IS DISTINCT FROM wanted.value
                            OR (predicted >= 0 AND isfinite(predicted)) IS NOT TRUE),
                   sum(abs(actual - predicted)), sum(abs(actual - coalesce(before.value, 0)))
            FROM forecasts
            FULL JOIN wanted USING (release_id, province_territory, year, month)
            LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM sums) before
            USING (release_id, province_territory, year, month)""").fetchall()
    assert n_unmatched == 0
    assert forecast_error <= allowance * baseline_error


def test_held_out_values_do_not_leak_into_forecast(spark):
    def make_series(series_id, train_value_fn, held_out_value):
        values = [
            train_value_fn(month) if month < 36 else held_out_value
            for month in range(48)
        ]
        return [
            (series_id, 2020 + month // 12, month % 12 + 1, v)
            for month, v in enumerate(values)
        ]

    monthly_totals = (
        make_series(0, abs, 0)
        + make_series(1, abs, 10**6)
        + make_series(2, lambda month: -5, 9)
    )
    forecasts_pdf = backtest_forecast(
        spark.createDataFrame(monthly_totals, SUMS_SCHEMA), ["series"]
    ).toPandas()
    predicted = forecasts_pdf.pivot(index="month", columns="series", values="predicted")
    assert predicted[0].equals(predicted[1]) and predicted[0].min() > 0
    assert predicted[2].tolist() == [0] * 12


def test_clusters_are_compact_and_deterministic(spark, sample_dir, sample_db):
    clusters_pdf = models.cluster_seasonal_profiles(spark, sample_dir).toPandas()
    clusters_pdf = clusters_pdf.set_index(list(models.SERIES_KEYS)).sort_index()
    facts_pdf = sample_db.sql(
        "FROM facts_study WHERE NOT total_flag AND value > 0"
    ).df()
    monthly_totals = facts_pdf.pivot_table(
        "value", list(models.SERIES_KEYS), "month", "sum", fill_value=0
    )
    profiles = np.stack(clusters_pdf.profile.tolist())
    assert profiles == pytest.approx(
        monthly_totals.div(monthly_totals.sum(axis=1), axis=0).to_numpy(float)
    )

    def compute_centroid_distances(labels):
        centroids = pd.DataFrame(profiles).groupby(labels).mean()
        sq_distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        return sq_distances[
            range(len(labels)), centroids.index.get_indexer(labels)
        ], sq_distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(
        clusters_pdf.cluster.to_numpy()
    )
    peak_quarter_dist, _ = compute_centroid_distances(
        profiles.reshape(-1, 4, 3).sum(axis=2).argmax(axis=1)
    )
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    assert (
        np.mean(assigned_dist == nearest_dist) >= 0.98
        and assigned_dist.sum() <= peak_quarter_dist.sum()
    )

    permits_df = read_table(spark, sample_dir, STUDY.table)
    shuffled_df = permits_df.dropna(subset=models.SERIES_KEYS).repartition(7)
    rerun_pdf = cluster_profiles(
        build_seasonal_profiles(shuffled_df, models.SERIES_KEYS)
    ).toPandas()
    assert (
        rerun_pdf.set_index(list(models.SERIES_KEYS))
        .sort_index()
        .cluster.equals(clusters_pdf.cluster)
    )


@pytest.mark.parametrize(("size", "accuracy"), [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_sheet_classifier_meets_accuracy_threshold(spark, data_root, size, accuracy):
    predictions_pdf = models.classify_sheet_kind(
        spark, str(data_root / size)
    ).toPandas()
    with connect(data_root / size) as conn:
        expected_keys = conn.sql(
            "SELECT DISTINCT release_id, dataset FROM sheet_rows"
        ).fetchall()
    assert sorted(zip(predictions_pdf.release_id, predictions_pdf.dataset)) == sorted(
        expected_keys
    )
    assert (predictions_pdf.kind == predictions_pdf.predicted_kind).mean() >= accuracy


def test_cross_validation_matches_retraining_without_held_out_release(
    spark, awkward_dir
):
    grid_df = read_table(spark, awkward_dir, "sheet_rows")
    is_held_out = F.col("release_id") == grid_df.agg(F.max("release_id")).first()[0]
    unlabelled_df = grid_df.where(is_held_out).selectExpr(
        "dataset AS sheet", "row_idx", "cells"
    )
    retrained_predictions = rows(
        predict(unlabelled_df, train(grid_df.where(~is_held_out)), ["sheet"])
    )
    assert len(retrained_predictions) >= 6
    assert set(
        rows(cross_validate(grid_df).where(is_held_out), "dataset", "predicted_kind")
    ) >= {
        prediction
        for prediction in retrained_predictions
        if prediction[0] in KIND_OF_DATASET
    }


def test_every_tab_is_routed_and_only_data_tabs_are_tables(
    spark, sample_dir, sample_db
):
    expected = {}
    for workbook_id, _, dataset, content in sample_db.sql("FROM workbooks").fetchall():
        for name, sheet in (read_reference_workbook(content) or {}).items():
            is_data = max(map(len, sheet), default=0) > 5
            expected[workbook_id, name] = KIND_OF_DATASET[dataset] if is_data else None
    tabs = models.route_workbook_tabs(spark, sample_dir).collect()
    assert sorted(
        (tab.workbook_id, tab.sheet_name, tab.is_table) for tab in tabs
    ) == sorted((*tab, kind is not None) for tab, kind in expected.items())
    tables = [tab for tab in tabs if tab.is_table]
    is_correct = [
        expected[tab.workbook_id, tab.sheet_name] == tab.predicted_kind
        for tab in tables
    ]
    assert np.mean(is_correct) >= 0.9 and any(tab.sheet_index > 0 for tab in tables)


def test_routing_detects_offset_table_and_rejects_non_table_sheets(spark, sample_dir):
    year_like_row = [None, None, None, "Trade", *["2005"] * 80]
    offset_table = [[]] * 98 + CATEGORY_SHEET[:5] + [year_like_row] + CATEGORY_SHEET[5:]
    non_table_sheets = [
        [["Report"], ["2024"]],
        [["Notes"]],
        PROGRAMME_SHEET[:2] + [["A footnote"]],
    ]
    grid_df = make_grid_df(
        spark, *(("pr", sheet) for sheet in [offset_table, *non_table_sheets])
    )
    train_df = read_table(spark, sample_dir, "sheet_rows")
    assert rows(route_sheets(grid_df, train(train_df), ["release_id"])) == multiset(
        (1, True, "pr", None),
        (2, False, None, "too few years or months stand side by side"),
        (3, False, None, "no cell holds a year"),
        (4, False, None, "no figure stands beneath the periods"),
    )
    labelled_df = (
        grid_df.where("release_id = 1")
        .withColumn("release_id", F.lit(-1))
        .unionByName(train_df)
    )
    assert rows(
        cross_validate(labelled_df).where("release_id = -1"), "predicted_kind"
    ) == multiset(("pr",))


def test_imputed_counts_stay_in_range_with_extreme_subtotals(spark):
    def make_sheet(siblings, subtotal):
        detail_rows = [
            [None, f"Level {n}", cell] for n, cell in enumerate(["--", *siblings])
        ]
        return "study", quarterly_header(2, range(2020, 2024)) + detail_rows + [
            ["North", None, subtotal]
        ]

    grid_df = make_grid_df(
        spark, make_sheet(["0"] * 250, "480"), make_sheet(["0"] * 1000 + ["1900"], "0")
    )
    imputed_df = impute_hidden_cells(Sheets(grid_df, [STUDY]))
    estimates = rows(imputed_df, "release_id", "imputed_value", "likeliest_value")
    assert estimates == multiset((1, 4, 4), (2, 1, 1))


def test_imputation_uses_grand_total_and_is_robust_to_outliers(spark):
    def make_sheet(total, next_month="0"):
        body = [
            ["A", "--", next_month, "0", None, "0", "0"],
            ["B", "10"],
            ["Total", total, "--"],
        ]
        return "hc", quarterly_header(1, [2020]) + body

    grid_df = make_grid_df(
        spark,
        make_sheet("10"),
        make_sheet(None),
        make_sheet("15"),
        make_sheet(None, "9000"),
    )
    cells = impute_hidden_cells(Sheets(grid_df, [HC])).orderBy("release_id").collect()
    assert [cell.n_totals_used for cell in cells] == [1, 0, 1, 0]
    low, baseline, high, with_outlier = (cell.imputed_value for cell in cells)
    assert low < baseline < high and baseline < with_outlier < 2


def test_imputation_applies_total_across_all_blocks_of_long_sheet(spark):
    body = [[f"Country {n}", "0" if n % 20 else "--"] for n in range(50)] + [
        ["Total", "10"]
    ]
    grid_df = make_grid_df(spark, ("hc", quarterly_header(1, [2020]) + body))
    columns = ("row_idx", "n_totals_used", "imputed_value")
    single_block_result = rows(impute_hidden_cells(Sheets(grid_df, [HC])), *columns)
    assert [n_used for _, n_used, _ in single_block_result] == [1, 1, 1]
    with lowered_limits(spark):
        assert (
            rows(impute_hidden_cells(Sheets(grid_df, [HC])), *columns)
            == single_block_result
        )


def test_every_suppressed_sample_cell_is_imputed_once(spark, sample_dir, sample_db):
    sql = plain_sql()
    facts_sql = f"FROM ({sql['extract_imp_tfw']})" + "".join(
        f" UNION ALL BY NAME SELECT *, '{name}' AS dataset FROM ({sql['extract_' + name]})"
        for name in ("hc", "pr", "asylum", "study")
    )
    suppressed_keys = sample_db.sql(
        f"""SELECT DISTINCT release_id, dataset, row_idx, col_idx
        FROM ({facts_sql}) JOIN sheet_rows USING (release_id, dataset, row_idx)
        WHERE trim(cells[col_idx + 1]) = '--'"""
    ).fetchall()
    cells = models.impute_hidden_counts(spark, sample_dir).collect()
    assert sorted(cell[:4] for cell in cells) == sorted(suppressed_keys) != []
    assert all(
        1 <= cell.imputed_value <= 4 and 1 <= cell.likeliest_value <= 4
        for cell in cells
    )


def test_imputation_beats_constant_baselines_on_simulated_suppression(spark):
    def format_published_counts(monthly_counts):
        counts = []
        for year in monthly_counts.reshape(-1, 4, 3):
            for quarter in year:
                counts += [*quarter, quarter.sum()]
            counts.append(year.sum())
        return [
            "--" if 0 < count < 5 else str(5 * round(count / 5)) for count in counts
        ]

    rng = np.random.default_rng(5)
    sheet = quarterly_header(2, range(2020, 2024))
    ground_truth = {}
    for province in range(40):
        level_counts = rng.poisson(rng.lognormal(0.5, 1, (2, 1)), (2, 48))
        labels = [
            [None, "School"],
            [None, "College"],
            [f"Province {province} Total", None],
        ]
        for row_labels, monthly_counts in zip(
            labels, [*level_counts, level_counts.sum(axis=0)]
        ):
            ground_truth[len(sheet)] = monthly_counts
            sheet.append(row_labels + format_published_counts(monthly_counts))

    imputed_pdf = impute_hidden_cells(
        Sheets(make_grid_df(spark, ("study", sheet)), [STUDY])
    ).toPandas()
    month_indices = 12 * (imputed_pdf.year - 2020) + imputed_pdf.month - 1
    actual = np.array(
        [
            ground_truth[row_idx][i]
            for row_idx, i in zip(imputed_pdf.row_idx, month_indices)
        ]
    )
    assert len(imputed_pdf) == sum(
        ((counts > 0) & (counts < 5)).sum() for counts in ground_truth.values()
    )
    assert imputed_pdf.imputed_value.between(1, 4).all()

    def compute_mse(estimate):
        return np.mean((actual - estimate) ** 2)

    assert compute_mse(imputed_pdf.neighbour_estimate) < 0.8 * compute_mse(
        actual.mean()
    )
    assert compute_mse(imputed_pdf.imputed_value) < 0.8 * compute_mse(
        imputed_pdf.neighbour_estimate
    )
    assert np.mean(imputed_pdf.likeliest_value == actual) > 1.5 * np.mean(actual == 2)
