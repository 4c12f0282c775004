"""Unit tests for the column functions, using hand-picked inputs."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tabflow.functions import counts, display, labels, periods

TEXT_CASES = {
    "strip": (
        labels.strip,
        {"\t\u00a0 a b\u202f\u3000": "a b", "\u200ba": "\u200ba", None: None},
    ),
    "normalise": (
        labels.normalise,
        {" a ": "a", " ": None, "nan": None, " NaN": None, "NAN": "NAN"},
    ),
    "clean_province": (
        labels.clean_province,
        {
            " North\u00a0TOTAL ": "North",
            "total": "Total",
            "Subtotal": "Subtotal",
            "North - Total": "North -",
            None: None,
        },
    ),
    "drop_dash_total": (
        labels.drop_dash_total,
        {"A - Total": "A", "A-TOTAL": "A", "A Total": "A Total"},
    ),
    "drop_exact_dash_total": (
        partial(labels.drop_dash_total, any_case=False),
        {"A - Total": "A", "A - total": "A - total", "A - Total\n": "A - Total\n"},
    ),
    "is_year": (
        periods.is_year,
        {
            **dict.fromkeys(["1900", "2100", " 2015 "], True),
            **dict.fromkeys(["1899", "2101", "2015 Total"], False),
        },
    ),
    "month_number": (
        periods.month_number,
        {" Jan ": 1, "Dec": 12, "JAN": None, "Sept": None, "Jan,Feb": None, "": None},
    ),
    "leading_year": (
        periods.leading_year,
        {"2016": 2016, "2016 Total": 2016, "Total 2016": None},
    ),
    "totalled_year": (
        periods.totalled_year,
        {" 2016 Total": 2016, "2016": None, "2016 total": None},
    ),
    "parse_count": (
        counts.parse_count,
        {
            **dict.fromkeys(
                ["1200", "1,200", "1\u00a0200", "1\u202f200", "1.2e3", "1200.9"], 1200
            ),
            **dict.fromkeys(["--", " -- "], 2),
            **dict.fromkeys(
                [None, "", "n/a", "NaN", "inf", "1 200", "1e15", "-0.9", "1e-999"], 0
            ),
            "-5.5": -5,
            **dict.fromkeys(
                ["2.9999999999999996", "29999999999999996e-16", f"2.{'9' * 60}"], 2
            ),
            **dict.fromkeys([".0299999999999999996E+2", "+002.", "0.2e0001"], 2),
            **dict.fromkeys(
                ["0.99999999999999989", "-0.99999999999999989", "-1e-20", "0e99"], 0
            ),
            "999999999999999.9999999999999999": 999_999_999_999_999,
            "999999999999999": 999_999_999_999_999,
        },
    ),
    "parse_count_with_bare_marker": (
        partial(counts.parse_count, padded_marker=False, hidden_value=3),
        {"--": 3, " -- ": 0},
    ),
    "parse_count_with_fraction": (
        partial(counts.parse_count, keep_fraction=True),
        {"1,200.5": Decimal("1200.5"), "15": 15, "--": 2, "x": 0},
    ),
    "parse_amount": (
        counts.parse_amount,
        {" 1,200": 1200, "12.5": Decimal("12.5"), "--": 0, "1\u00a0200": 0, None: 0},
    ),
}


def evaluate(spark, column_fn, cases, schema):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = spark.createDataFrame(inputs, schema)
    results = df.select(column_fn(*map(F.col, df.columns))).collect()
    return {case: result for case, (result,) in zip(cases, results)}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_function(spark, name):
    column_fn, cases = TEXT_CASES[name]
    assert evaluate(spark, column_fn, cases, "text string") == cases


def test_short_number_rounds_half_up(spark):
    cases = {
        -5000: "-5000",
        999: "999",
        1000: "1k",
        1149: "1.1k",
        1150: "1.2k",
        10_049: "10k",
    }
    cases |= {999_999: "1000k", 1_263_150: "1.3M", 2**63 - 1: "9223372036854.8M"}
    assert evaluate(spark, display.short_number, cases, "value bigint") == cases


def test_node_caption_truncates_label_but_preserves_numbers(spark):
    cases = {
        ("A", 80, 150): "A (80, 53.3%)",
        ("A", 1, 16): "A (1, 6.3%)",
        ("A", 1500, None): "A (1.5k)",
        ("A", 5, 0): "A (5, 0.0%)",
        ("\U0001f600" * 56, 5, None): "\U0001f600" * 56 + " (5)",
        ("\U0001f600" * 57, 5, None): "\U0001f600" * 56 + "... (5)",
    }
    schema = "label string, value bigint, parent bigint"
    assert evaluate(spark, display.node_caption, cases, schema) == cases


def test_tooltips(spark):
    node_cases = {
        ("A", 1200, 2400): "A\n1,200 (50.0%)",
        ("A", 5, 0): "A\n5",
        ("A", 5, None): "A\n5",
    }
    assert (
        evaluate(
            spark, display.node_tooltip, node_cases, "a string, b bigint, c bigint"
        )
        == node_cases
    )
    link_cases = {("A", "B", 1200): "A → B\nValue: 1.2k"}
    assert (
        evaluate(
            spark, display.link_tooltip, link_cases, "a string, b string, c bigint"
        )
        == link_cases
    )


def test_is_close_uses_tolerance_relative_to_expected_value(spark):
    cases = {(1_000_009, 1_000_000): True, (1_000_011, 1_000_000): False, (1, 0): False}
    assert evaluate(spark, counts.is_close, cases, "a bigint, b bigint") == cases


def test_period_text(spark):
    cases = {(2015, 3): "2015-03", (2015, None): "2015", (None, None): None}
    assert evaluate(spark, periods.period_text, cases, "year int, month int") == cases
