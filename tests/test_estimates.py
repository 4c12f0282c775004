"""Check sketch estimates against exact values, and spelling groups against all-pairs matching."""

import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tabflow.operators.spellings import group_spellings
from tabflow.operators.traversal import find_connected_components
from tabflow.queries import analysis, quality
from tabflow.queries.plain_sql import plain_sql
from tests.support.compare import multiset, connect, rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request):
    data_dir = request.getfixturevalue(request.param)
    with connect(data_dir) as conn:
        yield data_dir, conn


def test_series_counts_are_within_five_percent(spark, tables):
    data_dir, conn = tables
    exact_counts = conn.sql(
        f"""SELECT stream, year, count(*), count(DISTINCT (release_id, country_citizenship,
                   province_territory, category_1, category_2, category_3))
            FROM ({plain_sql()["build_unified_facts"]}) WHERE NOT total_flag GROUP BY ALL"""
    ).fetchall()
    assert sorted(
        map(tuple, analysis.approx_distinct_series(spark, data_dir).collect())
    ) == [
        (*fields, pytest.approx(n_series, rel=0.05, abs=2))
        for *fields, n_series in sorted(exact_counts)
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    data_dir, conn = tables
    estimates = analysis.approx_value_quantiles(spark, data_dir).collect()
    assert len({row.stream for row in estimates}) == 6
    for row in estimates:
        detail_filter = "true" if row.stream == "hc" else "total_flag IS NOT TRUE"
        values = conn.sql(
            f"FROM facts_{row.stream} WHERE year = {row.year} AND value IS NOT NULL AND {detail_filter}"
        ).fetchnumpy()["value"]
        assert row.n_values == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.005
            assert np.mean(values <= estimate) >= quantile - 0.005


def test_connected_components_handles_long_chains(spark):
    labels = np.random.default_rng(2).permutation(6000).tolist()
    chains = labels[:5000], labels[5000:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components = find_connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert rows(components) == Counter(
        (label, min_label)
        for chain in chains
        for min_label in [min(chain)]
        for label in chain
    )


def group_by_all_pairs(label_counts):
    def is_fuzzy_match(left, right):
        short, long = sorted((left, right), key=len)
        if len(short) < 8:
            return short == long
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    normalized = {
        label: unicodedata.normalize("NFC", label.strip()).lower()
        for label in label_counts
        if label
    }
    groups = {
        label: {label} for label, text in normalized.items() if text not in ("", "nan")
    }
    for left, right in combinations(groups, 2):
        if is_fuzzy_match(normalized[left], normalized[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (
            label,
            label_counts[label],
            min(group, key=lambda member: (-label_counts[member], member)),
            len(group),
        )
        for label, group in groups.items()
    )


def test_sample_spelling_groups_match_all_pairs_reference(spark, sample_dir, sample_db):
    paths = sample_db.sql("""SELECT category_1, category_2, category_3
           FROM (FROM facts_pr UNION ALL BY NAME FROM facts_imp UNION ALL BY NAME FROM facts_tfw)
           WHERE NOT total_flag""").fetchall()
    expected = group_by_all_pairs(Counter(label for path in paths for label in path))
    assert rows(quality.group_label_spellings(spark, sample_dir)) == expected


def test_edge_case_spelling_groups_match_all_pairs_reference(spark):
    # Synthetic labels with deliberate misspellings.
    labels = [
        *("x" * length for length in range(6, 120)),
        *["Café", "CAFE\u0301", " café\t", "Cafe", "NAN", " ", None],
        *["Seasonal", "Seasonal", "Seasonla", "easonalS"],
        *["Season\U0001f600l", "Seasonal\U0001f600"],
        *["long " * 150 + suffix for suffix in ("one", "ones", "two")],
    ]
    df = spark.createDataFrame([(label,) for label in labels], "name string")
    groups = rows(group_spellings(df, ["name"]))
    assert groups == group_by_all_pairs(Counter(labels))
    assert groups >= multiset(
        ("x" * 119, 1, "x" * 8, 112), ("Seasonla", 1, "Seasonla", 1)
    )
