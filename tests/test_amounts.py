"""Check amount aggregation against exact ``Fraction`` arithmetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tabflow.operators.amounts import split_amounts, sum_amounts
from tabflow.plans.summary import summarise_tables
from tabflow.queries import flows
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, rows

THIRDS = ["0.3333333333333333", "0.6666666666666667"]


def written(amount: Fraction, rng: Random) -> str:
    """Format an amount as a full-precision decimal string with a random exponent."""
    exponent = rng.choice([0, 0, 0, 1, -3, 17, -40])
    digits = f"{abs(amount / Fraction(10) ** exponent):.130f}".rstrip("0")
    return f"{'-' * (amount < 0)}{digits}{f'e{exponent}' * bool(exponent)}"


def make_near_integer_groups(n_groups: int) -> list[list[str]]:
    """Build groups of 17-digit amounts, plus one that puts each sum at or very near an integer."""
    rng, groups = Random(n_groups), [THIRDS]
    for _ in range(n_groups):
        scales = rng.choices([4, 15, 16, 17, 18, 31, 70], k=rng.randint(1, 6))
        amounts = [Fraction(rng.randint(-(10**17), 10**17), 10**n) for n in scales]
        epsilon = Fraction(
            rng.choice([-1, 0, 1]), 10 ** rng.choice([15, 16, 30, 46, 95])
        )
        amounts.append(rng.randint(-3, 3) + epsilon - sum(amounts))
        groups.append([written(amount, rng) for amount in amounts])
    return groups


def sum_exactly(texts: list[str]) -> Fraction:
    return sum(map(Fraction, texts))


def sum_with_spark(spark, groups, value_type="string") -> list[tuple]:
    input_rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    amounts = split_amounts(
        spark.createDataFrame(input_rows, f"number int, value {value_type}")
    )
    sums = sum_amounts(amounts, ["number"], n_amounts=F.lit(True)).collect()
    return [(Fraction(value), count) for _, value, count in sorted(sums)]


def test_sums_are_truncated_only_after_carry_propagation(spark):
    groups = make_near_integer_groups(600) + [
        ["1", "-1e-999"],
        ["-1", "1e-4000"],
        [f"0.{'9' * 3000}", "1e-3000"],
        ["999999999999999.999999999999999999999999999999"] * 20_000,
        ["+.5", "5.", "-0.0", "0e99", "007.50", "15.0", "1E+2", "0.000000000000001"],
    ]
    unit = Fraction(1, 10**15)
    expected = [
        (math.trunc(sum_exactly(texts) / unit) * unit, len(texts)) for texts in groups
    ]
    assert sum_with_spark(spark, groups) == expected


def test_invalid_amounts_do_not_affect_sum(spark):
    texts = [
        None,
        "",
        "--",
        "NaN",
        "inf",
        "1d",
        ".",
        "1e15",
        "-1e9999999999",
        "1 200",
        "1.2.3",
    ]
    assert sum_with_spark(spark, [[*texts, " 1,200.25\t"]]) == [
        (Fraction("1200.25"), 12)
    ]


def test_doubles_use_shortest_decimal_representation(spark):
    assert sum_with_spark(spark, [[0.1] * 10, [1e-20, math.nan, None]], "double") == [
        (1, 10),
        (0, 3),
    ]


@pytest.mark.parametrize("query", [flows.fact_files_to_flows, flows.build_flow_wide])
def test_edge_values_match_truncated_exact_sums(spark, tmp_path, query):
    facts = [
        (f"A{group_id // 3}", f"B{group_id}", f"C{i % 2}", text)
        for group_id, texts in enumerate(make_near_integer_groups(90))
        for i, text in enumerate(texts)
    ]
    header = "province_territory,category_1,category_2,category_3,value,year"
    content = "\n".join([header, *(f"North,{','.join(fact)},2020" for fact in facts)])
    wide = [(1, "North", *fact) for fact in facts], [
        "release_id",
        *header.split(",")[:4],
        "y2020",
    ]
    files = [(1, "imp", content)], SCHEMAS["fact_files"]
    for name, table in (("facts_wide", wide), ("fact_files", files)):
        spark.createDataFrame(*table).write.parquet(f"{tmp_path}/{name}.parquet")

    amounts_by_edge = defaultdict(list)
    for *path, text in facts:
        for edge in zip(["IMP", *path], path):
            amounts_by_edge[edge].append(text)
    expected = Counter(
        (*edge, math.trunc(sum_exactly(texts)))
        for edge, texts in amounts_by_edge.items()
    )
    assert expected["A0", "B0", 1]
    assert rows(query(spark, str(tmp_path)), "source", "target", "value") == expected


def test_truncation_loss_sums_fractional_parts_across_links(spark, tmp_path):
    cells = [
        ("A", "X", THIRDS[0]),
        ("A", "Y", THIRDS[1]),
        ("B", None, "-2.25"),
        ("C", None, "7"),
    ]
    category_ddl = ", ".join(f"category_{level} string" for level in (3, 1, 2))
    wide_df = spark.createDataFrame(
        [(1, "North", None, *cell) for cell in cells],
        f"release_id long, province_territory string, {category_ddl}, y2020 string",
    )
    wide_df.write.parquet(f"{tmp_path}/facts_wide.parquet")
    loss_df = flows.flow_truncation_loss(spark, str(tmp_path))
    assert rows(loss_df) == multiset(
        (1, 1, 3, 1, 6, 5.75, -0.25), (1, 2, 2, 2, 0, 1, 1)
    )


def test_summary_is_exact_for_string_and_integer_values(spark, tmp_path):
    (tmp_path / "facts_imp.csv").write_text(
        "value,year\n" + ",2020\n".join([*THIRDS, ""])
    )
    integer_df = spark.createDataFrame(
        [(0, "Here", "2020-01", 2020, 1, 10**17)], SCHEMAS["facts_hc"]
    )
    integer_df.write.parquet(f"{tmp_path}/facts_hc.parquet")
    summary = summarise_tables(spark, str(tmp_path), str(tmp_path))
    assert rows(summary) == multiset((0, "imp", 2020, 1), (0, "hc", 2020, 10**17))
