"""Tests that deep graph traversals converge in few iterations and match local traversal."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tabflow.operators import traversal
from tabflow.operators.slice_graphs import DistributedSlices, PackedSlices
from tabflow.operators.slices import Selection, sum_slice_edges
from tabflow.runtime import materialise
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, rows


@pytest.fixture
def calls(monkeypatch):
    def spy_on(name):
        original = getattr(traversal, name)
        captured_dfs = []

        def wrapper(df, *args, **kwargs):
            captured_dfs.append(df)
            return original(df, *args, **kwargs)

        monkeypatch.setattr(traversal, name, wrapper)
        return captured_dfs

    return spy_on


@pytest.mark.parametrize(
    "n_back", [0, 700, 1999], ids=["one way", "some back", "both ways"]
)
def test_chain_levels_converge_in_logarithmic_iterations(spark, calls, n_back):
    chain = Random(0).sample(range(2000), 2000)
    iterations = calls("materialise_counted")
    edges = [*pairwise(chain), *Random(1).sample(list(pairwise(chain[::-1])), n_back)]
    edges_df = materialise(spark.createDataFrame(edges, "source int, target int"))
    root_df = spark.createDataFrame([(chain[0], 0)], "label int, level int")
    levels_df = traversal.propagate_minimum(
        edges_df, root_df, [], {"level": "level + hops"}
    )
    assert rows(levels_df, "level", "label") == multiset(*enumerate(chain))
    assert len(iterations) <= 16


def test_long_chains_are_ranked_with_fixed_size_sort_keys(spark, calls):
    # Descendant weights sort opposite to the root weights, so ancestry must take precedence.
    chain_specs = {"first": (0, 1, 9), "second": (0, 2, 8), "late": (150, 99, 99)}
    sort_inputs = calls("number_rows")
    nodes = [
        (
            0,
            f"{name}{n}",
            f"{name}{n - 1}" if n > start else None,
            n,
            weight if n > start else root_weight,
        )
        for name, (start, root_weight, weight) in chain_specs.items()
        for n in range(start, 200)
    ]
    nodes_df = spark.createDataFrame(
        nodes, "graph int, label string, parent string, tier int, w int"
    )
    ranked_df = traversal.rank_by_ancestry(nodes_df, ["graph"], F.col("tier"), ["w"])
    chains = ("late", "first", "second")
    expected = [
        f"{name}{n}" for n in range(200) for name in chains if n >= chain_specs[name][0]
    ]
    assert rows(ranked_df, "rank", "label") == multiset(*enumerate(expected))
    assert len(sort_inputs) == 9 and not any(
        "array" in df.schema.simpleString() for df in sort_inputs
    )


def test_distributed_slices_match_packed_slices_on_deep_random_graphs(spark):
    rng, links = Random(1), []
    for release in range(12):
        labels = ["R", *(f"n{n}" for n in rng.sample(range(45), 45))]
        pairs = [
            (labels[max(n - rng.choice([1, 1, 2, 3]), 0)], labels[n])
            for n in range(1, 46)
        ]
        pairs += [tuple(rng.choices(labels, k=2)) for _ in range(release)] + [
            ("lost", "n1")
        ]
        rng.shuffle(pairs)
        for link_idx, pair in enumerate(pairs):
            links.append(
                (release, "R", link_idx, *pair, rng.randint(-1, 6), "North", "2020")
            )
    edges_df = sum_slice_edges(
        spark.createDataFrame(links, SCHEMAS["flow_links"]), Selection()
    )
    columns = ["level", "branch", "position"]
    expected = rows(PackedSlices(edges_df).nodes(columns))
    assert max(node[-3] or 0 for node in expected) > 20
    assert rows(DistributedSlices(edges_df).nodes(columns)) == expected
