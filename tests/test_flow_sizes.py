"""Tests that the execution strategies for small and large graphs produce the same links."""

from tabflow.datasets import TFW
from tabflow.operators.export_checks import audit_graphs
from tabflow.operators.flows import FlowGraphs
from tabflow.runtime import materialise
from tabflow.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, TASK_ROWS
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset, rows
from tests.support.running import configured

FACTS = [
    (1, "North", "A", "B", False, 2021, 5),
    (1, "North", "B", None, False, 2020, 10),
    *((2, f"Province {i:03}", "A", None, False, 2020, 5) for i in range(150)),
]
EXPECTED_LINKS = multiset(
    *((1, 0, 0, 3, 10, "North"), (1, 1, 0, 1, 5, "North"), (1, 2, 1, 3, 5, "North")),
    *((2, i, 0, 1, 5, f"Province {i:03}") for i in range(150)),
)
COLUMNS = (
    "release_id",
    "link_idx",
    "source_id",
    "target_id",
    "value",
    "province_territory",
)


def export(spark):
    graphs = FlowGraphs({TFW: spark.createDataFrame(FACTS, SCHEMAS[TFW.table])})
    nodes_df = materialise(graphs.nodes())
    return (
        nodes_df,
        graphs.links(materialise(graphs.edges()), nodes_df),
        graphs.colours(),
    )


def test_links_use_one_shuffle_when_nodes_exceed_broadcast_threshold(spark, capsys):
    with configured(spark, {MAX_BROADCAST_BYTES: 1, TASK_ROWS: 50}):
        _, links_df, _ = export(spark)
    links_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows(links_df, *COLUMNS) == EXPECTED_LINKS


def test_links_are_unchanged_when_one_graph_exceeds_max_group_rows(spark):
    with configured(spark, {MAX_GROUP_ROWS: 20, TASK_ROWS: 50}):
        _, links_df, _ = export(spark)
    assert rows(links_df, *COLUMNS) == EXPECTED_LINKS


def test_audit_counts_gaps_and_duplicates_in_long_index_sequence(spark):
    nodes_df, links_df, colours_df = export(spark)
    corrupted_df = links_df.filter("link_idx NOT IN (62, 128)").union(
        links_df.filter("link_idx IN (63, 64)")
    )
    corrupted_df = corrupted_df.replace(100, None, "link_idx")
    audit_df = audit_graphs(nodes_df, corrupted_df, colours_df)
    metrics = rows(audit_df, "release_id", "n_links", "n_skipped", "n_repeated")
    assert metrics == multiset((1, 3, 0, 0), (2, 150, 3, 3))
