"""Queries over exported chart links. A null province or year in a result means "all"."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import TFW
from tabflow.operators.charts import Charts, build_ancestor_paths
from tabflow.operators.cycles import find_cyclic_components
from tabflow.operators.flows import GRAPH_KEYS
from tabflow.operators.slices import ALL, Selection, get_facet_values, select_edges
from tabflow.plans.charts import export_documents, load_charts, store_slice_edges
from tabflow.plans.flows import build_flows
from tabflow.runtime import new_run_folder
from tabflow.sources.tables import read_table, get_table_path

LINKS_TABLE = "flow_links"


def render_chart_nodes(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return rendered nodes with order, colour and caption, for every slice or one ``selection``."""
    return _read_charts(spark, data_dir, selection).drawn_nodes().drop("tooltip")


def render_chart_links(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return rendered links with colour and abbreviated value, for every slice or one ``selection``."""
    return _read_charts(spark, data_dir, selection).drawn_links().drop("tooltip")


def chart_link_tooltips(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return the tooltip of each rendered link, for every slice or one ``selection``."""
    return (
        _read_charts(spark, data_dir, selection)
        .drawn_links()
        .drop("colour", "value_text")
    )


def facts_to_chart(
    spark: SparkSession, data_dir: str, province: str = ALL, year: str = ALL
) -> DataFrame:
    """Run the pipeline end to end, from ``tfw`` facts through JSON export to one view of each chart.

    Defaults to the initial, unfiltered view. Unlike :func:`render_chart_nodes`, it includes tooltips.
    A release whose graph fails reconciliation is not exported, and so has no chart.
    """
    output = new_run_folder(spark, "flows")
    build_flows(spark, get_table_path(data_dir, TFW.table), TFW, output)
    return load_charts(
        spark, f"{output}/links.json", Selection(province, year)
    ).drawn_nodes()


def flow_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per slice, the flow that ends at an internal node and so is missing from its caption."""
    return _read_charts(spark, data_dir).leaks()


def zero_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart categories with zero flow in each slice, as coloured paths."""
    return _read_charts(spark, data_dir).zero_flows()


def chart_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces and years that each chart can be filtered by, in menu order."""
    return get_facet_values(read_table(spark, data_dir, LINKS_TABLE))


def select_slice(
    spark: SparkSession, data_dir: str, province: str = ALL, year: str = "2022"
) -> DataFrame:
    """Return every chart's edges for one province and year, either of which may be ``"ALL"``."""
    return select_edges(
        read_table(spark, data_dir, LINKS_TABLE), Selection(province, year)
    )


def slice_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the edges of every slice."""
    return store_slice_edges(
        spark, get_table_path(data_dir, LINKS_TABLE), new_run_folder(spark, "slices")
    )


def export_slice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each slice as a JSON document, and read back its active nodes and links."""
    path = new_run_folder(spark, "documents")
    return export_documents(spark, get_table_path(data_dir, LINKS_TABLE), path).drop(
        "colours"
    )


def slice_node_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's value and share of its parent, per slice."""
    return _read_charts(spark, data_dir).node_values()


def slice_node_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's depth, parents and children, per slice."""
    return _read_charts(spark, data_dir).node_tree()


def slice_branch_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's top-level category and its colour, per slice."""
    return _read_charts(spark, data_dir).node_colours()


def slice_node_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's active nodes, ordered so that children follow their parents, largest first."""
    return _read_charts(spark, data_dir).node_order()


def node_ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's ancestor path in its unfiltered chart."""
    return build_ancestor_paths(read_table(spark, data_dir, LINKS_TABLE))


def flow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels that are part of a cycle, which prevents a chart from rendering."""
    return find_cyclic_components(read_table(spark, data_dir, LINKS_TABLE), GRAPH_KEYS)


def _read_charts(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> Charts:
    return load_charts(spark, get_table_path(data_dir, LINKS_TABLE), selection)
