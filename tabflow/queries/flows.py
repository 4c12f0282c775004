"""Queries that build flow graphs from facts: one graph per release and dataset."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.datasets import ASYLUM, CHARTED_DATASETS, IMP, PR, STUDY, TFW, Dataset
from tabflow.operators.flows import GRAPH_KEYS, FlowGraphs
from tabflow.plans.flows import (
    audit_export,
    build_flows,
    chart_fact_files,
    export_flows,
    read_exported_links,
)
from tabflow.runtime import new_run_folder
from tabflow.sources.downloads import FACT_FILES
from tabflow.sources.tables import (
    read_fact_tables,
    read_facts,
    read_table,
    get_table_path,
)


def build_flow_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-level permanent-resident graphs and return their validated edges."""
    return _build_dataset_flows(spark, data_dir, PR)


def build_flow_imp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-level ``imp`` work-permit graphs and return their validated edges."""
    return _build_dataset_flows(spark, data_dir, IMP)


def build_flow_tfw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two-level ``tfw`` work-permit graphs and return their validated edges."""
    return _build_dataset_flows(spark, data_dir, TFW)


def build_flow_asylum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graphs of asylum claims by office type and return their validated edges."""
    return _build_dataset_flows(spark, data_dir, ASYLUM)


def build_flow_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graphs of study permits by study level and return their validated edges."""
    return _build_dataset_flows(spark, data_dir, STUDY)


def build_flow_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``imp`` graph edges from legacy wide-format exports (one string column per year)."""
    return _build_dataset_flows(spark, data_dir, IMP, "facts_wide").drop("reconciled")


def flow_truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-level loss from truncating link values in the wide-format ``imp`` graphs."""
    facts = read_facts(spark, get_table_path(data_dir, "facts_wide"))
    return FlowGraphs({IMP: facts}).truncation_loss().drop("root")


def fact_files_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from externally produced fact CSV files to validated edges."""
    folder = new_run_folder(spark, "fact-files")
    FACT_FILES.land(read_table(spark, data_dir, "fact_files"), f"{folder}/source")
    return chart_fact_files(spark, f"{folder}/source", f"{folder}/flows")


def export_flow_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid ``imp`` graphs and read their links back in chart order."""
    output = new_run_folder(spark, "flows")
    build_flows(spark, get_table_path(data_dir, IMP.table), IMP, output)
    return read_exported_links(spark, output).drop("root")


def audit_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every valid graph, read it back and report its sizes and internal consistency."""
    output = new_run_folder(spark, "flows")
    export_flows(read_fact_tables(spark, data_dir, CHARTED_DATASETS), output)
    return audit_export(spark, output)


def flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of every graph with their IDs."""
    return (
        _graphs(spark, data_dir)
        .nodes()
        .select(*GRAPH_KEYS, "node_id", "level", "label")
    )


def flow_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each graph's top-level categories by total and assign their colours."""
    return _graphs(spark, data_dir).colours()


def flow_reconciliation(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Reconcile edge totals against the facts for each graph, level and label."""
    graphs = _graphs(spark, data_dir)
    return graphs.reconcile(graphs.edges(), strict=strict)


def _graphs(spark: SparkSession, data_dir: str) -> FlowGraphs:
    return FlowGraphs(read_fact_tables(spark, data_dir, CHARTED_DATASETS))


def _build_dataset_flows(
    spark: SparkSession, data_dir: str, dataset: Dataset, table: str | None = None
) -> DataFrame:
    facts_path = get_table_path(data_dir, table or dataset.table)
    return build_flows(spark, facts_path, dataset, new_run_folder(spark, "flows")).drop(
        "root"
    )
