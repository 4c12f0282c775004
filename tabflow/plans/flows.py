"""Jobs that build flow graphs from facts, validate them and export those that reconcile."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import CHARTED_DATASETS, Dataset
from tabflow.operators.export_checks import audit_graphs
from tabflow.operators.flows import (
    EDGE_KEYS,
    GRAPH_KEYS,
    FlowGraphs,
    require_reconciled,
)
from tabflow.runtime import (
    materialise,
    materialise_as_table,
    materialise_lookup,
    run_concurrently,
)
from tabflow.sources.fact_files import FactFiles, malformed, well_formed
from tabflow.sources.formats import read_json, write_json
from tabflow.sources.quarantine import quarantine
from tabflow.sources.replacement import replacing
from tabflow.sources.tables import read_facts

NODE_EXPORT_SCHEMA = (
    "release_id bigint, root string, node_id int, level int, label string"
)
COLOUR_EXPORT_SCHEMA = "release_id bigint, root string, label string, colour string"
LINK_EXPORT_SCHEMA = (
    "release_id bigint, root string, link_idx bigint, source_id int, target_id int, source string,"
    " target string, value bigint, province_territory string, year string"
)


def build_flows(
    spark: SparkSession,
    facts_path: str,
    dataset: Dataset,
    output: str,
    *,
    drop_totals: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`export_flows` on one stored fact table, long or wide (one column per year)."""
    with replacing(spark, output) as staging_dir:
        tables = {dataset: read_facts(spark, facts_path, staging_dir)}
        return export_flows(tables, staging_dir, drop_totals=drop_totals, strict=strict)


def export_flows(
    tables: Mapping[Dataset, DataFrame],
    output: str,
    *,
    drop_totals: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Build a graph per release and dataset, and return all edges with a ``reconciled`` flag.

    Graphs whose edge values reconcile with their facts are written under ``output`` as
    ``nodes.json``, ``links.json`` and ``colours.json``, in JSON Lines format so that no graph has
    to fit in one document. The other graphs' mismatches go to ``quarantine/mismatches.json``.
    All four replace earlier output together, once they are complete. With ``strict``, a mismatch
    fails the job before anything is written.
    """
    flows = ValidatedFlows(tables, drop_totals=drop_totals)
    if strict:
        require_reconciled(flows.mismatches)
    flows.export(output)
    return flows.edges()


def chart_fact_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    *,
    drop_totals: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`export_flows` on a directory of fact CSV files, one per release and dataset.

    Files that cannot be charted are listed in ``quarantine/files.json`` under ``output``, and
    malformed records from the remaining files in ``quarantine/records.json``.
    """
    files = FactFiles(spark, input_dir)
    records = materialise_as_table(files.chart_records(), "dataset")
    facts = well_formed(records)
    tables = {
        dataset: facts.filter(F.col("dataset") == dataset.name)
        for dataset in CHARTED_DATASETS
    }
    with replacing(spark, output) as staging_dir:
        edges, *_ = run_concurrently(
            spark,
            lambda: export_flows(
                tables, staging_dir, drop_totals=drop_totals, strict=strict
            ),
            lambda: quarantine(files.unchartable(), staging_dir, "files"),
            lambda: quarantine(malformed(records), staging_dir, "records"),
        )
    return edges


class ValidatedFlows:
    """Flow graphs that are built and reconciled against their fact tables once, on construction."""

    def __init__(
        self, tables: Mapping[Dataset, DataFrame], *, drop_totals: bool = True
    ):
        self._graphs = FlowGraphs(tables, drop_totals=drop_totals)
        self._spark = next(iter(tables.values())).sparkSession

        def build_and_reconcile_edges() -> tuple[DataFrame, DataFrame]:
            edges = materialise(self._graphs.edges())
            return edges, materialise(self._graphs.reconcile(edges).filter("NOT ok"))

        (self._edges, self.mismatches), self.nodes = run_concurrently(
            self._spark,
            build_and_reconcile_edges,
            lambda: materialise(self._graphs.nodes()),
        )
        self._failed = materialise_lookup(
            self.mismatches.select(*GRAPH_KEYS, "ok").distinct()
        )

    def edges(self) -> DataFrame:
        """Return all edges, with integer values and their graph's ``reconciled`` flag."""
        return self._edges.join(self._failed, GRAPH_KEYS, "left").selectExpr(
            *GRAPH_KEYS,
            *EDGE_KEYS,
            "CAST(value AS BIGINT) AS value",
            "coalesce(ok, true) AS reconciled",
        )

    def export(self, output: str, only: DataFrame | None = None) -> None:
        """Write the reconciled graphs, limited to those in ``only`` if given, and all mismatches."""
        selected_keys = (
            None if only is None else materialise_lookup(only.select(*GRAPH_KEYS))
        )

        def filter_exportable(df: DataFrame) -> DataFrame:
            valid_df = df.join(self._failed, GRAPH_KEYS, "left_anti")
            return (
                valid_df
                if selected_keys is None
                else valid_df.join(selected_keys, GRAPH_KEYS, "left_semi")
            )

        graphs = self._graphs
        edges = self._edges
        nodes = self.nodes
        with replacing(self._spark, output) as staging_dir:
            run_concurrently(
                self._spark,
                lambda: write_json(
                    graphs.links(filter_exportable(edges), nodes),
                    f"{staging_dir}/links.json",
                ),
                lambda: write_json(
                    filter_exportable(nodes), f"{staging_dir}/nodes.json"
                ),
                lambda: write_json(
                    filter_exportable(graphs.colours()), f"{staging_dir}/colours.json"
                ),
                lambda: quarantine(self.mismatches, staging_dir, "mismatches"),
            )


def read_exported_links(spark: SparkSession, output: str) -> DataFrame:
    """Read the links that :func:`export_flows` wrote under ``output``."""
    return read_json(spark, f"{output}/links.json", LINK_EXPORT_SCHEMA)


def audit_export(spark: SparkSession, output: str) -> DataFrame:
    """Run :func:`audit_graphs` on the output of :func:`export_flows`, or on a copy of it."""
    nodes = read_json(spark, f"{output}/nodes.json", NODE_EXPORT_SCHEMA)
    colours = read_json(spark, f"{output}/colours.json", COLOUR_EXPORT_SCHEMA)
    return audit_graphs(nodes, read_exported_links(spark, output), colours)
