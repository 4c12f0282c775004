"""Jobs that transform exported links into the data a web page needs to render flow charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.charts import Charts
from tabflow.operators.slices import (
    Selection,
    get_facet_values,
    present,
    sum_slice_edges,
)
from tabflow.runtime import run_concurrently
from tabflow.sources.formats import read_json, store_parquet, write_json
from tabflow.sources.replacement import replacing
from tabflow.sources.tables import read_links

SLICE_DOCUMENT_SCHEMA = (
    "release_id bigint, root string, province_territory string, year string, nodes array<string>,"
    " links array<struct<source: string, target: string, value: bigint>>,"
    " colours map<string, string>"
)


def load_charts(
    spark: SparkSession, links_path: str, selection: Selection | None = None
) -> Charts:
    """Load charts from a stored links table, for one ``selection`` or for every slice."""
    return Charts(read_links(spark, links_path), selection)


def render_charts(
    spark: SparkSession,
    links_path: str,
    output: str,
    selection: Selection | None = None,
) -> None:
    """Write the rendered nodes and links, zero-flow list and facet values to ``output`` as JSON."""
    links = read_links(spark, links_path)
    charts = Charts(links, selection)
    tables = {
        "chart_nodes": charts.drawn_nodes(),
        "chart_links": charts.drawn_links(),
        "zero_flows": charts.zero_flows(),
        "facets": get_facet_values(links),
    }
    with replacing(spark, output) as staging_dir:
        writes = (
            partial(write_json, df, f"{staging_dir}/{name}.json")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)


def store_slice_edges(spark: SparkSession, links_path: str, path: str) -> DataFrame:
    """Precompute the edges of every slice, write them to Parquet and return the stored table."""
    edges = sum_slice_edges(read_links(spark, links_path))
    return store_parquet(present(edges, "source", "target", "value", "n_links"), path)


def export_documents(spark: SparkSession, links_path: str, path: str) -> DataFrame:
    """Write one small JSON document per slice, then read the documents back and return them."""
    write_json(load_charts(spark, links_path).documents(), path)
    return read_json(spark, path, SLICE_DOCUMENT_SCHEMA)
