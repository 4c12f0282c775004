"""Validate that the nodes, links and colours of an export are consistent.

A job publishes all three together, but external tools then copy them to a web host or to and from
backups. An interrupted copy, or one written over an older export, can leave data missing, duplicated
or mixed across runs, which a page would render without raising an error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.counts import total
from tabflow.functions.labels import NOT_STATED
from tabflow.operators.flows import GRAPH_KEYS
from tabflow.operators.stacking import union_all

_SIZE_COLUMNS = ("n_nodes", "n_links", "n_colours")
_ERROR_COUNT_COLUMNS = ("n_skipped", "n_repeated", "n_unknown_ends", "n_uncoloured")


def audit_graphs(nodes: DataFrame, links: DataFrame, colours: DataFrame) -> DataFrame:
    """Return row counts, error counts and an ``is_whole`` flag for each graph in any of the tables.

    * ``n_skipped``: node and link ids missing from the sequence below the maximum id;
    * ``n_repeated``: nodes and links with a duplicate id, and colours with a duplicate label;
    * ``n_unknown_ends``: distinct link endpoints that match no node on id and label;
    * ``n_uncoloured``: top-level categories without a colour, excluding "Not stated".

    Only the export is read, so losing just the last links of a graph cannot be detected.
    """
    endpoints = "stack(2, source_id, source, target_id, target) AS (node_id, label)"
    endpoints = links.selectExpr(*GRAPH_KEYS, endpoints).distinct()
    unmatched_endpoints = endpoints.join(nodes, endpoints.columns, "left_anti")
    branches = nodes.filter((F.col("level") == 1) & (F.col("label") != NOT_STATED))
    uncoloured_branches = branches.join(colours, [*GRAPH_KEYS, "label"], "left_anti")
    metrics = [
        _audit_id_sequence(nodes, "node_id", "n_nodes"),
        _audit_id_sequence(links, "link_idx", "n_links"),
        _aggregate_by_graph(
            colours, "count(*) AS n_colours", _duplicate_count_sql("label")
        ),
        _aggregate_by_graph(unmatched_endpoints, "count(*) AS n_unknown_ends"),
        _aggregate_by_graph(uncoloured_branches, "count(*) AS n_uncoloured"),
    ]
    return (
        union_all(metrics, fill_missing=True)
        .groupBy(*GRAPH_KEYS)
        .agg(
            *(
                total(name).alias(name)
                for name in (*_SIZE_COLUMNS, *_ERROR_COUNT_COLUMNS)
            )
        )
        .withColumn("is_whole", F.greatest(*_ERROR_COUNT_COLUMNS) == 0)
    )


def _aggregate_by_graph(df: DataFrame, *aggregates: str) -> DataFrame:
    return df.groupBy(*GRAPH_KEYS).agg(*map(F.expr, aggregates))


def _duplicate_count_sql(key: str) -> str:
    return f"count(*) - count(DISTINCT {key}) AS n_repeated"


def _audit_id_sequence(df: DataFrame, id_col: str, count_alias: str) -> DataFrame:
    """Count rows (as ``count_alias``), duplicate ids and missing ids, shuffling ids as bitmaps."""
    bitmap_stats = df.groupBy(
        *GRAPH_KEYS, F.expr(f"shiftright({id_col}, 6) AS word")
    ).agg(
        F.count("*").alias("n_rows"),
        F.max(id_col).alias("highest"),
        F.expr(f"bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))) AS n_distinct"),
    )
    return _aggregate_by_graph(
        bitmap_stats,
        f"sum(n_rows) AS {count_alias}",
        "sum(n_rows - coalesce(n_distinct, 0)) AS n_repeated",
        "max(highest) + 1 - sum(n_distinct) AS n_skipped",
    )
