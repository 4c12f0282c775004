"""Aggregate a chart's links into slices by province and year, including "all" rollups.

Internally, a slice is keyed by :data:`SLICE_KEYS`, whose columns are never null: "all" is stored as
an empty string and distinguished from a real one by the ``scope`` bitmask. This lets equi-joins and
aggregations share shuffles. :func:`present` converts "all" to null in the output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import PROVINCE
from tabflow.operators.flows import GRAPH_KEYS
from tabflow.operators.groups import number_rows
from tabflow.runtime import materialise_lookup

ALL = "ALL"
FACETS = (PROVINCE, "year")
SLICE_KEYS = [*GRAPH_KEYS, "scope", *FACETS]
NODE_KEYS = [*SLICE_KEYS, "label"]

_SCOPE_BITS = {PROVINCE: 2, "year": 1}

# Entries per bitmask, and slices of one chart per salt bucket when joining to its entries.
_PAGE_SIZE = 62
_SLICES_PER_SALT = 500


@dataclass(frozen=True)
class Selection:
    """A chart's province and year filters. :data:`ALL` matches every link."""

    province: str = ALL
    year: str = ALL

    @property
    def chosen(self) -> dict[str, str]:
        """The active filters, as a mapping from facet to value."""
        values = zip(FACETS, (self.province, self.year))
        return {facet: str(value) for facet, value in values if value != ALL}


def sum_slice_edges(links: DataFrame, selection: Selection | None = None) -> DataFrame:
    """Sum link values by slice, source and target, for one ``selection`` or for every slice.

    ``first_link`` is an edge's minimum ``link_idx`` and is the sort key for edges within a slice.
    """
    if selection is None:
        facet_sets = [FACETS, FACETS[:1], FACETS[1:], ()]
    else:
        facet_sets = [tuple(selection.chosen)]
        for facet, value in selection.chosen.items():
            links = links.filter(F.col(facet) == value)
    edge_keys = [*GRAPH_KEYS, "source", "target"]
    scope_sql = " + ".join(
        f"{bit} * grouping({facet})" for facet, bit in _SCOPE_BITS.items()
    )
    return (
        links.groupingSets(
            [[*edge_keys, *facets] for facets in facet_sets], *edge_keys, *FACETS
        )
        .agg(
            F.expr(f"{scope_sql} AS scope"),
            F.sum("value").alias("value"),
            F.count("*").alias("n_links"),
            F.min("link_idx").alias("first_link"),
        )
        .fillna("", list(FACETS))
    )


def present(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the graph keys, province and year (null for "all"), followed by ``columns``."""
    facet_columns = (
        F.expr(f"IF(scope & {bit} = 0, {facet}, NULL) AS {facet}")
        for facet, bit in _SCOPE_BITS.items()
    )
    return df.select(*GRAPH_KEYS, *facet_columns, *columns)


def select_edges(links: DataFrame, selection: Selection) -> DataFrame:
    """Return each chart's edges for one selection, with their ``position`` in edge order."""
    edges = number_rows(
        sum_slice_edges(links, selection), GRAPH_KEYS, ["first_link"], "position"
    )
    return edges.select(*GRAPH_KEYS, "source", "target", "value", "position")


def get_facet_values(links: DataFrame) -> DataFrame:
    """Return each chart's distinct provinces and years, with their filter menu ``position``."""
    combinations = links.select(*GRAPH_KEYS, *FACETS).distinct()
    values = combinations.unpivot(
        GRAPH_KEYS, list(FACETS), "facet", "facet_value"
    ).distinct()
    return number_rows(values, [*GRAPH_KEYS, "facet"], ["facet_value"], "position")


def build_slice_nodes(edges: DataFrame) -> DataFrame:
    """Aggregate each node's incident edges into node attributes. Spark prunes unused columns.

    ``value`` is a node's ``outflow`` if it has an outgoing edge, otherwise its ``inflow``. Flow that
    ends at an internal node is therefore excluded, and sibling shares can sum to less than 100.
    """
    endpoints = edges.selectExpr(
        *SLICE_KEYS,
        "value AS flow",
        "first_link",
        "stack(2, source, target, false, target, source, true) AS (label, neighbour, incoming)",
    )
    aggregates = (
        "sum(flow) FILTER (WHERE incoming) AS inflow",
        "sum(flow) FILTER (WHERE NOT incoming) AS outflow",
        "min_by(neighbour, first_link) FILTER (WHERE incoming) AS first_parent",
        "max_by(neighbour, first_link) FILTER (WHERE incoming) AS last_parent",
        "sort_array(collect_list(neighbour) FILTER (WHERE NOT incoming)) AS children",
    )
    nodes = endpoints.groupBy(*NODE_KEYS).agg(*map(F.expr, aggregates))
    return nodes.withColumn("value", F.coalesce("outflow", "inflow"))


def find_missing_entries(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the chart entries missing from each slice, numbered by ``position`` within the slice.

    Args:
        entries: One row per chart and ``label``, with its zero-based ``rank`` in the chart.
        nodes: One row per slice and ``label``, with a boolean ``present`` flag.

    The result can be much larger than either input, so it is never shuffled or sorted. Instead, each
    slice gets one bitmask of present entries per page of ranks. A missing entry's position is its
    rank minus the number of set bits before it.
    """
    slices = nodes.select(*SLICE_KEYS).distinct()
    chart_stats = materialise_lookup(
        slices.groupBy(*GRAPH_KEYS)
        .agg(F.ceil(F.count("*") / _SLICES_PER_SALT).alias("n_salts"))
        .join(
            entries.groupBy(*GRAPH_KEYS).agg(F.max("rank").alias("last_rank")),
            GRAPH_KEYS,
        )
    )
    entries = entries.selectExpr(
        "*",
        f"rank DIV {_PAGE_SIZE} AS page",
        f"shiftleft(1L, rank % {_PAGE_SIZE}) AS bit",
    )

    empty_pages = slices.join(chart_stats, GRAPH_KEYS).selectExpr(
        *SLICE_KEYS,
        f"explode(sequence(0, last_rank DIV {_PAGE_SIZE})) AS page",
        "0L AS bit",
        f"pmod(xxhash64({', '.join(SLICE_KEYS)}), n_salts) AS salt",
    )
    set_bits = (
        nodes.filter("present")
        .join(entries, [*GRAPH_KEYS, "label"])
        .select(*SLICE_KEYS, "page", "bit")
    )
    running_count = F.sum(F.bit_count("mask")).over(
        Window.partitionBy(*SLICE_KEYS).orderBy("page")
    )
    pages = (
        empty_pages.unionByName(set_bits, allowMissingColumns=True)
        .groupBy(*SLICE_KEYS, "page")
        .agg(F.bit_or("bit").alias("mask"), F.max("salt").alias("salt"))
        .withColumn("on_earlier_pages", running_count - F.bit_count("mask"))
    )
    salts = F.expr("explode(sequence(0, n_salts - 1))")
    position = F.expr("int(rank - on_earlier_pages - bit_count(mask & (bit - 1)))")
    return (
        pages.join(
            entries.join(chart_stats, GRAPH_KEYS).withColumn("salt", salts),
            [*GRAPH_KEYS, "page", "salt"],
        )
        .filter("mask & bit = 0")
        .withColumn("position", position)
    )
