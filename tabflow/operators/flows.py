"""Build flow graphs from category paths and reconcile their weighted edges against the facts.

A *graph* is one release of one dataset. Nodes are keyed by label, so equal labels under different
parents share a node. Only :func:`sum_paths` processes every fact; later steps use its aggregates.
String and fractional values stay split into limbs until their final sum; see :mod:`.amounts`.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import PROVINCE, Dataset
from tabflow.errors import MissingYearsError, ReconciliationError
from tabflow.functions.counts import is_close, total
from tabflow.functions.display import PALETTE, palette_colour
from tabflow.functions.labels import NOT_STATED, is_not_stated, normalise
from tabflow.operators.amounts import (
    limb_key,
    split_amounts,
    union_amounts,
    sum_amounts,
)
from tabflow.operators.dealing import repartition_by_keys
from tabflow.operators.groups import number_rows
from tabflow.operators.stacking import union_datasets
from tabflow.operators.summary import filter_detail_rows
from tabflow.runtime import materialise_lookup, materialise_with_metrics
from tabflow.settings import MAX_GROUP_ROWS

GRAPH_KEYS = ["release_id", "root"]
EDGE_KEYS = ["level", PROVINCE, "year", "source", "target"]

_LINK_ORDER = ("year", PROVINCE, "source_id", "target_id", "level")
_YEAR_COLUMN_PATTERN = re.compile(r"y?([0-9]{4})")


def ensure_long_format(facts: DataFrame) -> DataFrame:
    """Unpivot year columns into ``year`` and ``value``, unless the table already has both.

    Year columns are named like ``2015`` or ``y2015``. Their values are cast to strings.
    """
    columns = facts.columns
    if {"year", "value"} <= set(columns):
        return facts
    year_matches = [
        match for match in map(_YEAR_COLUMN_PATTERN.fullmatch, columns) if match
    ]
    if not year_matches:
        raise MissingYearsError(
            f"Expected 'year' and 'value', or columns such as 'y2015'; found {columns}"
        )
    stack_args = ", ".join(
        f"{int(match[1])}, CAST(`{match[0]}` AS STRING)" for match in year_matches
    )
    replaced_cols = {"year", "value", *(match[0] for match in year_matches)}
    return facts.selectExpr(
        *(f"`{name}`" for name in columns if name not in replaced_cols),
        f"stack({len(year_matches)}, {stack_args}) AS (year, value)",
    )


def clean_paths(facts: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace a dataset's label columns with its ``root``, a normalised province and a ``path``.

    ``path`` starts with the root and contains null where a branch ends or a label is missing.
    ``category`` keeps the published first level, even where the path replaces it with "not stated".
    """
    cleaned = facts.withColumns({name: normalise(name) for name in dataset.labels})
    province, category, *subcategories = map(F.col, dataset.labels)
    branch = category
    if dataset.default_province:
        province = F.coalesce(province, F.lit(dataset.default_province))
    else:
        branch = F.when(is_not_stated(province), NOT_STATED).otherwise(category)
    root = F.lit(dataset.root)
    path = F.array(root, branch, *subcategories)
    return cleaned.withColumns(
        {"root": root, PROVINCE: province, "category": category, "path": path}
    ).drop(*dataset.levels)


def sum_paths(
    facts: DataFrame, dataset: Dataset, *, drop_totals: bool = True
) -> DataFrame:
    """Sum long or wide facts per graph, province, year and path.

    ``flows`` flags groups with any non-zero fact, since their sum may still be zero. Labels are
    normalised after aggregation, once per path instead of per fact, so duplicate paths are possible.
    """
    facts = ensure_long_format(facts)
    if drop_totals and "total_flag" in facts.columns:
        facts = filter_detail_rows(facts)
    keys = ["release_id", *dataset.labels, "year"]
    amounts = split_amounts(facts.select(*keys, "value"))
    sums = amounts.groupBy(*keys, *limb_key(amounts)).agg(
        total().alias("value"), F.expr("count_if(value != 0) > 0 AS flows")
    )
    return clean_paths(sums, dataset)


def sum_edges(paths: DataFrame) -> DataFrame:
    """Sum ``value`` per edge, dropping edges with a null source, target, province or year."""
    return sum_amounts(_explode_paths(paths), [*GRAPH_KEYS, *EDGE_KEYS])


def _explode_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.selectExpr("*", "posexplode_outer(path) AS (level, target)")
        .withColumn("source", F.expr("get(path, level - 1)"))
        .dropna(subset=[PROVINCE, "year", "source", "target"])
    )


def reconcile(paths: DataFrame, edges: DataFrame, *, strict: bool = False) -> DataFrame:
    """Compare path totals with edge totals per graph, level and label.

    Level 0 compares all paths with all edges out of the root. A gap means that facts were lost to
    a missing province or label. With ``strict``, any mismatch raises :class:`ReconciliationError`.
    """
    node_keys = [*GRAPH_KEYS, "level", "label"]
    fact_values = paths.selectExpr("*", "posexplode(path) AS (level, label)")
    fact_values = (
        sum_amounts(fact_values, node_keys) if limb_key(fact_values) else fact_values
    )
    fact_values = fact_values.selectExpr(
        *node_keys, "value AS fact_value", "0 AS edge_value"
    )
    edge_values = edges.selectExpr(
        *GRAPH_KEYS,
        "stack(2, level, target, 0, IF(level = 1, source, NULL)) AS (level, label)",
        "0 AS fact_value",
        "value AS edge_value",
    )
    report = (
        fact_values.unionByName(edge_values)
        .filter("label IS NOT NULL")
        .groupBy(*node_keys)
        .agg(
            total("fact_value").alias("fact_value"),
            total("edge_value").alias("edge_value"),
        )
        .withColumns(
            {
                "gap": F.expr("fact_value - edge_value"),
                "ok": is_close(F.col("fact_value"), F.col("edge_value")),
            }
        )
    )
    if strict:
        require_reconciled(report)
    return report


def require_reconciled(report: DataFrame) -> None:
    """Raise :class:`ReconciliationError`, listing the mismatches, if a report has any."""
    ReconciliationError.raise_for(
        report.filter("NOT ok"), "totals differ between facts and edges"
    )


def rank_colours(
    totals: DataFrame, palette: Sequence[str] = PALETTE, at_most: int | None = None
) -> DataFrame:
    """Add ``colour_rank`` and ``colour`` to each graph's labels, by descending ``total_value``."""
    order_by = [F.desc("total_value"), "label"]
    ranked = number_rows(totals, GRAPH_KEYS, order_by, "colour_rank", at_most=at_most)
    return ranked.withColumn("colour", palette_colour(F.col("colour_rank"), palette))


class FlowGraphs:
    """Flow graphs for every release in the given fact tables. Paths are summed once, on creation.

    Subtotal rows would cause double counting, so they are dropped unless ``drop_totals`` is false.
    """

    def __init__(
        self, tables: Mapping[Dataset, DataFrame], *, drop_totals: bool = True
    ):
        self._tables = tables
        paths = union_amounts(
            sum_paths(facts, dataset, drop_totals=drop_totals)
            for dataset, facts in tables.items()
        )
        # The number of labels on a graph's paths bounds its node, edge and colour counts. The total
        # is collected while materialising; count per graph only if that total exceeds the limit.
        self._paths, (n_labels,) = materialise_with_metrics(
            paths, "coalesce(sum(size(path)), 0)"
        )
        self._n_labels = self._n_labels_in_all = n_labels
        self._large = None
        max_group_rows = MAX_GROUP_ROWS.get(paths.sparkSession)
        if n_labels > max_group_rows:
            sizes = self._paths.groupBy(*GRAPH_KEYS).agg(
                F.expr("sum(size(path)) AS n_labels")
            )
            sizes, (self._n_labels,) = materialise_with_metrics(sizes, "max(n_labels)")
            if self._n_labels > max_group_rows:
                self._large = materialise_lookup(
                    sizes.filter(f"n_labels > {max_group_rows}").select(*GRAPH_KEYS)
                )
        self._flowing = self._paths.filter("flows")

    def _by_size(
        self, small_graph_fn: Callable, large_graph_fn: Callable, *dfs: DataFrame
    ) -> DataFrame:
        """Transform graphs that fit in one task separately from larger ones; union the results."""
        if self._large is None:
            return small_graph_fn(*dfs)
        small_dfs = (df.join(self._large, GRAPH_KEYS, "left_anti") for df in dfs)
        large_dfs = (df.join(self._large, GRAPH_KEYS, "left_semi") for df in dfs)
        return small_graph_fn(*small_dfs).unionByName(large_graph_fn(*large_dfs))

    def edges(self) -> DataFrame:
        """Return one row per graph, level, province, year, source and target."""

        def sum_small_graph_edges(paths: DataFrame) -> DataFrame:
            # Repartition before exploding, so each path is shuffled once rather than once per edge.
            return sum_edges(
                repartition_by_keys(paths, GRAPH_KEYS, self._n_labels_in_all)
            )

        return self._by_size(sum_small_graph_edges, sum_edges, self._flowing)

    def reconcile(self, edges: DataFrame, *, strict: bool = False) -> DataFrame:
        """Check ``edges`` against the facts; see :func:`reconcile`."""
        return reconcile(self._flowing, edges, strict=strict)

    def truncation_loss(self) -> DataFrame:
        """Compute the amount lost per graph and level by truncating link values to integers.

        Reconciliation runs before truncation, so even a reconciled graph can display less than
        its fact total. Of the level's ``n_edges``, ``n_cut`` have a fractional part within 15
        decimal places. ``lost`` is the level's ``exact_value`` minus its ``shown_value``.
        ``exact_value`` is summed from the original amounts before being cast to double.
        """
        level_keys = [*GRAPH_KEYS, "level"]
        edges = self.edges().withColumn("whole", F.col("value").cast("bigint"))
        truncated_totals = edges.groupBy(*level_keys).agg(
            F.count("*").alias("n_edges"),
            F.expr("count_if(value != whole) AS n_cut"),
            F.sum("whole").alias("shown_value"),
        )
        return truncated_totals.join(
            sum_amounts(_explode_paths(self._flowing), level_keys), level_keys
        ).selectExpr(
            *truncated_totals.columns,
            "double(value) AS exact_value",
            "double(value - shown_value) AS lost",
        )

    def nodes(self) -> DataFrame:
        """Return the root and each level's labels, numbered from 0 by level and then label."""
        roots = union_datasets(
            self._tables,
            lambda facts, dataset: facts.selectExpr(
                "release_id", f"'{dataset.root}' AS root"
            ),
        )
        roots = roots.distinct().selectExpr("*", "0 AS level", "root AS label")
        labels = self._flowing.selectExpr(
            *GRAPH_KEYS, "posexplode(path) AS (level, label)"
        )
        nodes = labels.filter("label IS NOT NULL").unionByName(roots).distinct()
        return number_rows(
            nodes, GRAPH_KEYS, ["level", "label"], "node_id", at_most=self._n_labels
        )

    def colours(self, palette: Sequence[str] = PALETTE) -> DataFrame:
        """Colour top-level categories by graph-wide rank, so colours are stable across slices."""
        totals = sum_amounts(
            self._paths.filter("category IS NOT NULL"), [*GRAPH_KEYS, "category"]
        )
        totals = totals.selectExpr(
            *GRAPH_KEYS, "category AS label", "bigint(value) AS total_value"
        )
        return rank_colours(totals, palette, self._n_labels)

    def links(self, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        """Format ``edges`` as chart links: integer values, string years and a deterministic order.

        The order determines which of several parents a chart treats as first or last. A label that
        appears on several levels uses its highest node id.
        """
        links = self._by_size(
            self._link_whole_graphs, self._link_large_graphs, edges, nodes
        )
        return links.selectExpr(
            *GRAPH_KEYS,
            "link_idx",
            "source_id",
            "target_id",
            "source",
            "target",
            "CAST(value AS BIGINT) AS value",
            PROVINCE,
            "CAST(year AS STRING) AS year",
            "level",
        )

    def _link_whole_graphs(self, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        """Union nodes with edges to resolve both endpoint ids and the link order in one shuffle."""
        node_ids = nodes.selectExpr(
            *GRAPH_KEYS, "label AS source", "label AS target", "node_id"
        )
        # Sorting makes equal labels adjacent, so the shuffle data compresses much better.
        edges = edges.sortWithinPartitions(
            *GRAPH_KEYS, "source", "target", PROVINCE, "year"
        )
        combined = edges.unionByName(node_ids, allowMissingColumns=True).dropna(
            subset=GRAPH_KEYS
        )
        combined = repartition_by_keys(combined, GRAPH_KEYS, self._n_labels_in_all)
        for endpoint in ("source", "target"):
            label_window = Window.partitionBy(*GRAPH_KEYS, endpoint)
            combined = combined.withColumn(
                f"{endpoint}_id", F.max("node_id").over(label_window)
            )
        links = combined.filter("node_id IS NULL").drop("node_id")
        link_idx = (
            F.row_number().over(Window.partitionBy(*GRAPH_KEYS).orderBy(*_LINK_ORDER))
            - 1
        )
        links = links.dropna(subset=["source_id", "target_id"])
        return links.withColumn("link_idx", link_idx.cast("bigint"))

    def _link_large_graphs(self, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        node_ids = materialise_lookup(
            nodes.groupBy(*GRAPH_KEYS, "label").agg(F.max("node_id").alias("id"))
        )
        for endpoint in ("source", "target"):
            endpoint_ids = node_ids.withColumnsRenamed(
                {"label": endpoint, "id": f"{endpoint}_id"}
            )
            edges = edges.join(endpoint_ids, [*GRAPH_KEYS, endpoint])
        return number_rows(
            edges,
            GRAPH_KEYS,
            _LINK_ORDER,
            "link_idx",
            data_type="bigint",
            at_most=self._n_labels,
        )
