"""Each publisher's current charts, updated incrementally as releases arrive.

Each batch exports its graphs as JSON to its own directory. A single commit to a small index table
then records the directory of each publisher's chart and the releases that have been processed.
Readers resolve paths through the index, so charts are replaced atomically.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import Dataset
from tabflow.functions.counts import total
from tabflow.operators.batches import ReleaseBatch, batch_pending_releases
from tabflow.operators.flows import GRAPH_KEYS
from tabflow.operators.joins import join_lookup
from tabflow.operators.releases import RELEASE_ORDER
from tabflow.plans.flows import (
    COLOUR_EXPORT_SCHEMA,
    LINK_EXPORT_SCHEMA,
    NODE_EXPORT_SCHEMA,
    ValidatedFlows,
)
from tabflow.plans.releases import LEDGER_SCHEMA
from tabflow.runtime import materialise
from tabflow.sources.formats import read_json
from tabflow.sources.snapshots import SnapshotTable

CHART_KEYS = ["publisher_id", "root"]

_INDEX_SCHEMA = """publisher_id bigint, root string,
    newest struct<published_at: timestamp, release_id: bigint>,
    held struct<published_at: timestamp, release_id: bigint, folder: string>"""


class PublishedCharts:
    """The charts stored under ``path``. Supports a single writer at a time.

    Stores the latest reconciled graph with at least one edge per publisher and root. A graph that
    fails reconciliation, has no edges or is older never replaces the current chart. Each batch's
    mismatches are written to its export directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._index = SnapshotTable(
            spark, f"{path}/index", _INDEX_SCHEMA, _get_latest_entries
        )

    def refresh(
        self,
        tables: Mapping[Dataset, DataFrame],
        releases: DataFrame,
        *,
        n_batches: int = 3,
        stop_after: int | None = None,
    ) -> None:
        """Build and publish the graphs of unprocessed releases, in arrival order."""
        for batch in batch_pending_releases(
            releases, self._index.ledger(LEDGER_SCHEMA), n_batches
        )[:stop_after]:
            self._publish(batch, tables)

    def nodes(self) -> DataFrame:
        """Return the nodes of the current charts, each with its ``publisher_id``."""
        return self._current("nodes", NODE_EXPORT_SCHEMA)

    def links(self) -> DataFrame:
        """Return the links of the current charts."""
        return self._current("links", f"{LINK_EXPORT_SCHEMA}, level int")

    def colours(self) -> DataFrame:
        """Return the colour maps of the current charts."""
        return self._current("colours", COLOUR_EXPORT_SCHEMA)

    def holdings(self) -> DataFrame:
        """Return the latest release with facts and any current chart's metrics, per publisher and root."""
        links_by_chart = self.links().groupBy(*CHART_KEYS, "release_id")
        chart_metrics = links_by_chart.agg(
            F.count("*").alias("n_links"),
            total(F.expr("IF(level = 1, value, 0)")).alias("root_value"),
        )
        latest_releases = self._index.read().selectExpr(
            *CHART_KEYS, "newest.release_id AS newest_release_id"
        )
        return latest_releases.join(chart_metrics, CHART_KEYS, "left")

    def _publish(
        self, batch: ReleaseBatch, tables: Mapping[Dataset, DataFrame]
    ) -> None:
        flows = ValidatedFlows(
            {dataset: batch.select(facts) for dataset, facts in tables.items()}
        )
        version = self._index.next_version
        export_dir = f"exports/{version}-{uuid.uuid4().hex[:8]}"

        reconciled_graphs = (
            flows.edges()
            .filter("reconciled")
            .select(*GRAPH_KEYS, "reconciled")
            .distinct()
        )
        graphs = flows.nodes.filter("level = 0").join(
            reconciled_graphs, GRAPH_KEYS, "left"
        )
        candidate_chart = F.struct(*RELEASE_ORDER, F.lit(export_dir).alias("folder"))
        changes = materialise(
            graphs.join(batch.releases, "release_id").select(
                *CHART_KEYS,
                F.struct(*RELEASE_ORDER).alias("newest"),
                F.when(F.col("reconciled"), candidate_chart).alias("held"),
            )
        )
        latest_charts = _get_latest_entries(self._index.read().unionByName(changes))
        latest_charts = latest_charts.filter(F.col("held.folder") == export_dir).select(
            "held.release_id", "root"
        )
        flows.export(f"{self._path}/{export_dir}", only=latest_charts)
        self._index.merge(version, changes, batch.releases.select("release_id"))

    def _current(self, export_name: str, schema: str) -> DataFrame:
        current_charts = (
            self._index.read().filter("held IS NOT NULL").select(*CHART_KEYS, "held.*")
        )
        export_dirs = current_charts.select("folder").distinct().collect()
        paths = [f"{self._path}/{row.folder}/{export_name}.json" for row in export_dirs]
        df = read_json(self._spark, paths, schema)
        return join_lookup(
            df,
            current_charts.select(*GRAPH_KEYS, "publisher_id"),
            GRAPH_KEYS,
            df.columns,
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*CHART_KEYS).agg(
        F.max("newest").alias("newest"), F.max("held").alias("held")
    )
