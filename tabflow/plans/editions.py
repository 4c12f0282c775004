"""Rebuild the fact files, summary and charts from workbooks and publish them as one edition."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS_BY_NAME, CHARTED_DATASETS, DATASETS
from tabflow.functions.counts import total
from tabflow.operators.flows import GRAPH_KEYS, require_reconciled
from tabflow.operators.stacking import union_all
from tabflow.plans.extract import extract_grid
from tabflow.plans.flows import (
    COLOUR_EXPORT_SCHEMA,
    LINK_EXPORT_SCHEMA,
    NODE_EXPORT_SCHEMA,
    ValidatedFlows,
)
from tabflow.plans.summary import SUMMARY_COLUMNS, summarise
from tabflow.plans.workbooks import decode_latest_workbooks, validate_workbooks
from tabflow.sources.decoding import DOWNLOAD_KEYS
from tabflow.sources.filesystem import Location
from tabflow.sources.formats import read_csv, read_json, write_csv
from tabflow.sources.quarantine import get_quarantine_path
from tabflow.sources.release_files import read_release_files
from tabflow.sources.replacement import replacing
from tabflow.sources.tables import get_fact_csv_path, build_schema
from tabflow.sources.workbooks import DecodedWorkbooks

CURRENT = "current"

_DOWNLOAD_STATUS_COLUMNS = (*DOWNLOAD_KEYS, "workbook_id", "status")
_CHART_METRICS = ("n_nodes", "n_links", "n_colours", "root_value")


class Edition:
    """Reader for the plain CSV and JSON files of the edition stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder

    def downloads(self) -> DataFrame:
        """Return the latest readable ``workbook_id`` and its load status per release and dataset.

        ``status`` is ``loaded``, ``rejected``, ``no_sheet``, or ``unreadable`` if none was readable.
        """
        return read_csv(
            self._spark,
            f"{self.folder}/downloads.csv",
            build_schema(_DOWNLOAD_STATUS_COLUMNS),
        )

    def facts(self) -> dict[str, DataFrame]:
        """Return the existing fact tables, keyed by dataset name."""
        paths = {
            dataset: get_fact_csv_path(self.folder, dataset) for dataset in DATASETS
        }
        return {
            dataset.name: read_release_files(
                self._spark, path, build_schema(dataset.columns)
            )
            for dataset, path in paths.items()
            if Location(self._spark, path).exists()
        }

    def summary(self) -> DataFrame:
        """Return the totals per release, dataset and year."""
        return read_csv(
            self._spark, f"{self.folder}/summary.csv", build_schema(SUMMARY_COLUMNS)
        )

    def contents(self) -> DataFrame:
        """Return :meth:`downloads` joined with metrics from the edition's other files.

        Each download gets ``fact_rows`` and ``summary_value``. Those with a chart also get node, link
        and colour counts, and ``root_value``, the outflow of the root node.
        """
        metric_dfs = [
            self.summary().selectExpr(
                "release_id", "stream AS dataset", "value AS summary_value"
            ),
            self._chart_part("nodes", NODE_EXPORT_SCHEMA, "1L AS n_nodes"),
            self._chart_part("colours", COLOUR_EXPORT_SCHEMA, "1L AS n_colours"),
            self._chart_part(
                *("links", f"{LINK_EXPORT_SCHEMA}, level int"),
                *("1L AS n_links", "IF(level = 1, value, 0) AS root_value"),
            ),
            self.downloads().selectExpr(*DOWNLOAD_KEYS, "0L AS fact_rows"),
        ]
        for name, facts in self.facts().items():
            metric_dfs += [
                facts.selectExpr(
                    "release_id", f"'{name}' AS dataset", "1L AS fact_rows"
                )
            ]
        has_chart = F.count("n_nodes") > 0
        aggregates = (
            *(total(name).alias(name) for name in ("fact_rows", "summary_value")),
            *(F.when(has_chart, total(name)).alias(name) for name in _CHART_METRICS),
        )
        download_metrics = (
            union_all(metric_dfs, fill_missing=True)
            .groupBy(*DOWNLOAD_KEYS)
            .agg(*aggregates)
        )
        return self.downloads().join(download_metrics, DOWNLOAD_KEYS)

    def _chart_part(self, name: str, schema: str, *metric_exprs: str) -> DataFrame:
        root_to_dataset_sql = ", ".join(
            f"'{dataset.root}', '{dataset.name}'" for dataset in CHARTED_DATASETS
        )
        records = read_json(self._spark, f"{self.folder}/{name}.json", schema)
        return records.selectExpr(
            "release_id", f"map({root_to_dataset_sql})[root] AS dataset", *metric_exprs
        )


def publish_edition(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    manifest: DataFrame | None = None,
    strict: bool = False,
    review: Callable[[str, Edition], None] = lambda step, staged_edition: None,
) -> Edition:
    """Build a full edition from the workbooks in ``source`` and publish it to ``<output>/current``.

    The edition contains each release's fact files in the published layout, ``summary.csv``, the valid
    graphs with at least one edge, ``downloads.csv``, the load report and the quarantined records. The
    directory is replaced as a unit, so no stale files remain. A failed or interrupted run leaves the
    published output unchanged and is safe to retry.

    ``review`` is called with the staged edition after the ``facts``, ``summary`` and ``charts`` steps,
    and can abort the run by raising. With ``strict``, a rejected sheet or a graph that fails
    reconciliation also aborts it. For ``manifest``, see :func:`tabflow.plans.workbooks.extract_folder`.
    """
    with replacing(spark, output) as staging_dir:
        folder = f"{staging_dir}/{CURRENT}"
        edition = Edition(spark, folder)

        workbooks = decode_latest_workbooks(spark, source, folder, manifest=manifest)
        grid = validate_workbooks(workbooks, folder)
        tables = extract_grid(grid, folder, strict=strict, published=True)
        write_csv(_get_download_statuses(workbooks, folder), f"{folder}/downloads.csv")
        review("facts", edition)

        summarise(spark, tables, folder)
        review("summary", edition)

        flows = ValidatedFlows(
            {dataset: tables[dataset] for dataset in CHARTED_DATASETS}
        )
        if strict:
            require_reconciled(flows.mismatches)
        flows.export(folder, only=flows.edges().select(*GRAPH_KEYS).distinct())
        review("charts", edition)
    return Edition(spark, f"{output}/{CURRENT}")


def _get_download_statuses(workbooks: DecodedWorkbooks, folder: str) -> DataFrame:
    decode_results = (
        workbooks.verdicts()
        .dropna(subset=DOWNLOAD_KEYS)
        .filter(F.col("dataset").isin(*DATASETS_BY_NAME))
    )
    readable_workbook = F.expr(
        "IF(status != 'unreadable', struct(workbook_id, status), NULL)"
    )
    schema = build_schema([*DOWNLOAD_KEYS, "reason"])
    rejected_sheets = read_json(
        decode_results.sparkSession, get_quarantine_path(folder, "sheets"), schema
    )
    status_sql = """CASE WHEN chosen IS NULL THEN 'unreadable'
                     WHEN chosen.status != 'ok' THEN chosen.status
                     WHEN reason IS NOT NULL THEN 'rejected'
                     ELSE 'loaded' END AS status"""
    return (
        decode_results.groupBy(*DOWNLOAD_KEYS)
        .agg(F.max(readable_workbook).alias("chosen"))
        .join(rejected_sheets, DOWNLOAD_KEYS, "left")
        .selectExpr(*DOWNLOAD_KEYS, "chosen.workbook_id", status_sql)
    )
