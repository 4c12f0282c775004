"""Jobs that process a directory of downloaded workbooks.

Each job records unusable files in ``quarantine/workbooks.json`` and continues with the rest.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import CHARTED_DATASETS, DATASETS, Dataset
from tabflow.errors import RejectedSheetError
from tabflow.operators.layout import SHEET_KEYS
from tabflow.plans.extract import extract_grid
from tabflow.plans.flows import export_flows
from tabflow.plans.summary import summarise
from tabflow.runtime import materialise, run_concurrently
from tabflow.sources.decoding import TabChoice
from tabflow.sources.downloads import WORKBOOKS
from tabflow.sources.filesystem import Location
from tabflow.sources.folders import find_files, list_files
from tabflow.sources.formats import read_back_parquet, read_csv, write_parquet
from tabflow.sources.quarantine import quarantine
from tabflow.sources.release_files import read_release_files
from tabflow.sources.replacement import replacing
from tabflow.sources.tables import (
    DEFAULT_RELEASE_ID,
    get_fact_csv_path,
    read_csv_table,
    build_schema,
)
from tabflow.sources.workbooks import DATA_TABS, ALL_TABS, DecodedWorkbooks

MANIFEST_COLUMNS = ("path", *WORKBOOKS.keys)


def ingest_folder(
    spark: SparkSession, source: str, output: str, tabs: TabChoice = ALL_TABS
) -> DataFrame:
    """Decode the workbooks in ``source`` into ``grid.parquet`` under ``output``, and return it."""
    workbooks = DecodedWorkbooks(WORKBOOKS.find(spark, source), tabs)
    grid = workbooks.grid()
    with replacing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            partial(write_parquet, grid, f"{staging_dir}/grid.parquet"),
            partial(quarantine, workbooks.failures(), staging_dir, "workbooks"),
        )
    return read_back_parquet(grid, f"{output}/grid.parquet")


def extract_folder(
    spark: SparkSession,
    source: str,
    output: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    manifest: DataFrame | None = None,
    tabs: TabChoice = DATA_TABS,
    trim: bool = True,
    strict: bool = False,
    published: bool = False,
) -> dict[Dataset, DataFrame]:
    """Extract the latest readable download of each release and dataset; see :func:`extract_grid`.

    Files may have any name if a ``manifest`` maps each ``path`` under ``source`` to its
    ``release_id``, ``dataset`` and ``workbook_id``. Missing and unlisted files are then skipped
    with a warning and recorded in ``quarantine/downloads.json``.
    """
    with replacing(spark, output) as staging_dir:
        workbooks = decode_latest_workbooks(
            spark, source, staging_dir, datasets, manifest=manifest, tabs=tabs
        )
        grid = validate_workbooks(workbooks, staging_dir)
        return extract_grid(
            grid, staging_dir, datasets, trim=trim, strict=strict, published=published
        )


def decode_latest_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    manifest: DataFrame | None = None,
    tabs: TabChoice = DATA_TABS,
) -> DecodedWorkbooks:
    """Find and decode the latest readable downloads, as the first step of :func:`extract_folder`."""
    if manifest is None:
        listing = WORKBOOKS.find(spark, source)
    else:
        listing = list_files(spark, source).narrowed(
            partial(_resolve_manifest_files, manifest, output)
        )
    # Keep files with an unknown dataset so that they are reported.
    is_excluded = F.col("dataset").isin(
        [dataset.name for dataset in DATASETS if dataset not in datasets]
    )
    selected_files = listing.narrowed(
        lambda files: files.filter(~is_excluded.eqNullSafe(True))
    )
    return DecodedWorkbooks(selected_files, tabs, latest_only=True)


def validate_workbooks(workbooks: DecodedWorkbooks, output: str) -> DataFrame:
    """Return the grid of the readable tabs, and quarantine failed files under ``output``."""
    failures = workbooks.failures()
    grid, _ = run_concurrently(
        failures.sparkSession,
        workbooks.sheets,
        partial(quarantine, failures, output, "workbooks"),
    )
    return grid.select(*SHEET_KEYS, "row_idx", "cells")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest for :func:`extract_folder`: CSV if the path ends in ``.csv``, else Parquet."""
    if path.endswith(".csv"):
        return read_csv_table(spark, path).select(*MANIFEST_COLUMNS)
    return spark.read.schema(build_schema(MANIFEST_COLUMNS)).parquet(path)


def publish_downloads(
    spark: SparkSession, source: str, manifest: DataFrame, output: str
) -> dict[Dataset, DataFrame]:
    """Extract the workbooks in ``manifest`` to per-release fact CSV files in the published layout.

    Workbooks may have any file name. Returns the tables as read back from the written files.
    """
    tables = extract_folder(spark, source, output, manifest=manifest, published=True)
    empty_tables = {dataset: facts.limit(0) for dataset, facts in tables.items()}
    return empty_tables | _read_written_tables(tables, output, read_release_files)


def extract_workbook(
    spark: SparkSession,
    path: str,
    output: str,
    dataset: Dataset,
    *,
    tabs: TabChoice = DATA_TABS,
    trim: bool = True,
    published: bool = False,
) -> DataFrame:
    """Extract one workbook with any file name as a standalone release; raise if it is unusable."""
    key_exprs = (
        f"{DEFAULT_RELEASE_ID}L AS release_id",
        f"'{dataset.name}' AS dataset",
        "0L AS workbook_id",
    )
    listing = find_files(spark, path, WORKBOOKS.extension)
    download = listing.narrowed(
        lambda files: files.selectExpr("path AS file", *key_exprs, "*")
    )
    workbook = DecodedWorkbooks(download, tabs)
    decode_result = workbook.verdicts().first()
    if decode_result is None or decode_result.status != "ok":
        raise RejectedSheetError(
            f"{path}: {decode_result.reason if decode_result else 'there is no file'}"
        )
    options = {"trim": trim, "strict": True, "published": published}
    with replacing(spark, output) as staging_dir:
        return extract_grid(
            validate_workbooks(workbook, staging_dir), staging_dir, [dataset], **options
        )[dataset]


def summarise_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Extract workbooks to the six fact CSV tables and ``summary.csv``, all under ``output``.

    The summary is computed from the written tables, so it matches what downstream readers see.
    """
    with replacing(spark, output) as staging_dir:
        return summarise(
            spark,
            _read_written_tables(
                extract_folder(spark, source, staging_dir), staging_dir
            ),
            staging_dir,
        )


def export_folder_flows(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Extract the five charted fact tables and export their graphs; see :func:`export_flows`."""
    with replacing(spark, output) as staging_dir:
        return export_flows(
            extract_folder(spark, source, staging_dir, CHARTED_DATASETS), staging_dir
        )


def _read_written_tables(
    tables: dict[Dataset, DataFrame],
    output: str,
    reader: Callable[..., DataFrame] = read_csv,
) -> dict[Dataset, DataFrame]:
    return {
        dataset: reader(
            facts.sparkSession, get_fact_csv_path(output, dataset), facts.schema
        )
        for dataset, facts in tables.items()
        if Location(facts.sparkSession, get_fact_csv_path(output, dataset)).exists()
    }


def _resolve_manifest_files(
    manifest: DataFrame, output: str, found: DataFrame
) -> DataFrame:
    manifest_entries = (
        manifest.select(*MANIFEST_COLUMNS)
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    reason_expr = f"""CASE
        WHEN is_listed IS NULL THEN 'the file is not in the manifest'
        WHEN uri IS NULL THEN 'the listed file is missing'
        WHEN {" OR ".join(f"{key} IS NULL" for key in WORKBOOKS.keys)}
            THEN 'the manifest does not say what the file is' END"""
    files = materialise(
        found.join(manifest_entries, "path", "full").withColumn(
            "reason", F.expr(reason_expr)
        )
    )
    quarantine(
        files.filter("reason IS NOT NULL").select(*MANIFEST_COLUMNS, "reason"),
        output,
        "downloads",
    )
    return files.filter("reason IS NULL").withColumnRenamed("path", "file")
