"""Jobs that extract fact tables from decoded sheets."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, Dataset
from tabflow.errors import RejectedSheetError
from tabflow.operators.batches import compute_batch_ranges
from tabflow.operators.layout import SHEET_KEYS
from tabflow.operators.sheets import Extraction, Sheets, filter_grid_by_datasets
from tabflow.plans.fact_store import FactStore
from tabflow.runtime import run_concurrently
from tabflow.sources.filesystem import Location
from tabflow.sources.formats import write_csv
from tabflow.sources.quarantine import quarantine
from tabflow.sources.release_files import write_release_files
from tabflow.sources.replacement import get_published_path, replacing
from tabflow.sources.tables import get_fact_csv_path, read_grid

logger = logging.getLogger(__name__)


def extract_sheets(
    spark: SparkSession,
    grid_path: str,
    output: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    trim: bool = True,
    strict: bool = False,
    published: bool = False,
) -> dict[Dataset, DataFrame]:
    """Run :func:`extract_grid` on the sheets of ``datasets`` in a stored grid table."""
    grid = filter_grid_by_datasets(read_grid(spark, grid_path), datasets)
    return extract_grid(
        grid, output, datasets, trim=trim, strict=strict, published=published
    )


def extract_grid(
    grid: DataFrame,
    output: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    trim: bool = True,
    strict: bool = False,
    published: bool = False,
) -> dict[Dataset, DataFrame]:
    """Extract every sheet of ``grid`` and return each dataset's facts.

    Writes the following to ``output``, replacing the previous output only after all writes complete:

    * ``facts_<dataset>.csv``: the facts, each with its source row and column;
    * ``load_report.csv``: per sheet, the periods found and row counts before and after reshaping;
    * ``quarantine/sheets.json``: the sheets with an invalid header, and the rejection reason.

    A dataset without a valid sheet is skipped with a warning. With ``trim=False``, rows below the
    grand total are kept. With ``strict``, a rejected sheet fails the job before any write.

    With ``published``, each table is partitioned into ``release_id=<id>`` directories, whose files
    contain exactly the dataset's published columns, without sheet positions.
    """
    spark = grid.sparkSession
    sheets = Sheets(grid, datasets)
    if strict:
        RejectedSheetError.raise_for(sheets.rejected(), "sheets were rejected")

    def write_facts(dataset: Dataset) -> DataFrame:
        facts = extraction.facts(dataset)
        path = get_fact_csv_path(staging_dir, dataset)
        facts = facts.select(*dataset.columns) if published else facts
        if dataset not in accepted_datasets:
            logger.warning("No usable %s sheet; skipping that dataset", dataset.name)
        # Overwrite a skipped dataset's existing table with an empty one so stale data is not served.
        if (
            dataset in accepted_datasets
            or Location(spark, get_published_path(path)).exists()
        ):
            (write_release_files if published else write_csv)(facts, path)
        return facts

    with replacing(spark, output) as staging_dir:
        extraction, accepted_datasets, _ = run_concurrently(
            spark,
            partial(Extraction, sheets, trim=trim),
            sheets.accepted_datasets,
            partial(quarantine, sheets.rejected(), staging_dir, "sheets"),
        )
        *tables, _ = run_concurrently(
            spark,
            *(partial(write_facts, dataset) for dataset in datasets),
            partial(_write_load_audit, extraction, f"{staging_dir}/load_report.csv"),
        )
    return dict(zip(datasets, tables))


def extract_in_batches(
    spark: SparkSession,
    grid_path: str,
    store_path: str,
    *,
    n_batches: int = 8,
    stop_after: int | None = None,
) -> FactStore:
    """Incrementally extract unprocessed sheets into the store, in up to ``n_batches`` batches.

    The job can be interrupted at any point, or limited to ``stop_after`` batches. A rerun resumes
    with the remaining sheets, and is a no-op if there are none.
    """
    grid = read_grid(spark, grid_path)
    store = FactStore(spark, store_path, SHEET_KEYS)
    pending = grid.join(store.ledger(), list(SHEET_KEYS), "left_anti")
    release_id = F.col("release_id")
    for first_id, last_id in compute_batch_ranges(pending, release_id, n_batches)[
        :stop_after
    ]:
        store.append(
            store.next_batch,
            Sheets(pending.filter(release_id.between(first_id, last_id))),
        )
        logger.info("Finished the sheets of releases %d to %d", first_id, last_id)
    return store


def _write_load_audit(extraction: Extraction, path: str) -> None:
    """Write the per-sheet audit report and log its totals."""
    observation = Observation()
    metric_exprs = (
        "count(*) AS sheets",
        "min(first_period) AS first",
        "max(last_period) AS last",
        "coalesce(sum(body_rows), 0) AS body",
        "coalesce(sum(kept_rows), 0) AS kept",
        "coalesce(sum(fact_rows), 0) AS facts",
    )
    write_csv(extraction.audit().observe(observation, *map(F.expr, metric_exprs)), path)
    logger.info(
        "%(sheets)d sheets with periods from %(first)s to %(last)s:"
        " kept %(kept)d of %(body)d rows and reshaped them into %(facts)d facts",
        observation.get,
    )
