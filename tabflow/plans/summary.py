"""Jobs that load, conform, publish and aggregate fact tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, Dataset
from tabflow.operators.summary import (
    SUMMARY_KEYS,
    conform_records,
    union_fact_tables,
    union_fact_tables_exact,
    compute_yearly_load_stats,
    compute_yearly_totals,
)
from tabflow.runtime import materialise, materialise_with_metrics, run_concurrently
from tabflow.sources.downloads import FACT_FILES
from tabflow.sources.fact_files import (
    FACT_COLUMNS,
    ERROR_COLUMNS,
    FactFiles,
    build_input_report,
    malformed,
    well_formed,
)
from tabflow.sources.formats import (
    read_back_parquet,
    read_csv,
    store_parquet,
    write_csv,
    write_json,
    write_parquet,
)
from tabflow.sources.quarantine import quarantine
from tabflow.sources.replacement import get_published_path, replacing
from tabflow.sources.tables import TABLE_NAME_TEMPLATE, read_fact_tables, build_schema

logger = logging.getLogger(__name__)

SUMMARY_COLUMNS = (*SUMMARY_KEYS, "value")


def summarise_tables(
    spark: SparkSession,
    input_dir: str,
    output: str,
    name_template: str = TABLE_NAME_TEMPLATE,
) -> DataFrame:
    """Run :func:`summarise` on the fact tables in ``input_dir``.

    Missing tables are skipped with a warning, and malformed CSV records are quarantined.
    """
    with replacing(spark, output) as staging_dir:
        return summarise(
            spark,
            read_fact_tables(spark, input_dir, names=name_template, output=staging_dir),
            staging_dir,
        )


def summarise(
    spark: SparkSession, tables: Mapping[Dataset, DataFrame], output: str
) -> DataFrame:
    """Sum the detail rows of ``tables`` into ``summary.csv`` under ``output``, and return the totals.

    If there are no tables, nothing is written and the result is empty.
    """
    if not tables:
        logger.warning("There are no fact tables to summarise; nothing was written")
        return spark.createDataFrame([], build_schema(SUMMARY_COLUMNS))

    count_exprs = [
        "n_rows",
        *(f"IF(stream = '{dataset.name}', n_loaded, 0)" for dataset in tables),
    ]
    load_stats, (n_detail_rows, *n_loaded) = materialise_with_metrics(
        compute_yearly_load_stats(union_fact_tables_exact(tables)),
        *(f"coalesce(sum({expr}), 0)" for expr in count_exprs),
    )
    for dataset, n_rows in zip(tables, n_loaded):
        logger.info("Loaded %d rows of %s", n_rows, dataset.table)
    logger.info("Stacked %d rows and kept %d details", sum(n_loaded), n_detail_rows)
    return _write_summary(load_stats.filter("n_rows > 0 AND year IS NOT NULL"), output)


def summarise_files(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Sum the detail rows in a directory of fact CSV files, whose schemas may differ.

    Writes ``summary.csv``, ``missing_inputs.json`` and ``quarantine/records.json`` to ``output``.
    """
    files = FactFiles(spark, input_dir)
    # Aggregate valid records in a single pass, keeping each malformed record in its own group.
    period_columns = ("year", "year_month", "has_year", "has_year_month")
    aggregated_df = materialise(
        files.records()
        .groupBy(
            "file", *FACT_FILES.keys, *period_columns, "total_flag", *ERROR_COLUMNS
        )
        .agg(F.sum("value").alias("value"))
    )
    totals = compute_yearly_totals(
        conform_records(well_formed(aggregated_df), DATASETS)
    )
    with replacing(spark, output) as staging_dir:
        summary, *_ = run_concurrently(
            spark,
            lambda: _write_summary(materialise(totals), staging_dir),
            partial(quarantine, malformed(aggregated_df), staging_dir, "records"),
            partial(
                _report_missing_inputs, files, f"{staging_dir}/missing_inputs.json"
            ),
        )
    return summary


def load_files(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Load a directory of fact CSV files into one typed table, and return it as stored.

    Writes ``facts.parquet`` and ``quarantine/records.json`` under ``output``.
    """
    records = materialise(FactFiles(spark, input_dir).records())
    facts = well_formed(records).select(*FACT_FILES.keys, *FACT_COLUMNS)
    with replacing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            partial(write_parquet, facts, f"{staging_dir}/facts.parquet"),
            partial(quarantine, malformed(records), staging_dir, "records"),
        )
    return read_back_parquet(facts, f"{output}/facts.parquet")


def recover_records(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Reprocess the records that :func:`load_files` quarantines, and return each recovery result.

    Records that :meth:`FactFiles.recoveries` can repair are written to ``recovered.parquet`` under
    ``output``. The rest are written to a new ``quarantine/records.json``.
    """
    recovery_results, (n_records, n_recovered) = materialise_with_metrics(
        FactFiles(spark, input_dir).recoveries(), "count(*)", "count_if(recovered)"
    )
    recovered_df = recovery_results.filter("recovered").drop(
        "file", "recovered", "record"
    )
    with replacing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            partial(write_parquet, recovered_df, f"{staging_dir}/recovered.parquet"),
            partial(
                quarantine,
                malformed(recovery_results.filter("NOT recovered")),
                staging_dir,
                "records",
            ),
        )
    logger.info("Recovered %d of %d malformed records", n_recovered, n_records)
    return recovery_results.drop("file", "record")


def unify_tables(spark: SparkSession, input_dir: str, path: str) -> DataFrame:
    """Write and return the union of a directory's fact tables, partitioned by stream and year."""
    return store_parquet(
        union_fact_tables(read_fact_tables(spark, input_dir)), path, "stream", "year"
    )


def publish_csv(facts: DataFrame, path: str) -> DataFrame:
    """Publish a table as CSV for spreadsheet and BI tools, and read it back."""
    write_csv(facts, path)
    return read_csv(facts.sparkSession, path, facts.schema)


def _write_summary(totals: DataFrame, output: str) -> DataFrame:
    summary = totals.select(*SUMMARY_KEYS, F.col("value").cast("bigint"))
    write_csv(summary.orderBy(*SUMMARY_KEYS), f"{output}/summary.csv")
    return summary


def _report_missing_inputs(files: FactFiles, path: str) -> None:
    missing_inputs, (n_missing, n_incomplete) = materialise_with_metrics(
        build_input_report(files.headers()).filter(
            "status != 'present' OR size(missing_columns) > 0"
        ),
        "count_if(status != 'present')",
        "count_if(status = 'present')",
    )
    write_json(missing_inputs, path)
    if n_missing or n_incomplete:
        logger.warning(
            "%d expected files are missing or empty and %d lack columns; see %s",
            n_missing,
            n_incomplete,
            get_published_path(path),
        )
