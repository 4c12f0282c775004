"""Backfill a streaming job from static tables.

Rows are hash-partitioned into a few batches, which are moved into the job's inbox one at a time.
The job stops after each batch and resumes from its checkpoint, as it would between scheduled runs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.runtime import run_concurrently
from tabflow.sources.downloads import WORKBOOKS
from tabflow.sources.filesystem import Location
from tabflow.streaming.jobs import StreamJob

JobFactory = Callable[[SparkSession, str, str], StreamJob]


def backfill_tables(
    tables: Mapping[str, DataFrame],
    job_factory: JobFactory,
    work_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Stage ``tables`` as Parquet in ``work_dir``, run the job over them and return its result."""
    spark = next(iter(tables.values())).sparkSession

    def stage_table(name: str, df: DataFrame) -> int:
        # A single partitioned write would sort each split, and even a small split has millions of rows.
        for batch_idx in range(n_batches):
            batch = df.filter(_assign_batch(df.columns, n_batches) == batch_idx)
            batch.write.parquet(f"{work_dir}/staged/{name}/delivery={batch_idx}")
        return df.count()

    row_counts = run_concurrently(
        spark, *(partial(stage_table, name, df) for name, df in tables.items())
    )
    return _run_backfill(
        spark, list(tables), job_factory, work_dir, n_batches, sum(row_counts)
    )


def backfill_workbooks(
    workbooks: DataFrame, job_factory: JobFactory, work_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stage a table of downloads as .xlsx files and run the job; see :func:`backfill_tables`."""
    subfolder = F.format_string("delivery=%d", _assign_batch(WORKBOOKS.keys, n_batches))
    WORKBOOKS.land(workbooks, f"{work_dir}/staged/workbooks", subfolder)
    return _run_backfill(
        workbooks.sparkSession, ["workbooks"], job_factory, work_dir, n_batches
    )


def _assign_batch(columns: Sequence[str], n_batches: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_batches))


def _run_backfill(
    spark: SparkSession,
    table_names: Sequence[str],
    job_factory: JobFactory,
    work_dir: str,
    n_batches: int,
    n_rows: int = 0,
) -> DataFrame:
    for name in table_names:
        Location(spark, f"{work_dir}/inbox/{name}").make_folder()
    stream_job = replace(
        job_factory(spark, f"{work_dir}/inbox", f"{work_dir}/store"),
        expected_rows=n_rows,
    )
    for batch_idx in range(n_batches):
        for name in table_names:
            staged_batch = Location(
                spark, f"{work_dir}/staged/{name}/delivery={batch_idx}"
            )
            if staged_batch.exists():
                staged_batch.move_to(
                    Location(spark, f"{work_dir}/inbox/{name}/delivery-{batch_idx}")
                )
        stream_job.catch_up()
    return stream_job.result()
