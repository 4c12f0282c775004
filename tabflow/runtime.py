"""Utilities for shared scratch storage, checkpointing and concurrent Spark actions.

Intermediate results are written to ``spark.checkpoint.dir``, which all executors can access, so
they survive executor failures.
"""

import posixpath
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabflow.settings import MAX_BROADCAST_BYTES

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(_LOCAL_MASTER.fullmatch(spark.sparkContext.master))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it if needed.

    It must be configured on a cluster. In local mode it defaults to a location in the session's
    working folder, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark only applies this setting at startup, and appends a subfolder to the path.
        if not current_dir or not posixpath.dirname(current_dir).endswith(
            _normalise_path(configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(f"file://{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


def _normalise_path(folder: str) -> str:
    return posixpath.normpath(urlsplit(folder).path)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint folder for one job run."""
    return f"{get_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialise_as_table(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``frame`` as a Parquet table, which supports compression and pruning on read.

    Prefer this to :func:`materialise` for iterative self-joins. A checkpoint inherits its plan's
    size estimate, which every self-join squares; a table's estimate is based on its actual size.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, "step")
    frame.write.partitionBy(*partition_by).parquet(path)
    materialised = spark.read.schema(frame.schema).parquet(path)
    return materialised.select(*frame.columns) if partition_by else materialised


def materialise_with_metrics(
    frame: DataFrame,
    *metric_exprs: str,
    store: Callable[[DataFrame], DataFrame] = materialise,
) -> tuple[DataFrame, list[Any]]:
    """Materialise ``frame`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    materialised = store(
        frame.observe(observation, *(F.expr(sql).alias(sql) for sql in metric_exprs))
    )
    metrics = observation.get
    return materialised, [metrics[sql] for sql in metric_exprs]


def materialise_table_with_metrics(
    frame: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list[Any]]:
    """Like :func:`materialise_with_metrics`, but write ``frame`` to a Parquet table."""
    return materialise_with_metrics(frame, *metric_exprs, store=materialise_as_table)


def materialise_counted(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialise ``frame`` and count the rows that meet an SQL condition in the same pass."""
    materialised, (count,) = materialise_with_metrics(frame, f"count_if({condition})")
    return materialised, count


def materialise_with_size_check(frame: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise ``frame`` and check whether its size is within the broadcast threshold."""
    materialised, (size_bytes,) = materialise_with_metrics(
        frame, "sum(octet_length(string(struct(*))))"
    )
    return materialised, (size_bytes or 0) <= MAX_BROADCAST_BYTES.get(
        frame.sparkSession
    )


def materialise_lookup(frame: DataFrame) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it is small enough.

    Without the hint, Spark only switches to a broadcast join after shuffling the other side.
    """
    materialised, can_broadcast = materialise_with_size_check(frame)
    return F.broadcast(materialised) if can_broadcast else materialised


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that slow ones do not block fast ones.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
