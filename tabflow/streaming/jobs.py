"""Shared infrastructure for streaming jobs: file sources, output storage and checkpointing.

Releases can arrive more than a year late and must still be processed, so no job uses a watermark.
State therefore grows with the output, and is kept in RocksDB rather than on the heap.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabflow.runtime import is_local
from tabflow.settings import SHUFFLE_PARTITIONS, STATE_PARTITIONS
from tabflow.sources.filesystem import Location
from tabflow.sources.snapshots import SnapshotTable
from tabflow.sources.tables import SCHEMAS

INBOX_OPTIONS = {
    # Process a backlog in micro-batches of roughly this size.
    "maxBytesPerTrigger": 8 << 30,
    "recursiveFileLookup": True,
    # By default Spark ignores a file that is a week older than the newest it has seen.
    "maxFileAge": "36500d",
}

# Target maximum number of input rows per state store. Each store has its own write buffers.
_ROWS_PER_STORE = 8_000_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a callable that reads its current output.

    The checkpoint is saved under ``store``, so each run resumes where the last one stopped.
    ``expected_rows`` is the known input size; see :func:`get_state_partition_count`.
    """

    spark: SparkSession
    writer: DataStreamWriter
    store: str
    result: Callable[[], DataFrame]
    expected_rows: int = 0

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Poll for new files until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger) -> StreamingQuery:
        """Start the query with temporary defaults for unset session configs.

        The query keeps its own copy of the configuration, so the session's is restored afterwards.
        """
        conf = self.spark.conf
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            **_STATE_SETTINGS,
            # Otherwise every batch starts one task per file just to look up the file's size.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
        overrides = {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }
        overrides[SHUFFLE_PARTITIONS.key] = get_state_partition_count(
            self.spark, self.expected_rows
        )
        original_conf = {key: conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                conf.set(key, value)
            return self.writer.trigger(**trigger).start(
                checkpointLocation=f"{self.store}/progress"
            )
        finally:
            for key, value in original_conf.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


def get_state_partition_count(spark: SparkSession, expected_rows: int = 0) -> int:
    """Return the number of state store partitions for a new stream.

    An explicit state partition setting is used as is. Otherwise, use the shuffle partition setting,
    falling back to the core count in local mode and to a fixed default on a cluster, which may have
    few cores at startup. That number is then raised if ``expected_rows`` needs more partitions.
    """
    if spark.conf.get(STATE_PARTITIONS.key, None) is not None:
        return STATE_PARTITIONS.get(spark)
    base_count = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else STATE_PARTITIONS.default
    )
    if spark.conf.get(SHUFFLE_PARTITIONS.key, None) is not None:
        base_count = SHUFFLE_PARTITIONS.get(spark)
    return max(base_count, math.ceil(expected_rows / _ROWS_PER_STORE))


def read_table_stream(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Read the Parquet files in ``<inbox>/<name>`` as a stream with that table's schema."""
    reader = spark.readStream.options(**INBOX_OPTIONS).schema(SCHEMAS[name])
    return reader.parquet(f"{inbox}/{name}")


def list_batch_files(spark: SparkSession, store: str, batch: int) -> DataFrame:
    """Return the ``path`` of every input file in a micro-batch of a single-directory stream.

    Paths come from the checkpoint's source log, so they include empty files that produce no rows.
    """
    log_path = f"{store}/progress/sources/0/{batch}"
    log_path = log_path if Location(spark, log_path).exists() else f"{log_path}.compact"
    entries = spark.read.json(log_path, "path string, batchId bigint")
    return entries.filter(F.col("batchId") == batch).select("path")


def create_upsert_job(
    aggregates: DataFrame, store: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregation into a table.

    The batch ID is used as the table version, which makes replaying a batch idempotent.
    """
    spark = aggregates.sparkSession
    schema = _add_batch_id(aggregates, 0).schema
    table = SnapshotTable(
        spark, f"{store}/table", schema, partial(last_written, keys=keys)
    )

    def upsert(changes: DataFrame, batch: int) -> None:
        if not table.merge(batch, _add_batch_id(changes, batch)):
            # The batch is already merged, but must still be evaluated to advance the stream state.
            changes.write.save(format="noop", mode="append")

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert)
    return StreamJob(spark, writer, store, lambda: table.read().drop("batch"))


def last_written(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the row from the latest ``batch``."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (
        rows.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _add_batch_id(rows: DataFrame, batch: int) -> DataFrame:
    return rows.selectExpr("*", f"{batch}L AS batch")
