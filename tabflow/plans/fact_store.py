"""Append-only store of extracted facts, with a ledger of each sheet's load status.

Each batch attempt writes its facts, quarantine records and ledger entries to its own partitions,
then writes a commit marker. Readers see only committed partitions, so partial output from an
incomplete attempt is never counted.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, Dataset
from tabflow.functions.counts import total
from tabflow.operators.layout import get_accepted_sheets
from tabflow.operators.sheets import POSITION_COLUMNS, Extraction, Sheets
from tabflow.operators.stacking import union_all
from tabflow.runtime import run_concurrently
from tabflow.sources.filesystem import Location
from tabflow.sources.tables import build_schema

LOADED, REJECTED = "loaded", "rejected"


class FactStore:
    """One Parquet fact table per dataset under ``path``. Supports a single writer at a time.

    ``keys`` are the columns that identify a sheet.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self.keys = list(keys)

    @property
    def next_batch(self) -> int:
        """The batch ID that follows the highest committed one, or 0 if there are no commits."""
        return max(self._commits(), default=-1) + 1

    def append(
        self, batch_id: int, sheets: Sheets, failures: DataFrame | None = None
    ) -> None:
        """Extract and store ``sheets`` as one batch.

        ``failures`` lists inputs that produced no sheet, with ``keys``, ``status`` and ``reason``.
        """
        quarantine_df = sheets.rejected().withColumn("status", F.lit(REJECTED))
        if failures is not None:
            quarantine_df = quarantine_df.unionByName(
                failures.select(*quarantine_df.columns)
            )
        loaded_df = get_accepted_sheets(sheets.layouts).selectExpr(
            *self.keys, f"'{LOADED}' AS status"
        )
        extraction = Extraction(sheets)
        outputs = {
            **{
                dataset.table: extraction.facts(
                    dataset, [*self.keys, *POSITION_COLUMNS]
                )
                for dataset in DATASETS
            },
            "quarantine": quarantine_df,
            "ledger": loaded_df.unionByName(quarantine_df.drop("reason")),
        }
        attempt_id = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        write_tasks = (
            partial(df.write.parquet, f"{self._path}/{table_name}/attempt={attempt_id}")
            for table_name, df in outputs.items()
        )
        run_concurrently(self._spark, *write_tasks)
        Location(self._spark, f"{self._path}/commits/{attempt_id}.done").publish_text(
            ""
        )

    def ledger(self) -> DataFrame:
        """Return the ``status`` of every sheet in a committed batch."""
        return self._read("ledger", ["status"])

    def quarantine(self) -> DataFrame:
        """Return the quarantined sheets from committed batches, with ``status`` and ``reason``."""
        return self._read("quarantine", ["status", "reason"])

    def facts(self, dataset: Dataset) -> DataFrame:
        """Return one dataset's facts from all committed batches."""
        return self._read(
            dataset.table,
            [*POSITION_COLUMNS, *dataset.extracted_labels, *dataset.measures],
        )

    def report(self) -> DataFrame:
        """Return the ledger with each sheet's ``fact_rows``, ``subtotal_rows`` and ``detail_value``."""
        facts = union_all(
            self.facts(dataset).selectExpr(
                *self.keys,
                "total_flag" if dataset.flagged else "false AS total_flag",
                "value",
            )
            for dataset in DATASETS
        )
        sheet_metrics = facts.groupBy(*self.keys).agg(
            F.count("*").alias("fact_rows"),
            F.count_if("total_flag").alias("subtotal_rows"),
            total(F.expr("IF(total_flag, 0, value)")).alias("detail_value"),
        )
        metric_columns = ["fact_rows", "subtotal_rows", "detail_value"]
        return (
            self.ledger()
            .join(sheet_metrics, self.keys, "left")
            .fillna(0, metric_columns)
        )

    def _commits(self) -> dict[int, str]:
        """Map each batch ID to its committed attempt ID."""
        file_names = Location(self._spark, f"{self._path}/commits").child_names()
        attempt_ids = [
            name.removesuffix(".done") for name in file_names if name.endswith(".done")
        ]
        return {
            int(attempt_id.partition("-")[0]): attempt_id for attempt_id in attempt_ids
        }

    def _read(self, table_name: str, columns: Sequence[str]) -> DataFrame:
        committed = set(self._commits().values())
        table_path = f"{self._path}/{table_name}"
        reader = self._spark.read.schema(
            build_schema([*self.keys, *columns, "attempt"])
        )
        df = reader.parquet(*([table_path] if committed else []))
        # Filter by uncommitted attempts, since there are few of them. List partitions after Spark
        # has listed the files, so that an attempt that has only just started is also excluded.
        partition_dirs = Location(self._spark, table_path).child_names()
        uncommitted = {
            name.removeprefix("attempt=") for name in partition_dirs
        } - committed
        return df.filter(~F.col("attempt").isin(sorted(uncommitted))).drop("attempt")
