"""Overwrite a job's output transactionally, so that a failure preserves the previous output.

A run writes its tables to a hidden staging folder. Once all are complete, they are swapped in by
renaming: all previous tables are moved out before any new table is moved in. The output remains
plain folders that any tool can read, and never mixes tables from two runs. A journal in the output
folder records the swap, so an interrupted swap is rolled back, either immediately or by the next run.

A run only deletes its own staging folder and journal. Previous tables are backed up in ``_replaced``
along with the journal, so that :func:`roll_back` can revert a completed swap in the same way.
"""

import json
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabflow.sources.filesystem import Location
from tabflow.sources.folders import list_files

# Several jobs may share this folder, so its tables are replaced individually.
QUARANTINE_DIR = "quarantine"

_STAGING_DIR_PATTERN = re.compile(r"/_draft-\d{8}T\d{12}-[0-9a-f]{8}(?=/|$)")
_JOURNAL_FILE = "_swap.json"
_BACKUP_DIR = "_replaced"
_SPARK_FILE_PATTERN = (
    r"\.?(part-[^/]*|_SUCCESS(\.crc)?|(_temporary|spark-staging-[^/]*)(/.*)?)"
)

# Concurrent jobs in one application may write to the same folder.
_SWAP_LOCK = threading.RLock()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose tables replace the same-named tables in ``folder`` on success.

    A nested job receives its parent's staging folder and writes to it directly. Only one
    application may write to a folder at a time. If a table to be replaced contains files not written
    by Spark, :class:`FileExistsError` is raised and the completed staging folder is left in place.
    """
    if _STAGING_DIR_PATTERN.search(folder):
        yield folder
        return
    undo_interrupted_swap(spark, folder)
    transaction = _SwapTransaction(
        spark, folder, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )
    try:
        yield transaction.draft
    except BaseException:
        transaction.discard_draft()
        raise
    transaction.swap()
    transaction.discard_draft()


def undo_interrupted_swap(spark: SparkSession, folder: str) -> list[str]:
    """Roll back any interrupted swap in ``folder`` and return the names of the restored tables."""
    journal = Location(spark, f"{folder}/{_JOURNAL_FILE}")
    with _SWAP_LOCK:
        if not journal.exists():
            return []
        entry = json.loads(journal.read_text())
        _SwapTransaction(spark, folder, entry["run"]).undo(
            entry["written"], entry["earlier"]
        )
        return entry["earlier"]


def roll_back(spark: SparkSession, folder: str) -> list[str]:
    """Roll back the last run that replaced tables in ``folder`` and return the restored table names.

    Everything the run wrote is moved back to its hidden staging folder. Each call reverts one more
    run, except after an interrupted swap or rollback, when it only recovers from the interruption.
    Raises :class:`FileNotFoundError` if there is no backup of the previous tables.
    """
    with _SWAP_LOCK:
        if restored_tables := undo_interrupted_swap(spark, folder):
            return restored_tables
        for run_id in sorted(
            Location(spark, f"{folder}/{_BACKUP_DIR}").child_names(), reverse=True
        ):
            if _SwapTransaction(spark, folder, run_id).reopen():
                return undo_interrupted_swap(spark, folder)
    raise FileNotFoundError(f"{folder} keeps no earlier output")


def get_published_path(path: str) -> str:
    """Return the final path that a staged path will have after the swap."""
    return _STAGING_DIR_PATTERN.sub("", path)


@dataclass(frozen=True)
class _SwapTransaction:
    spark: SparkSession
    folder: str
    name: str

    @property
    def draft(self) -> str:
        return f"{self.folder}/_draft-{self.name}"

    def discard_draft(self) -> None:
        Location(self.spark, self.draft).remove()

    def swap(self) -> None:
        output_tables = set(Location(self.spark, self.draft).child_names()) - {
            QUARANTINE_DIR
        }
        quarantine_tables = {
            f"{QUARANTINE_DIR}/{name}"
            for name in self._drafted(QUARANTINE_DIR).child_names()
        }
        staged_tables = sorted(output_tables | quarantine_tables)
        if not staged_tables:
            return
        previous_tables = [
            table for table in staged_tables if self._published(table).exists()
        ]
        for table in previous_tables:
            _check_safe_to_overwrite(self.spark, f"{self.folder}/{table}")

        journal = self._published(_JOURNAL_FILE)
        with _SWAP_LOCK:
            entry = {
                "run": self.name,
                "written": staged_tables,
                "earlier": previous_tables,
            }
            journal.publish_text(json.dumps(entry))
            try:
                for table in previous_tables:
                    self._published(table).move_to(self._replaced(table))
                for table in staged_tables:
                    self._drafted(table).move_to(self._published(table))
            except Exception:
                self.undo(staged_tables, previous_tables)
                raise
            if previous_tables:
                journal.move_to(self._replaced(_JOURNAL_FILE))
            else:
                journal.remove()

    def reopen(self) -> bool:
        """Mark a completed swap as interrupted. Return False if it was already rolled back."""
        journal = self._replaced(_JOURNAL_FILE)
        if not journal.exists():
            return False
        for backup in map(self._replaced, json.loads(journal.read_text())["earlier"]):
            if not backup.exists():
                raise FileNotFoundError(
                    f"The earlier table {backup.uri} is no longer there"
                )
        journal.move_to(self._published(_JOURNAL_FILE))
        return True

    def undo(self, staged_tables: list[str], previous_tables: list[str]) -> None:
        """Roll back the completed steps of the swap. Safe to retry if interrupted."""
        backed_up_tables = [
            table for table in previous_tables if self._replaced(table).exists()
        ]
        for table in staged_tables:
            if (
                table in backed_up_tables or table not in previous_tables
            ) and self._published(table).exists():
                self._published(table).move_to(self._drafted(table))
        for table in backed_up_tables:
            self._replaced(table).move_to(self._published(table))
        self._published(_JOURNAL_FILE).move_to(self._drafted(_JOURNAL_FILE))

    def _published(self, table: str) -> Location:
        return Location(self.spark, f"{self.folder}/{table}")

    def _drafted(self, table: str) -> Location:
        return Location(self.spark, f"{self.draft}/{table}")

    def _replaced(self, table: str) -> Location:
        return Location(self.spark, f"{self.folder}/{_BACKUP_DIR}/{self.name}/{table}")


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if a table contains a non-Spark file. Subfolders are listed on the executors."""
    names = Location(spark, path).child_names()
    unexpected_paths = [
        name for name in names if not re.fullmatch(_SPARK_FILE_PATTERN, name)
    ]
    if unexpected_paths and Location(spark, path).is_folder():
        is_spark_file = F.col("path").rlike(rf"(\A|/){_SPARK_FILE_PATTERN}\z")
        unexpected_paths = [
            file.path
            for file in list_files(spark, path).files.filter(~is_spark_file).take(1)
        ]
    if unexpected_paths:
        raise FileExistsError(
            f"{path} is not just earlier output: it holds {unexpected_paths[0]}"
        )
