"""A Parquet table with atomic updates.

An update writes one new folder, then publishes a small manifest that lists the table's folders.
Readers see the previous version until the manifest appears. Files are never modified or deleted.

Rewriting a large table for every small batch would be too expensive. Changes are instead written to
delta folders and merged on read. Once they reach half the size of an older folder, they are compacted
with it. Both the folder count and the write amplification grow only logarithmically.
"""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.sources.filesystem import Location

_COMMIT_LOG = ".ledger"


class SnapshotTable:
    """A versioned table at ``path``. Concurrent writers are not supported.

    Args:
        schema: The table schema.
        resolve: Merge function that reduces any mix of existing and new rows to the rows to keep.
            Applying it to a subset of the rows first must not change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._resolve = resolve

    @property
    def version(self) -> int | None:
        """The latest committed version, or ``None`` if the table has never been written."""
        names = Location(self._spark, f"{self._path}/manifests").child_names()
        versions = (
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        return max(versions, default=None)

    @property
    def next_version(self) -> int:
        """The next version number, for writers that do not assign their own."""
        return (self.version or 0) + 1

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result stays valid while later versions are written."""
        row_counts = self._row_counts(self.version)
        df = self._scan(row_counts)
        return self._resolve(df).select(*df.columns) if len(row_counts) > 1 else df

    def ledger(self, schema: StructType | str) -> DataFrame:
        """Read the commit log. Every committed update must have supplied ``entries``."""
        return self._scan(self._row_counts(self.version), _COMMIT_LOG, schema)

    def merge(
        self, version: int, changes: DataFrame, entries: DataFrame | None = None
    ) -> bool:
        """Merge ``changes`` into the table as ``version`` and return whether a commit was made.

        Versions are assigned by the writer and must increase. An update at or below the current
        version is treated as a replay and skipped. ``entries`` describe the input the update covers
        and are appended to the commit log (:meth:`ledger`) in the same commit.
        """
        current_version = self.version
        if current_version is not None and version <= current_version:
            return False
        row_counts = self._row_counts(current_version)
        folders_to_compact = _select_folders_to_compact(row_counts)
        merged = self._resolve(self._scan(folders_to_compact).unionByName(changes))

        # Each attempt writes to a unique folder, so partial output from a failed one is never read.
        data_dir = f"data/{version}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        merged.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self._path}/{data_dir}"
        )
        if entries is not None:
            previous_entries = self._scan(
                folders_to_compact, _COMMIT_LOG, entries.schema
            )
            previous_entries.unionByName(entries).write.parquet(
                f"{self._path}/{data_dir}{_COMMIT_LOG}"
            )
        manifest = {
            name: n_rows
            for name, n_rows in row_counts.items()
            if name not in folders_to_compact
        }
        manifest[data_dir] = observation.get["rows"]
        self._manifest_file(version).publish_text(json.dumps(manifest))
        return True

    def _row_counts(self, version: int | None) -> dict[str, int]:
        """Return the row count of each folder in a version, oldest folder first."""
        return (
            {}
            if version is None
            else json.loads(self._manifest_file(version).read_text())
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/manifests/{version}.json")

    def _scan(
        self,
        folders: Iterable[str],
        suffix: str = "",
        schema: StructType | str | None = None,
    ) -> DataFrame:
        paths = [f"{self._path}/{folder}{suffix}" for folder in folders]
        return self._spark.read.schema(schema or self._schema).parquet(*paths)


def _select_folders_to_compact(row_counts: dict[str, int]) -> list[str]:
    """Return the oldest folder at most twice the size of all newer ones combined, plus those folders."""
    n_newer_rows = sum(row_counts.values())
    for idx, n_rows in enumerate(row_counts.values()):
        n_newer_rows -= n_rows
        if n_rows <= 2 * n_newer_rows:
            return list(row_counts)[idx:]
    return []
