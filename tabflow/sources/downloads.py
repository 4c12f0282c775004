"""Read and write folders of downloaded files whose names encode their keys.

A workbook is named ``<release_id>_<dataset>_<workbook_id>.xlsx`` and a fact file
``<release_id>_<dataset>.csv``. Characters of a dataset name that are unsafe in a path are
URL-encoded, with ``~`` in place of ``%``. Files may be nested in subfolders.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tabflow.sources.folders import (
    COMPRESSION_SUFFIX_PATTERN,
    Listing,
    find_files,
    save_files,
    build_sharded_path,
)

UNRECOGNISED_NAME_REASON = "the file name does not give a release and a dataset"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FileKind:
    """A file naming convention: the values of ``keys`` joined by underscores, plus an extension."""

    keys: tuple[str, ...]
    extension: str

    def named(self, downloads: DataFrame) -> DataFrame:
        """Convert a downloads table to file rows with ``file``, the key columns and ``content``."""
        files = downloads.select(self._name().alias("file"), *self.keys, "content")
        # Spread the work across all cores: even one small partition can take minutes to decode.
        n_cores = files.sparkSession.sparkContext.defaultParallelism
        return (
            files
            if files.rdd.getNumPartitions() >= n_cores
            else files.repartition(n_cores, "file")
        )

    def land(
        self, downloads: DataFrame, folder: str, subfolder: Column | None = None
    ) -> None:
        """Write each row's ``content`` to a file from the executors. Null writes an empty file."""
        path = F.concat_ws(
            "/", F.lit(subfolder), build_sharded_path(downloads, self._name())
        )
        save_files(downloads.withColumn("path", path), folder)

    def find(self, spark: SparkSession, folder: str) -> Listing:
        """List non-hidden files with ``file``, the key columns, ``path``, ``uri`` and ``length``."""
        return find_files(spark, folder, self.extension).narrowed(self.identified)

    def watch(self, reader: DataStreamReader, folder: str) -> DataFrame:
        """Stream incoming files with their ``content``. Empty files are skipped."""
        options = {
            "pathGlobFilter": f"*.{self.extension}",
            "recursiveFileLookup": "true",
        }
        return self.identified(
            reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options)
        )

    def identified(self, files: DataFrame) -> DataFrame:
        """Parse ``file`` and the key columns from ``path``. Unrecognised names get null IDs."""
        capture_groups = (
            "(.*)" if key == "dataset" else "(-?[0-9]+)" for key in self.keys
        )
        pattern = f"^{'_'.join(capture_groups)}[.]{self.extension}{COMPRESSION_SUFFIX_PATTERN}?$"

        def build_key_expr(key: str, group_index: int) -> str:
            extract_sql = f"regexp_extract(file, '{pattern}', {group_index})"
            if key == "dataset":
                return f"try_url_decode(translate({extract_sql}, '~', '%')) AS dataset"
            return f"try_cast({extract_sql} AS BIGINT) AS {key}"

        return files.selectExpr(
            "substring_index(path, '/', -1) AS file",
            *(
                build_key_expr(key, group_index)
                for group_index, key in enumerate(self.keys, start=1)
            ),
            "*",
        )

    def _name(self) -> Column:
        encoded_dataset = F.expr(
            "translate(replace(url_encode(dataset), '*', '%2A'), '%', '~')"
        )
        stem = F.concat_ws(
            "_", *(encoded_dataset if key == "dataset" else key for key in self.keys)
        )
        return F.concat(stem, F.lit(f".{self.extension}"))


WORKBOOKS = FileKind(("release_id", "dataset", "workbook_id"), "xlsx")
FACT_FILES = FileKind(("release_id", "dataset"), "csv")
