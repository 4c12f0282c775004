"""List, write and read files on the executors.

Spark's built-in file sources list folders on the driver and silently skip empty files. Here a
listing is a regular DataFrame, and its size metrics are collected in the pass that builds it.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.stacking import union_all
from tabflow.runtime import materialise_with_metrics
from tabflow.sources.filesystem import Location, open_with_arrow

# After listing this many entries, a task defers its unvisited subfolders to other tasks.
ENTRIES_PER_TASK = 10_000

# Compression codecs by file extension, and a regex that matches any of those extensions.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
COMPRESSION_SUFFIX_PATTERN = f"(?:[.](?:{'|'.join(CODECS)}))"

# SQL aggregates for file count, total size and maximum file size.
SIZE_AGGREGATES = tuple(
    f"coalesce({aggregate}(length), 0)" for aggregate in ("count", "sum", "max")
)

_BYTES_PER_TASK = 16 << 20
_ENTRIES_PER_BATCH = 2_000
_ENTRY_SCHEMA = pa.schema([("path", pa.string()), ("length", pa.int64())])


class FetchError(Exception):
    """A read from storage failed. Unlike file corruption, this error is retryable."""


@dataclass(frozen=True)
class Listing:
    """A DataFrame of ``files`` (relative ``path``, ``uri``, ``length``) with upper bounds on size."""

    files: DataFrame
    n_files: int
    n_bytes: int
    longest: int
    n_packed: int = 0

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Listing":
        """Return a new listing after applying a transform that filters files or adds columns."""
        return replace(self, files=transform(self.files))

    def n_tasks(self, split_bytes: int | None = None) -> int:
        """Return the task count for processing the files, whole or in splits of ``split_bytes``."""
        n_cores = self.files.sparkSession.sparkContext.defaultParallelism
        n_splits = self.n_files + (self.n_bytes // split_bytes if split_bytes else 0)
        return min(max(n_splits, 1), max(n_cores, self.n_bytes // _BYTES_PER_TASK))


def list_files(
    spark: SparkSession,
    folder: str,
    extension: str | None = None,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> Listing:
    """Recursively list the files under ``folder``.

    If an ``extension`` regex is given, only matching non-hidden files are listed, and hidden
    folders, such as those holding earlier output, are not traversed.
    """
    root = Location(spark, folder).uri.rstrip("/")
    walk = partial(_walk_folders, root, extension, entries_per_task)
    pending = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    passes = []
    while True:
        entries, (n_pending, *metrics) = materialise_with_metrics(
            pending.mapInArrow(walk, "path string, length bigint"),
            "count_if(length IS NULL)",
            *SIZE_AGGREGATES,
            f"count_if(length IS NOT NULL AND path RLIKE '{COMPRESSION_SUFFIX_PATTERN}$')",
        )
        passes.append((entries.filter("length IS NOT NULL"), *metrics))
        if not n_pending:
            break
        n_tasks = min(n_pending, spark.sparkContext.defaultParallelism)
        pending = entries.filter("length IS NULL").repartition(n_tasks)
    file_dfs, file_counts, total_sizes, max_sizes, compressed_counts = zip(*passes)
    files = union_all(file_dfs).withColumn("uri", F.concat(F.lit(f"{root}/"), "path"))
    return Listing(
        files,
        sum(file_counts),
        sum(total_sizes),
        max(max_sizes),
        sum(compressed_counts),
    )


def find_files(spark: SparkSession, path: str, extension: str) -> Listing:
    """List matching files with :func:`list_files`, or only ``path`` itself if it is a file."""
    location = Location(spark, path)
    if location.is_folder():
        return list_files(spark, path, extension)
    length = location.length()
    file = spark.range(1, numPartitions=1).select(
        F.lit(posixpath.basename(path)).alias("path"),
        F.lit(length).cast("bigint").alias("length"),
        F.lit(location.uri).alias("uri"),
    )
    return Listing(file, 1, length, length, int(path.rpartition(".")[2] in CODECS))


def build_sharded_path(files: DataFrame, name: Column) -> Column:
    """Build a hash-sharded path for each ``name``, with as many subfolders as input partitions."""
    n_shards = max(files.rdd.getNumPartitions(), 1)
    return F.concat_ws("/", F.pmod(F.hash(name), F.lit(n_shards)), name)


def save_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``. Null writes an empty file."""
    location = Location(files.sparkSession, folder)
    location.make_folder()
    contents = files.select("path", F.col("content").cast("binary"))
    contents.mapInArrow(
        partial(_write_files_atomically, location.uri), "path string"
    ).count()


def open_file(uri: str, buffer_bytes: int = 4096) -> BinaryIO:
    """Open a listed file inside a task. Byte ranges are fetched on demand."""
    filesystem, path = open_with_arrow(uri)
    return io.BufferedReader(
        _StorageReader(filesystem.open_input_file(path)), buffer_bytes
    )


class _StorageReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.readable = file.readable
        self.seekable = file.seekable
        self.seek = file.seek

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise FetchError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def _walk_folders(
    root_uri: str,
    extension: str | None,
    entries_per_task: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the files under the input folders, plus any deferred subfolders with a null length."""
    filesystem, root = open_with_arrow(root_uri)

    def walk(start_path: str) -> Iterator[dict]:
        pending, n_seen = [start_path], 0
        while pending and n_seen < entries_per_task:
            folder = pending.pop()
            for name, length in _children(filesystem, posixpath.join(root, folder)):
                path, n_seen = posixpath.join(folder, name), n_seen + 1
                if extension and _should_skip(name, length, extension):
                    continue
                if length is None and n_seen < entries_per_task:
                    pending.append(path)
                else:
                    yield {"path": path, "length": length}
        yield from ({"path": path} for path in pending)

    start_paths = (path for batch in batches for path in batch["path"].to_pylist())
    for chunk in batched(
        (entry for start_path in start_paths for entry in walk(start_path)),
        _ENTRIES_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)


def _children(
    files: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, length)`` for each entry in a folder. The length is ``None`` for subfolders.

    Arrow loads a folder's entire listing at once, so local and mounted folders are streamed with
    ``os.scandir`` instead.
    """
    if isinstance(files, arrow_fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.stat().st_size if entry.is_file() else None
        return
    for info in files.get_file_info(arrow_fs.FileSelector(folder)):
        if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory):
            yield info.base_name, info.size if info.is_file else None


def _should_skip(name: str, length: int | None, extension: str) -> bool:
    has_wrong_extension = length is not None and not re.search(
        rf"[.]{extension}\Z", name
    )
    return has_wrong_extension or name.startswith((".", "_"))


def _write_files_atomically(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temporary file, then rename, so a failed task never exposes partial data."""
    filesystem, folder = open_with_arrow(folder_uri)
    for batch in batches:
        paths = [f"{folder}/{path}" for path in batch["path"].to_pylist()]
        for parent in set(map(posixpath.dirname, paths)):
            filesystem.create_dir(parent)
        for path, content in zip(paths, batch["content"]):
            temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content.as_py() or b"")
            filesystem.move(temp_path, path)
        yield batch.select(["path"])
