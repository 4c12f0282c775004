"""Decompress files on the executors so that they can be read in splits.

Compressed streams are not splittable, so Spark's readers process each such file in a single task.
Here that task only writes a decompressed copy to the shared folder. Parsing, which is far more
expensive, then runs in parallel with one task per split of the copy.
"""

import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.runtime import materialise_with_metrics, new_run_folder
from tabflow.sources.filesystem import Location, open_with_arrow
from tabflow.sources.folders import (
    CODECS,
    COMPRESSION_SUFFIX_PATTERN,
    SIZE_AGGREGATES,
    Listing,
    open_file,
)

_BLOCK_BYTES = 1 << 20
_DECOMPRESSED_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "uri": pa.string(),
        "length": pa.int64(),
        "damage": pa.string(),
    }
)


def decompress_files(listing: Listing) -> Listing:
    """Decompress any compressed files and return a listing with the copies' ``uri`` and ``length``.

    A file that cannot be fully decompressed is treated as empty, with the error in a new ``damage``
    column. A file that already has a decompressed sibling is skipped to avoid reading it twice.
    """
    files = listing.files.selectExpr("path", "uri", "length", "string(NULL) AS damage")
    if not listing.n_packed:
        return replace(listing, files=files)

    folder = Location(
        files.sparkSession, new_run_folder(files.sparkSession, "unpacked")
    )
    folder.make_folder()
    keyed_files = files.withColumn(
        "plain_name", F.regexp_replace("uri", rf"{COMPRESSION_SUFFIX_PATTERN}\z", "")
    )
    uncompressed_files = keyed_files.where("uri = plain_name")
    copies = (
        keyed_files.join(uncompressed_files, "plain_name", "left_anti")
        .repartition(listing.n_tasks())
        .mapInArrow(
            partial(_decompress_batches, folder.uri),
            from_arrow_schema(_DECOMPRESSED_FILE_SCHEMA),
        )
    )
    files, sizes = materialise_with_metrics(
        uncompressed_files.drop("plain_name").unionByName(copies), *SIZE_AGGREGATES
    )
    return Listing(files, *sizes)


def _decompress_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress each file to a unique path, so a failed task's partial output is never read."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        target_uri = f"{folder_uri}/{uuid.uuid4().hex}"
        length, error = _decompress_file(file["uri"], target_uri)
        entry = file | {"uri": target_uri, "length": length, "damage": error}
        yield pa.RecordBatch.from_pylist([entry], _DECOMPRESSED_FILE_SCHEMA)


def _decompress_file(source_uri: str, target_uri: str) -> tuple[int, str | None]:
    """Decompress a file; return ``(length, None)``, or ``(0, error)`` if corrupt. Storage errors raise."""
    fs, path = open_with_arrow(target_uri)
    with open_file(source_uri, _BLOCK_BYTES) as source, fs.open_output_stream(
        path
    ) as target:
        stream = pa.CompressedInputStream(source, CODECS[source_uri.rpartition(".")[2]])
        while True:
            try:
                block = stream.read(_BLOCK_BYTES)
            except OSError as error:
                return 0, f"the file cannot be unpacked: {error}"
            if not block:
                return target.tell(), None
            target.write(block)
