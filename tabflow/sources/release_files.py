"""Read and write CSV tables partitioned into ``release_id=<id>`` folders.

These tables consist of many small files. Spark's built-in writer commits them sequentially on the
driver, and its reader launches one listing task per folder. Here each task reads or writes
thousands of files, and all per-file work runs on the executors. The output matches that of
:func:`tabflow.sources.formats.write_csv`.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import csv as arrow_csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.sources.filesystem import Location, open_with_arrow
from tabflow.sources.folders import list_files
from tabflow.sources.formats import to_csv_record, unused_path

_RELEASE_COLUMN = "release_id"

# Larger files are parsed in blocks of this size. A single record must fit in one block.
_BLOCK_BYTES = 16 << 20
_ROWS_PER_BATCH = 20_000


def write_release_files(frame: DataFrame, path: str) -> None:
    """Write CSV files with headers, partitioned by ``release_id`` and omitting that column.

    A retried task overwrites its own files, so ``frame`` must be partitioned deterministically,
    as it is when read from a stored table.
    """
    spark = frame.sparkSession
    data_columns = [name for name in frame.columns if name != _RELEASE_COLUMN]
    records = frame.sortWithinPartitions(_RELEASE_COLUMN).select(
        _RELEASE_COLUMN, to_csv_record(data_columns).alias("text")
    )
    with unused_path(spark, path) as target:
        folder = Location(spark, target)
        folder.make_folder()
        records.mapInArrow(
            partial(_write_release_files, folder.uri, ",".join(data_columns)),
            "n_files bigint",
        ).count()
        Location(spark, f"{target}/_SUCCESS").publish_text("")


def read_release_files(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a release-partitioned CSV table, failing if a header or record does not match ``schema``."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    listing = list_files(spark, path, "csv")
    files = listing.files.repartition(listing.n_tasks(), "path")
    release_id = F.regexp_extract(
        "path", rf"\A{_RELEASE_COLUMN}=(-?[0-9]+)/", 1
    ).try_cast("bigint")
    files = files.select("uri", "length", release_id.alias(_RELEASE_COLUMN))
    return files.mapInArrow(partial(_read_files, to_arrow_schema(schema)), schema)


def _write_release_files(
    uri: str, header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each release to a hidden temp file, then rename it, so partial files are never visible."""
    (fs, table_path), n_files = open_with_arrow(uri), 0
    file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
    for release_id, chunks in groupby(_group_by_release(batches), itemgetter(0)):
        partition_value = (
            "__HIVE_DEFAULT_PARTITION__" if release_id is None else release_id
        )
        partition_dir = f"{table_path}/{_RELEASE_COLUMN}={partition_value}"
        n_files = n_files + 1
        temp_path = f"{partition_dir}/.{file_name}.{uuid.uuid4().hex}"
        fs.create_dir(partition_dir)
        with fs.open_output_stream(temp_path) as stream:
            stream.write(f"{header}\n".encode())
            for _, records in chunks:
                stream.write("\n".join([*records, ""]).encode())
        fs.move(temp_path, f"{partition_dir}/{file_name}")
    yield pa.record_batch({"n_files": [n_files]})


def _group_by_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, list[str]]]:
    """Group consecutive records in each batch by release, yielding ``(release_id, records)``."""
    for batch in batches:
        runs = pc.run_end_encode(batch[_RELEASE_COLUMN])
        records = batch["text"].to_numpy(False).tolist()
        run_ends = runs.run_ends.to_pylist()
        for release_id, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield release_id, records[start:end]


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records of the listed files, combining small files into larger batches."""
    buffer, n_rows = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for records in _parse_csv_file(file, schema):
            buffer.append(records)
            n_rows += records.num_rows
            if n_rows >= _ROWS_PER_BATCH:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, n_rows = [], 0
    yield from pa.Table.from_batches(buffer, schema).combine_chunks().to_batches()


def _parse_csv_file(file: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    release_idx = schema.get_field_index(_RELEASE_COLUMN)
    data_schema, (fs, path) = schema.remove(release_idx), open_with_arrow(file["uri"])
    options = (
        arrow_csv.ReadOptions(
            use_threads=False, block_size=min(file["length"] + 1, _BLOCK_BYTES)
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=data_schema, null_values=[""], strings_can_be_null=True
        ),
    )
    with fs.open_input_stream(path) as stream, arrow_csv.open_csv(
        stream, *options
    ) as reader:
        if reader.schema.names != data_schema.names:
            raise ValueError(
                f"{file['uri']} has {reader.schema.names}, not {data_schema.names}"
            )
        for records in reader:
            release_ids = pa.repeat(
                pa.scalar(file[_RELEASE_COLUMN], schema[release_idx].type),
                records.num_rows,
            )
            yield records.add_column(release_idx, schema[release_idx], release_ids)
