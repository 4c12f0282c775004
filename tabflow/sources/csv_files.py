"""Reader for CSV files of any size, each with its own header.

Spark's CSV reader applies one column order to all files in a scan, cannot distinguish missing from
empty trailing fields, and reads a file with quoted line breaks in a single task. Instead, tasks
here read record-aligned byte ranges (see :mod:`.csv_ranges`), SQL splits the records into fields,
and fields are resolved by name against each file's header. A file of up to
``spark.tabflow.maxFileBytes`` is read as one range. Lines may end in LF or CRLF; blank lines and a
byte-order mark are ignored. Files may be compressed as ``.csv.gz``, ``.csv.bz2`` or ``.csv.zst``;
see :mod:`.unpacking`.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.evaluation import evaluate_once
from tabflow.runtime import materialise
from tabflow.settings import MAX_FILE_BYTES
from tabflow.sources.csv_ranges import (
    read_first_record,
    read_records,
    compute_record_ranges,
)
from tabflow.sources.folders import COMPRESSION_SUFFIX_PATTERN, find_files
from tabflow.sources.unpacking import decompress_files

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|[^,\n]*+)"

_WHOLE_FILE_RANGE = ("0L AS start", "length AS end")
_EXTENSION_PATTERN = f"csv{COMPRESSION_SUFFIX_PATTERN}?"


def csv_stem(path: str) -> str | None:
    """Return the name of a CSV file or table without extensions, or None for a non-CSV path."""
    match = re.search(rf"([^/]*)[.]{_EXTENSION_PATTERN}\Z", path)
    return match and match[1]


class CsvFiles:
    """Reader for the file at ``location`` or the CSV files under it. Headers are read eagerly."""

    def __init__(self, spark: SparkSession, location: str):
        max_bytes = MAX_FILE_BYTES.get(spark)
        raw_listing = find_files(spark, location, _EXTENSION_PATTERN)
        listing = decompress_files(
            raw_listing.narrowed(lambda files: files.withColumn("path", F.col("uri")))
        )
        files = listing.files
        n_tasks = listing.n_tasks(max_bytes)
        is_large = F.col("length") > max_bytes
        ranges = files.filter(~is_large).selectExpr(
            "*", *_WHOLE_FILE_RANGE, "0L AS n_before"
        )
        ranges = ranges.withColumn("head", F.struct("start", "end"))
        if listing.longest > max_bytes:
            large_files = files.filter(is_large)
            splits = compute_record_ranges(
                large_files.selectExpr("uri AS path", "length"), max_bytes, n_tasks
            )
            ranges = ranges.unionByName(
                splits.withColumnRenamed("path", "uri").join(large_files, "uri")
            )
        ranges = _with_arrow_column(
            ranges.repartition(n_tasks), "header", "binary", _add_headers
        )
        header = _split_fields(F.col("header").cast("string"))
        self._ranges = materialise(
            ranges.withColumn("header", header).drop("head", "length")
        )

    def files(self) -> DataFrame:
        """Return :meth:`headers` plus a ``damage`` column with any decompression error."""
        return self._ranges.filter("n_before = 0").select("path", "header", "damage")

    def headers(self) -> DataFrame:
        """Return each file's ``path`` and ``header``, which is null if the file has no records."""
        return self.files().drop("damage")

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by earliest position."""
        positions = (
            self.headers().select(F.posexplode("header")).groupBy("col").min("pos")
        )
        return [
            name for name, _ in sorted(positions.collect(), key=lambda row: row[::-1])
        ]

    def records(
        self,
        columns: Sequence[str],
        transform_files: Callable[[DataFrame], DataFrame] = lambda files: files,
    ) -> DataFrame:
        """Return one row per data ``record``, with ``columns`` accessible through :func:`field`.

        Each row includes its file's ``path`` and a ``record_no`` starting at 1 after the header.
        ``transform_files`` can filter files before they are read, or derive columns from ``path``
        and ``header`` before the records are exploded. A corrupt file (non-null ``damage``) yields
        one row with a null record, so that it is quarantined like a malformed record.
        """
        requested_columns = F.lit(list(columns)).cast("array<string>")
        positions = F.transform(
            requested_columns, lambda name: F.array_position("header", name).cast("int")
        )
        ranges = transform_files(
            self._ranges.filter("header IS NOT NULL OR damage IS NOT NULL")
        )
        ranges = ranges.withColumns(
            {"n_columns": F.size("header"), "places": positions}
        )
        return (
            _with_arrow_column(
                ranges.drop("header"), "records", "array<binary>", _add_records
            )
            .drop("uri", "start", "end")
            .selectExpr(
                "* EXCEPT (records)", "posexplode_outer(records) AS (place, bytes)"
            )
            .selectExpr("*", "n_before + place AS record_no", "string(bytes) AS record")
            .filter("record_no > 0 OR damage IS NOT NULL")
            .drop("n_before", "place", "bytes")
            .select("*", evaluate_once(fields=_split_fields(F.col("record"))))
        )


def parse_header(content: Column) -> Column:
    """Parse the column names from a file's full ``content``; null if it has no records."""
    text = F.concat(F.regexp_replace(content, r"\A\x{FEFF}", ""), F.lit("\n"))
    first_record = F.regexp_substr(
        text, F.lit(rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    )
    return _split_fields(F.regexp_replace(first_record, r"\r\z", ""))


def has_field(index: int) -> Column:
    """Check whether a record's file has the column at ``index`` in the requested columns."""
    return F.expr(f"places[{index}] > 0")


def field(index: int) -> Column:
    """Return a record's string value for the column at ``index`` in the requested columns.

    The result is null if the field is empty, or missing from the record or its file.
    """
    return F.expr(f"nullif(get(fields, places[{index}] - 1), '')")


def count_extra_fields() -> Column:
    """Return a record's field count minus its header's; negative if fields are missing."""
    return F.expr("size(fields) - n_columns")


def field_count_error() -> Column:
    """Return an error message if a record's field count differs from its header's, else null."""
    message = F.expr(
        "format_string('%d fields, but the header has %d', size(fields), n_columns)"
    )
    return F.when(count_extra_fields() != 0, message)


def _split_fields(record: Column) -> Column:
    def unquote(text: Column) -> Column:
        unquoted = F.replace(
            text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            text.startswith('"') & text.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
        ).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _with_arrow_column(
    ranges: DataFrame, name: str, data_type: str, map_func: Callable
) -> DataFrame:
    return ranges.mapInArrow(
        map_func, ranges.withColumn(name, F.lit(None).cast(data_type)).schema
    )


def _add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [
            read_first_record(split["uri"], **split["head"])
            for split in batch.to_pylist()
        ]
        yield batch.append_column("header", pa.array(headers, pa.binary()))


def _add_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``records`` column, yielding one range at a time to bound task memory."""
    for batch in batches:
        for row_idx, split in enumerate(
            batch.select(["uri", "start", "end"]).to_pylist()
        ):
            records = read_records(*split.values())
            records_column = pa.ListArray.from_arrays([0, len(records)], records)
            yield batch.slice(row_idx, 1).append_column("records", records_column)
