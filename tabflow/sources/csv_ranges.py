"""Split CSV files into record-aligned byte ranges without shuffling their contents.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. It
therefore parses its split under every possible quote state, and only those outcomes, one row per
split, are shuffled. Chaining them in file order resolves each split's actual state, and with it the
offset of the split's first record.

A quote opens a quoted field only at the start of a field, and only if the next unescaped quote is
followed by a comma or a line ending. Any other quote is a literal. A stray quote thus corrupts only
its own record, and the parsed records do not depend on the split boundaries.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.sources.folders import open_file

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_INITIAL_HEADER_READ_BYTES = 4096

_PARSE_OUTCOME_TYPE = pa.struct(
    {"ends_open": pa.bool_(), "start": pa.int64(), "n_records": pa.int64()}
)
_SPLIT_FIELDS = {"path": pa.string(), "length": pa.int64(), "offset": pa.int64()}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {**_SPLIT_FIELDS, "closes": pa.bool_(), "outcomes": pa.list_(_PARSE_OUTCOME_TYPE)}
)


def compute_record_ranges(
    files: DataFrame, split_bytes: int, n_tasks: int
) -> DataFrame:
    """Split each file, given by ``path`` and ``length``, into ranges of about ``split_bytes``.

    Each range has ``start`` and ``end`` offsets, the number of preceding records (``n_before``) and
    the offsets of its file's first range (``head``). A file with no records gets one empty range.
    """
    offsets = F.expr(f"explode(sequence(0L, length - 1, {split_bytes}L)) AS offset")
    splits = files.select("path", "length", offsets).repartition(n_tasks)
    splits = splits.mapInArrow(
        partial(_summarise_splits, split_bytes),
        from_arrow_schema(_SPLIT_SUMMARY_SCHEMA),
    )

    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("offset")
    reverse_window = file_window.orderBy(F.desc("offset"))
    lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    # Each split either sets the quote state, toggles it or leaves it unchanged.
    end_if_closed, end_if_open = (
        F.expr(f"int(outcomes[{index}].ends_open)") for index in (0, 2)
    )
    toggle_count = F.count_if(end_if_closed > end_if_open).over(running_window)
    last_set = F.last(
        F.when(end_if_closed == end_if_open, end_if_closed + F.col("flips")),
        ignorenulls=True,
    )
    ends_open = (
        F.coalesce(last_set.over(running_window), F.lit(0)) + F.col("flips")
    ) % 2
    return (
        splits.withColumn(
            "closes_later", F.last("closes", ignorenulls=True).over(lookahead_window)
        )
        .withColumn("flips", toggle_count)
        .withColumn("ends_open", ends_open.cast("int"))
        .withColumn("starts_open", F.lag("ends_open", default=0).over(running_window))
        .withColumn(
            "outcome", F.expr("outcomes[2 * starts_open + int(closes_later <=> true)]")
        )
        .select(*_SPLIT_FIELDS, "outcome.start", "outcome.n_records")
        .withColumn("n_in_file", F.sum("n_records").over(file_window))
        .where("n_records > 0 OR (n_in_file = 0 AND offset = 0)")
        .select(
            *("path", "offset", F.coalesce("start", "length").alias("start")),
            F.coalesce(F.lead("start").over(running_window), "length").alias("end"),
            (F.sum("n_records").over(running_window) - F.col("n_records")).alias(
                "n_before"
            ),
        )
        .withColumn("head", F.first(F.struct("start", "end")).over(running_window))
        .drop("offset")
    )


def read_records(path: str, start: int, end: int) -> pa.Array:
    """Read the records in a byte range, without line endings. For use inside a task."""
    return _CsvLines(_read(path, start, end)).records()


def read_first_record(path: str, start: int, end: int) -> bytes | None:
    """Read the first record in a byte range, growing the read size until its end is unambiguous."""
    read_size = _INITIAL_HEADER_READ_BYTES
    while start + read_size < end:
        complete_lines, _, _ = _read(path, start, start + read_size).rpartition(b"\n")
        if records := _CsvLines(complete_lines).records(closes_later=True):
            return records[0].as_py()
        read_size *= 8
    return next((record.as_py() for record in read_records(path, start, end)), None)


class _CsvLines:
    """Complete CSV lines. Only odd-length runs of quotes can open or close a multiline field."""

    def __init__(self, text: bytes):
        self._data = data = np.frombuffer(b"\n%b\n" % text, np.uint8)
        self._breaks = np.flatnonzero(data == _LF)
        self._line_ends = self._breaks - (data[self._breaks - 1] == _CR)
        quote_runs = np.flatnonzero(np.diff(data == _QUOTE)).reshape(-1, 2) + 1
        self._quotes, run_ends = quote_runs[
            (quote_runs[:, 1] - quote_runs[:, 0]) % 2 == 1
        ].T
        self._can_open = np.isin(data[self._quotes - 1], (_COMMA, _LF))
        self._can_close = (data[run_ends] == _COMMA) | (
            data[run_ends + (data[run_ends] == _CR)] == _LF
        )

    def records(self, closes_later: bool = False) -> pa.Array:
        """Return the records that end within these lines."""
        boundaries, _ = self._unquoted_breaks(False, closes_later)
        offsets = np.stack(
            [self._breaks[boundaries[:-1]] + 1, self._line_ends[boundaries[1:]]], axis=1
        )
        offsets = np.append(offsets[offsets[:, 0] < offsets[:, 1]], len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        records_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return records_and_gaps.take(np.arange(0, len(records_and_gaps), 2)).cast(
            pa.binary()
        )

    def summary(self, offset: int) -> dict:
        """Return whether these lines close an already open quote, and their four parse outcomes."""
        has_text = np.append(self._breaks[:-1] + 1 < self._line_ends[1:], False)
        outcomes = []
        for starts_open, closes_later in product((False, True), repeat=2):
            boundaries, ends_open = self._unquoted_breaks(starts_open, closes_later)
            record_starts = offset + self._breaks[boundaries[has_text[boundaries]]]
            outcomes.append(
                (ends_open, next(iter(record_starts), None), len(record_starts))
            )
        return {"closes": next(iter(self._can_close), None), "outcomes": outcomes}

    def _unquoted_breaks(
        self, starts_open: bool, closes_later: bool
    ) -> tuple[np.ndarray, bool]:
        """Return the indices of the unquoted line breaks, and whether a quote is left open.

        A run of quotes that could both open and close a field toggles the quote state. Any other
        run sets it.
        """
        target_state = np.append(starts_open, self._can_open)
        is_toggle = np.append(False, self._can_open & self._can_close)
        last_set = np.maximum.accumulate(np.arange(len(is_toggle)) * ~is_toggle)
        toggle_parity = np.logical_xor.accumulate(is_toggle)
        is_open = (target_state ^ toggle_parity)[last_set] ^ toggle_parity
        is_quoted = is_open & np.append(self._can_close, closes_later)
        return (
            np.flatnonzero(~is_quoted[np.searchsorted(self._quotes, self._breaks)]),
            is_open[-1],
        )


def _read(path: str, start: int, end: int) -> bytes:
    with open_file(path) as file:
        file.seek(start)
        return file.read(end - start).removeprefix(b"" if start else BOM_UTF8)


def _summarise_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a parse summary for each split. A line belongs to the split in which it starts."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        offset = split["offset"]
        with open_file(split["path"]) as file:
            start = file.seek(max(offset - 1, 0))
            text = file.read(offset + split_bytes - 1 - start)
            if not offset:
                text = (text + file.readline()).removeprefix(BOM_UTF8)
            else:
                text = (
                    text.partition(b"\n")[2] + file.readline() if b"\n" in text else b""
                )
            summary = _CsvLines(text).summary(file.tell() - len(text))
        yield pa.RecordBatch.from_pylist([split | summary], _SPLIT_SUMMARY_SCHEMA)
