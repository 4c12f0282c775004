"""Decode selected tabs from many workbooks, using archive members as the units of work.

A task reads a file's index and skips unselected tabs. It decodes the selected tabs in place if their
uncompressed size, including shared strings, is at most ``spark.tabflow.maxMemberBytes``. In a larger
workbook each selected tab gets its own task, which fetches only that member. A shared string table
above the limit also gets its own task, and Spark then joins it to the cells that reference it. No
task therefore holds a large archive, tab or string table in memory.

A tab is *readable* if the workbook's index, its shared strings and the tab itself can be decoded.
Other tabs have no effect, so a tab's status never depends on which others are selected.
"""

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.datasets import DATASETS, Dataset
from tabflow.operators.joins import join_groups
from tabflow.runtime import materialise, materialise_as_table, materialise_with_metrics
from tabflow.settings import MAX_MEMBER_BYTES
from tabflow.sources.downloads import UNRECOGNISED_NAME_REASON, WORKBOOKS
from tabflow.sources.folders import open_file
from tabflow.sources.xlsx import DECODE_ERRORS, Workbook

FILE_KEYS = ("file", *WORKBOOKS.keys)
TAB_KEYS = (*WORKBOOKS.keys, "sheet_index")
DOWNLOAD_KEYS = ["release_id", "dataset"]
EMPTY_FILE_REASON = "the file is empty"

_ROW_COLUMNS = (*TAB_KEYS, "row_idx", "gap_start", "cells")
_STATUS_COLUMNS = (
    *FILE_KEYS,
    "status",
    "reason",
    "sheet_index",
    "sheet_name",
    "n_rows",
    "n_cols",
)
_READ_BUFFER_BYTES = 1 << 20
_RECORDS_PER_BATCH = 2_000
_STRINGS_PER_RECORD = 32
_RECORD_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "file": pa.string(),
        "release_id": pa.int64(),
        "dataset": pa.string(),
        "workbook_id": pa.int64(),
        "sheet_index": pa.int32(),
        # Row fields. `gap_start` is the first of the blank rows preceding this row. Until shared
        # strings are joined, `refs` holds each cell's string index. Shared string records also use
        # `cells`, indexed from `row_idx`.
        "row_idx": pa.int32(),
        "gap_start": pa.int32(),
        "cells": pa.list_(pa.string()),
        "refs": pa.list_(pa.int32()),
        # Status fields.
        "status": pa.string(),
        "reason": pa.string(),
        "sheet_name": pa.string(),
        "n_rows": pa.int32(),
        "n_cols": pa.int32(),
        # Fields for a member deferred to its own task: either a tab or the shared string table.
        "is_joined": pa.bool_(),
        "uri": pa.string(),
        "length": pa.int64(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class TabChoice:
    """Which tab of a workbook to decode: a name, a zero-based index, or ``None`` for every tab."""

    default: str | int | None = 0
    by_dataset: Mapping[str, str | int] = field(default_factory=dict)

    @classmethod
    def data_tabs(cls, datasets: Sequence[Dataset] = DATASETS) -> "TabChoice":
        """Select the tab on which each dataset is published, defaulting to the first tab."""
        return cls(by_dataset={dataset.name: dataset.tab for dataset in datasets})


def decode(
    files: DataFrame, tabs: TabChoice, latest_only: bool, n_tasks: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the selected tabs' stored rows and a status per tab, or per file that yields no tab.

    Rows from a tab that failed partway through are included. With ``latest_only``, the downloads
    of each release and dataset are tried newest first, falling back only if one is unreadable.
    Files without a ``content`` column are repartitioned into ``n_tasks`` partitions.
    """
    limit = MAX_MEMBER_BYTES.get(files.sparkSession)
    records, n_members, n_joined = _materialize_records(
        _repartition_files(files, latest_only, n_tasks),
        partial(_decode_files, tabs, limit, latest_only),
    )
    rows = _select_record_type(records, "rows", *_ROW_COLUMNS)
    statuses = _select_record_type(records, "verdicts", *_STATUS_COLUMNS)
    if not n_members:
        return rows, statuses

    member_records, *_ = _materialize_records(
        _select_record_type(records, "members", "*").repartition(n_members),
        _decode_members,
    )
    member_rows = _select_record_type(member_records, "rows", "*")
    member_statuses = _select_record_type(member_records, "verdicts", "*")
    if n_joined:
        member_rows, member_statuses = _join_shared_strings(
            member_rows, member_statuses, member_records
        )
    rows = rows.union(member_rows.select(*_ROW_COLUMNS))
    statuses = statuses.union(member_statuses.select(*_STATUS_COLUMNS))

    failed = member_statuses.where("status = 'unreadable'")
    if not latest_only or failed.isEmpty():
        return rows, statuses
    failed = failed.selectExpr(*DOWNLOAD_KEYS, "workbook_id AS failed_id")
    fallback_files = (
        files.join(failed, DOWNLOAD_KEYS)
        .where("workbook_id < failed_id")
        .drop("failed_id")
    )
    fallback_rows, fallback_statuses = decode(
        fallback_files, tabs, latest_only, n_tasks
    )
    return rows.union(fallback_rows), statuses.union(fallback_statuses)


def _repartition_files(
    files: DataFrame, latest_first: bool, n_tasks: int | None
) -> DataFrame:
    partition_keys = DOWNLOAD_KEYS if latest_first else []
    if "content" in files.columns:
        files = files.select(*FILE_KEYS, "content")
        files = files.repartition(*partition_keys) if partition_keys else files
    else:
        files = files.select(*FILE_KEYS, "uri", "length").repartition(
            n_tasks, *partition_keys
        )
    return (
        files.sortWithinPartitions(*partition_keys, F.desc("workbook_id"))
        if partition_keys
        else files
    )


def _materialize_records(
    work_items: DataFrame, decode_items: Callable[[Iterator[dict]], Iterator[dict]]
) -> tuple[DataFrame, int, int]:
    """Decode files or archive members and materialise the result.

    Return the records, the number of deferred members, and how many of those take part in a
    shared string join.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = decode_items(item for batch in batches for item in batch.to_pylist())
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_RECORD_SCHEMA))
            )

    records, counts = materialise_with_metrics(
        work_items.mapInArrow(decode_partition, from_arrow_schema(_RECORD_SCHEMA)),
        *("count_if(part = 'members')", "count_if(is_joined)"),
        store=lambda df: materialise_as_table(df, "part"),
    )
    return records, *counts


def _select_record_type(
    records: DataFrame, record_type: str, *columns: str
) -> DataFrame:
    return records.where(F.col("part") == record_type).selectExpr(*columns)


def _join_shared_strings(
    rows: DataFrame, statuses: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve shared string references in cells and recompute the status of the affected tabs."""
    workbook_keys = list(WORKBOOKS.keys)
    row_keys = [*TAB_KEYS, "row_idx"]
    unresolved_rows = rows.where("refs IS NOT NULL")
    strings = _select_record_type(
        records,
        "strings",
        *workbook_keys,
        "row_idx",
        "posexplode(cells) AS (place, text)",
    )
    strings = strings.selectExpr(*workbook_keys, "row_idx + place AS ref", "text")
    cells = unresolved_rows.selectExpr(
        *row_keys, "posexplode(refs) AS (col_idx, ref)"
    ).where("ref IS NOT NULL")
    # The join key is skewed: a few strings, such as the suppressed-count marker, account for a
    # large share of all cells.
    ref_counts = cells.groupBy(*workbook_keys, "ref").agg(F.count("*").alias("n_rows"))
    strings_by_row = (
        join_groups(
            cells,
            ref_counts.join(strings, [*workbook_keys, "ref"]),
            [*workbook_keys, "ref"],
        )
        .groupBy(*row_keys)
        .agg(F.expr("map_from_entries(collect_set(struct(col_idx, text))) AS found"))
    )
    resolved_cells = F.expr(
        "transform(cells, (cell, at) -> coalesce(cell, nullif(found[at], '')))"
    )
    width_sql = "array_max(transform(cells, (cell, at) -> IF(cell IS NULL, 0, at + 1)))"
    resolved_rows = materialise_as_table(
        unresolved_rows.join(strings_by_row, row_keys, "left")
        .withColumn("cells", resolved_cells)
        .withColumn("cells", F.expr(f"slice(cells, 1, {width_sql})"))
        .selectExpr(
            *_ROW_COLUMNS,
            "size(coalesce(found, map())) < size(array_compact(refs)) AS lacks",
        )
    )

    # Empty strings count as null, so a tab's dimensions are only known after the join.
    tab_dimensions = resolved_rows.groupBy(*TAB_KEYS).agg(
        F.expr("max(IF(size(cells) > 0, row_idx + 1, 0)) AS height"),
        F.expr("max(size(cells)) AS width"),
        F.expr("IF(any(lacks), 'a shared string is missing', NULL) AS lack"),
    )
    string_errors = (
        _select_record_type(records, "strings", *workbook_keys, "reason AS damage")
        .dropna()
        .distinct()
    )
    updated_statuses = (
        statuses.join(tab_dimensions, list(TAB_KEYS), "left")
        .join(string_errors, workbook_keys, "left")
        .withColumn("reason", F.coalesce("damage", "reason", "lack"))
        .selectExpr(
            *(*FILE_KEYS, "IF(reason IS NULL, 'ok', 'unreadable') AS status", "reason"),
            *(
                f"IF(reason IS NULL, {name}, NULL) AS {name}"
                for name in ("sheet_index", "sheet_name")
            ),
            "IF(reason IS NULL, coalesce(height, n_rows), NULL) AS n_rows",
            "IF(reason IS NULL, coalesce(width, n_cols), NULL) AS n_cols",
        )
    )
    return rows.where("refs IS NULL").select(*_ROW_COLUMNS).union(
        resolved_rows.select(*_ROW_COLUMNS)
    ), materialise(updated_statuses)


def _decode_files(
    tabs: TabChoice, limit: int, latest_only: bool, files: Iterator[dict]
) -> Iterator[dict]:
    for _, downloads in groupby(files, itemgetter(*DOWNLOAD_KEYS)):
        for file in downloads:
            for record in _decode_file(file, tabs, limit):
                yield record
            if latest_only and record.get("status") != "unreadable":
                break


def _decode_file(file: dict, tabs: TabChoice, limit: int) -> Iterator[dict]:
    """Yield at least one record for a file, always ending with a status or a deferred member."""
    keys = {name: file[name] for name in FILE_KEYS}
    if None in keys.values() or not (file.get("length") or file.get("content")):
        yield _build_unreadable_record(
            keys,
            UNRECOGNISED_NAME_REASON if None in keys.values() else EMPTY_FILE_REASON,
        )
        return
    with _open_workbook_file(file) as archive:
        try:
            workbook = Workbook(archive)
        except DECODE_ERRORS as error:
            yield _build_unreadable_record(keys, _format_error(error))
            return
        selector = tabs.by_dataset.get(file["dataset"], tabs.default)
        selected_indices = [
            index
            for index, (name, _) in enumerate(workbook.tabs)
            if selector in (None, index, name)
        ]
        selected_indices = (
            selected_indices if selector is None else selected_indices[:1]
        )
        string_bytes = workbook.sizes[workbook.string_table]
        if not selected_indices:
            yield _build_unreadable_record(keys, f"there is no tab {selector!r}") | {
                "status": "no_sheet"
            }
        elif (
            string_bytes
            + sum(workbook.sizes[workbook.tabs[index][1]] for index in selected_indices)
            <= limit
        ):
            for sheet_index in selected_indices:
                yield from _decode_tab(workbook, keys, sheet_index, is_joined=False)
        else:
            is_joined = string_bytes > limit
            for sheet_index in (
                [*selected_indices, None] if is_joined else selected_indices
            ):
                yield file | {
                    "part": "members",
                    "sheet_index": sheet_index,
                    "is_joined": is_joined,
                }


def _decode_members(members: Iterator[dict]) -> Iterator[dict]:
    for member in members:
        keys = {name: member[name] for name in FILE_KEYS}
        with _open_workbook_file(member) as archive:
            workbook = Workbook(archive)
            if member["sheet_index"] is None:
                yield from _decode_shared_strings(workbook, keys)
            else:
                yield from _decode_tab(
                    workbook, keys, member["sheet_index"], member["is_joined"]
                )


def _decode_tab(
    workbook: Workbook, keys: dict, sheet_index: int, is_joined: bool
) -> Iterator[dict]:
    sheet_name, member = workbook.tabs[sheet_index]
    base_record = keys | {"part": "rows", "sheet_index": sheet_index}
    n_rows = 0
    n_cols = 0
    try:
        for row_idx, cells in workbook.rows(member, look_up=not is_joined):
            row = base_record | {
                "row_idx": row_idx,
                "gap_start": n_rows,
                "cells": cells,
            }
            if is_joined:
                row["refs"] = [
                    cell if isinstance(cell, int) else None for cell in cells
                ]
                row["cells"] = [
                    cell if isinstance(cell, str) else None for cell in cells
                ]
            yield row
            n_rows, n_cols = row_idx + 1, max(n_cols, len(cells))
    except DECODE_ERRORS as error:
        yield _build_unreadable_record(
            keys, f"{_format_error(error)}, in tab {sheet_name!r}"
        )
        return
    if not n_rows:
        yield base_record | {"row_idx": 0, "gap_start": 0, "cells": []}
    tab_metadata = {"sheet_name": sheet_name, "n_rows": n_rows, "n_cols": n_cols}
    yield base_record | tab_metadata | {"part": "verdicts", "status": "ok"}


def _decode_shared_strings(workbook: Workbook, keys: dict) -> Iterator[dict]:
    base_record = keys | {"part": "strings"}
    try:
        for chunk_index, strings in enumerate(
            batched(workbook.strings(), _STRINGS_PER_RECORD)
        ):
            yield base_record | {
                "row_idx": chunk_index * _STRINGS_PER_RECORD,
                "cells": strings,
            }
    except DECODE_ERRORS as error:
        yield base_record | {"reason": _format_error(error)}


def _open_workbook_file(file: dict) -> BinaryIO:
    """Open a workbook, loading a small file into memory and reading a larger one on demand."""
    if file.get("content"):
        return io.BytesIO(file["content"])
    if file["length"] > _READ_BUFFER_BYTES:
        return open_file(file["uri"], _READ_BUFFER_BYTES)
    with open_file(file["uri"]) as stream:
        return io.BytesIO(stream.read(file["length"]))


def _build_unreadable_record(keys: dict, reason: str) -> dict:
    return keys | {"part": "verdicts", "status": "unreadable", "reason": reason}


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
