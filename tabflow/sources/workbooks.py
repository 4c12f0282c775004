"""Decode multiple workbooks into a single grid table.

Tasks stream the non-blank rows of each selected tab, followed by a status record; see
:mod:`.decoding`. Spark then drops the rows of tabs that failed partway through, and fills in
blank rows and cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.joins import join_lookup
from tabflow.sources.decoding import (
    EMPTY_FILE_REASON,
    FILE_KEYS,
    TAB_KEYS,
    TabChoice,
    decode,
)
from tabflow.sources.folders import Listing

ALL_TABS = TabChoice(default=None)
DATA_TABS = TabChoice.data_tabs()


class DecodedWorkbooks:
    """The selected tabs of ``files``, decoded once on construction. Other tabs are not opened.

    ``files`` is a DataFrame with a ``content`` column, or a listing; both need :data:`FILE_KEYS`.
    With ``latest_only``, only the latest readable download per release and dataset produces a sheet,
    and earlier downloads are not opened.
    """

    def __init__(
        self,
        files: DataFrame | Listing,
        tabs: TabChoice = DATA_TABS,
        *,
        latest_only: bool = False,
    ):
        if latest_only and tabs.default is None:
            raise ValueError(
                "To choose among downloads, one tab of each must be wanted"
            )
        if isinstance(files, Listing):
            self._rows, self._verdicts = decode(
                files.files, tabs, latest_only, files.n_tasks()
            )
        else:
            self._rows, self._verdicts = decode(files, tabs, latest_only)

    def verdicts(self) -> DataFrame:
        """Return one status row per selected tab (``ok`` or ``unreadable``) and per file with none.

        Such a file has status ``unreadable``, or ``no_sheet`` if no tab has the requested name or position.
        """
        return self._verdicts

    def failures(self) -> DataFrame:
        """Return the tabs and files that could not be decoded, with ``status`` and ``reason``."""
        return self._verdicts.filter("status != 'ok'").select(
            *FILE_KEYS, "status", "reason"
        )

    def sheets(self) -> DataFrame:
        """Return each tab's rows up to the last non-blank one, without trailing blank cells.

        An empty tab produces one blank row, so that extraction still reports a status for it.
        """
        valid_tabs = self._verdicts.filter("status = 'ok'").select(
            *TAB_KEYS, "sheet_name", "n_rows", "n_cols"
        )
        return (
            join_lookup(self._rows, valid_tabs, TAB_KEYS, spread_by=["row_idx"])
            .selectExpr("*", "explode(sequence(gap_start, row_idx)) AS position")
            .filter("position < greatest(n_rows, 1)")
            .selectExpr(
                *TAB_KEYS,
                "sheet_name",
                "n_cols",
                "position AS row_idx",
                "IF(position = row_idx, cells, array()) AS cells",
            )
        )

    def grid(self) -> DataFrame:
        """Return the rows of non-empty tabs, each padded with nulls to its tab's width."""
        padding = F.expr("array_repeat(CAST(NULL AS STRING), n_cols - size(cells))")
        rows = self.sheets().filter("n_cols > 0")
        return rows.withColumn("cells", F.concat("cells", padding)).drop("n_cols")


def build_empty_file_failures(files: DataFrame) -> DataFrame:
    """Build :meth:`DecodedWorkbooks.failures` rows for files that are known to be empty."""
    return files.selectExpr(
        *FILE_KEYS, "'unreadable' AS status", f"'{EMPTY_FILE_REASON}' AS reason"
    )
