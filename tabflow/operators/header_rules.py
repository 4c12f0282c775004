"""Rules for detecting a sheet's header.

A rule is evaluated on one row per sheet, with two columns: ``width``, the length of the longest
row, and ``head``, the top rows in order as structs of ``row_idx``, ``year_cols`` (the indexes of
the row's year cells) and ``n_months`` (its number of month cells).
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class HeaderRule(ABC):
    """Base class for detecting the year row, the month row and the number of label columns."""

    monthly = True

    @property
    @abstractmethod
    def last_row(self) -> int:
        """The index of the last row that can belong to the header."""

    @abstractmethod
    def locate(self) -> Column:
        """Return a struct of ``year_row``, ``month_row`` and ``n_labels``, each null if missing."""

    def _header(
        self, year_row: str | int, month_row: str | int, n_labels: str | int
    ) -> Column:
        return F.expr(
            f"struct({year_row} AS year_row, {month_row} AS month_row, {n_labels} AS n_labels,"
            f" {self.monthly} AS monthly)"
        )


def _first_match_sql(array: str, condition: str) -> str:
    return f"get(filter({array}, {condition}), 0)"


def _first_year_row_sql(min_years: int, scan_rows: int) -> str:
    return _first_match_sql(
        "head", f"r -> r.row_idx < {scan_rows} AND size(r.year_cols) >= {min_years}"
    )


@dataclass(frozen=True)
class FixedHeader(HeaderRule):
    """A header at a fixed position."""

    year_row: int
    month_row: int
    n_labels: int

    @property
    def last_row(self) -> int:
        return self.month_row

    def locate(self) -> Column:
        return self._header(self.year_row, self.month_row, self.n_labels)


@dataclass(frozen=True)
class YearRunHeader(HeaderRule):
    """Match the first row with ``min_years`` consecutive year cells; labels are to their left.

    The run must start at a column index in ``starts``, and the sheet must extend past the run's
    first ``min_years`` cells.
    """

    min_years: int = 5
    starts: range = range(2, 8)
    scan_rows: int = 12

    monthly = False

    @property
    def last_row(self) -> int:
        return self.scan_rows - 1

    def locate(self) -> Column:
        end_offset = self.min_years - 1
        start_sql = _first_match_sql(
            "r.year_cols",
            f"(c, i) -> c >= {self.starts.start}"
            f" AND c < least({self.starts.stop}, width - {self.min_years})"
            f" AND get(r.year_cols, i + {end_offset}) = c + {end_offset}",
        )
        candidates_sql = f"transform(head, r -> named_struct('row_idx', r.row_idx, 'start', {start_sql}))"
        run_sql = _first_match_sql(
            candidates_sql, f"r -> r.row_idx < {self.scan_rows} AND r.start IS NOT NULL"
        )
        return self._header(
            f"{run_sql}.row_idx", "CAST(NULL AS INT)", f"{run_sql}.start"
        )


@dataclass(frozen=True)
class YearCountHeader(HeaderRule):
    """Match the first row with at least ``min_years`` year cells in any position.

    The month row is ``month_offset`` rows below it. Unless ``n_labels`` is given, the label
    columns are those to the left of the first year.
    """

    min_years: int
    month_offset: int
    n_labels: int | None = None
    scan_rows: int = 12

    @property
    def last_row(self) -> int:
        return self.scan_rows - 1 + self.month_offset

    def locate(self) -> Column:
        year_row_sql = _first_year_row_sql(self.min_years, self.scan_rows)
        return self._header(
            f"{year_row_sql}.row_idx",
            f"{year_row_sql}.row_idx + {self.month_offset}",
            self.n_labels or f"{year_row_sql}.year_cols[0]",
        )


@dataclass(frozen=True)
class YearMonthHeader(HeaderRule):
    """Match the first row with ``min_years`` years, then the next with ``min_months`` months."""

    min_years: int
    min_months: int
    n_labels: int
    scan_rows: int = 10

    @property
    def last_row(self) -> int:
        return self.scan_rows - 1

    def locate(self) -> Column:
        year_row_idx_sql = (
            f"{_first_year_row_sql(self.min_years, self.scan_rows)}.row_idx"
        )
        month_row_sql = _first_match_sql(
            "head",
            f"m -> m.n_months >= {self.min_months}"
            f" AND m.row_idx > {year_row_idx_sql} AND m.row_idx < {self.scan_rows}",
        )
        return self._header(year_row_idx_sql, f"{month_row_sql}.row_idx", self.n_labels)
