"""Exceptions for data quality failures."""

from pyspark.sql import DataFrame

MAX_PROBLEMS_IN_MESSAGE = 20


class DataError(ValueError):
    """Raised when a job in strict mode rejects its input.

    For row-level failures, ``problems`` is a DataFrame of all invalid rows.
    """

    def __init__(self, message: str, problems: DataFrame | None = None):
        super().__init__(message)
        self.problems = problems

    @classmethod
    def raise_for(cls, problems: DataFrame, description: str) -> None:
        """Raise if ``problems`` is not empty, reporting the row count and the first few rows."""
        count = problems.count()
        if not count:
            return
        sample_rows = problems.orderBy(*problems.columns).take(MAX_PROBLEMS_IN_MESSAGE)
        lines = [f"{count} {description}:", *(str(row.asDict()) for row in sample_rows)]
        if count > len(sample_rows):
            lines.append(
                f"and {count - len(sample_rows)} more; the error's `problems` has them all"
            )
        raise cls("\n  ".join(lines), problems)


class RejectedSheetError(DataError):
    """A sheet's header is missing or invalid."""


class ReconciliationError(DataError):
    """A flow graph's edge values do not reconcile with its source facts."""


class BrokenExportError(DataError):
    """The nodes, links and colours of an exported graph are inconsistent."""


class MissingYearsError(DataError):
    """A table has neither ``year`` and ``value`` columns nor one column per year."""
