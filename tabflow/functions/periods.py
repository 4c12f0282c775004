"""Parse and convert years and months between header cells, ``YYYY-MM`` strings and indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.functions.labels import strip

# Month names exactly as they appear in sheet headers.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def is_year(cell: Column) -> Column:
    """Check whether a cell is a year from 1900 to 2100, ignoring surrounding whitespace."""
    return cell.rlike(r"(?U)\A\s*(?:19[0-9]{2}|20[0-9]{2}|2100)\s*\z")


def is_month(cell: Column) -> Column:
    """Check whether a cell is one of :data:`MONTHS`, ignoring surrounding whitespace."""
    return cell.rlike(rf"(?U)\A\s*(?:{'|'.join(MONTHS)})\s*\z")


def is_quarter_total(cell: Column) -> Column:
    """Check whether a cell is ``Q1 Total`` to ``Q4 Total``, ignoring surrounding whitespace."""
    return cell.rlike(r"(?U)\A\s*Q[1-4] Total\s*\z")


def month_number(cell: Column) -> Column:
    """Return the month number (1 to 12), or null if the cell is not a month name."""
    return F.nullif(F.find_in_set(strip(cell), F.lit(",".join(MONTHS))), F.lit(0))


def leading_year(text: Column | str) -> Column:
    """Extract the leading year from ``2016``, ``2016 Total`` or ``2016-03``, or null if absent."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{4}")).cast("int")


def totalled_year(cell: Column) -> Column:
    """Extract the year from a ``YYYY Total`` header cell, or null if it does not match."""
    return F.regexp_substr(strip(cell), F.lit(r"\A[0-9]{4}(?= Total\z)")).cast("int")


def period_text(year: Column, month: Column) -> Column:
    """Format as ``YYYY-MM``, or ``YYYY`` if the month is null. A null year yields null."""
    month_suffix = F.concat(F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.coalesce(month_suffix, F.lit(""))
    )


def month_index(year: str = "year", month: str = "month") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.col(year) * 12 + F.col(month) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` as ``YYYY-MM``."""
    return period_text(F.floor(index / 12), index % 12 + 1)


def micros_to_days(micros: Column) -> Column:
    """Convert microseconds to 24-hour days, rounding down."""
    micros_per_day = F.lit(MICROS_PER_DAY)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(micros_to_days(F.unix_micros(timestamp)))
