"""Parse published counts, which are rounded to multiples of 5, with values 1 to 4 suppressed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.functions.labels import strip

# The publishers' disclosure control: the suppression marker, the range of suppressed counts, the
# value we impute, the rounding step, and the maximum error from either imputation or rounding.
SUPPRESSED_MARKER = "--"
SUPPRESSED_RANGE = range(1, 5)
SUPPRESSED_FILL_VALUE = 2
ROUNDING_STEP = 5
MAX_ROUNDING_ERROR = 2

MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

_THOUSANDS_SEPARATORS = ",\u00a0\u202f"
_NUMBER = rf"\A{MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})?\z"

# Allow 15 integer digits. Values of 10^15 or more are treated as typos and cast to null.
_DECIMAL_SCALE = 15
_NUMBER_TYPE = f"decimal({15 + _DECIMAL_SCALE},{_DECIMAL_SCALE})"


def clean_cell(cell: Column) -> Column:
    """Remove thousands separators and surrounding whitespace from a numeric cell."""
    return strip(F.translate(cell, _THOUSANDS_SEPARATORS, ""))


def is_plain_count(cell: Column) -> Column:
    """Check whether a cell contains only digits and can be cast without cleaning."""
    return cell.rlike(r"\A[0-9]{1,15}\z")


def parse_number(text: Column) -> Column:
    """Parse numbers such as ``-5``, ``12.5`` or ``1e2``. Other text, even ``NaN``, yields null.

    The string is truncated to 15 decimal places before casting. A direct cast would round, turning
    a spreadsheet formula result such as ``2.9999999999999996`` into 3.
    """
    digits = F.regexp_replace(text, "[.]|[eE].*", "")
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("int"), F.lit(0)
    )
    target_length = (
        F.length(F.regexp_extract(text, "[^.eE]*", 0)) + exponent + _DECIMAL_SCALE
    )
    # Append a zero so the string is still a valid number if every digit is truncated.
    truncated = F.concat(
        F.rpad(digits, target_length, "0"), F.lit(f"0e-{_DECIMAL_SCALE + 1}")
    )
    return F.when(text.rlike(_NUMBER), truncated.try_cast(_NUMBER_TYPE))


def parse_count(
    cell: Column,
    *,
    padded_marker: bool = True,
    marker: str = SUPPRESSED_MARKER,
    hidden_value: int = SUPPRESSED_FILL_VALUE,
    keep_fraction: bool = False,
) -> Column:
    """Parse a count, using ``hidden_value`` for suppressed cells and 0 for blank or invalid ones.

    If ``padded_marker`` is false, only an exact marker match counts as suppressed. Fractions are
    truncated toward zero unless ``keep_fraction`` is set, in which case the result is a decimal.
    """
    cleaned = clean_cell(cell)
    number = parse_number(cleaned)
    return (
        # Fast path: nearly all cells are plain digits or the exact marker and skip costly cleaning.
        F.when(is_plain_count(cell), cell.cast("bigint"))
        .when(cell == marker, hidden_value)
        .when(cleaned == marker, hidden_value if padded_marker else 0)
        .otherwise(
            F.coalesce(number if keep_fraction else number.cast("bigint"), F.lit(0))
        )
    )


def clean_amount(cell: Column) -> Column:
    """Remove commas and surrounding whitespace from a manually entered amount."""
    return strip(F.replace(cell, F.lit(",")))


def parse_amount(cell: Column) -> Column:
    """Parse an amount as a double, ignoring commas. Invalid values, including ``--``, become 0.

    For exact sums, see :mod:`tabflow.operators.amounts`.
    """
    text = clean_amount(cell)
    # Adding zero normalises -0.0 to 0.0.
    return F.when(
        parse_number(text).isNotNull(), text.try_cast("double") + 0
    ).otherwise(0)


def total(value: Column | str = "value") -> Column:
    """Sum a column, ignoring nulls and returning 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_close(
    value: Column, expected: Column, *, relative: float = 1e-5, absolute: float = 1e-8
) -> Column:
    """Check whether ``value`` is within an absolute plus a relative tolerance of ``expected``."""
    return F.abs(value - expected) <= absolute + relative * F.abs(expected)


def is_within_rounding_tolerance(difference: Column, n_parts: Column) -> Column:
    """Check whether rounding or suppression can explain a total differing from its parts' sum."""
    return F.abs(difference) <= MAX_ROUNDING_ERROR * (n_parts + 1)


def percent_of(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` unrounded, or null if ``whole`` is not positive."""
    return F.when(whole > 0, 100.0 * part / whole)


def growth_percent(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is not positive."""
    return percent_of(value - previous, previous)
