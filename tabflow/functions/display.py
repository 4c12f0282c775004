"""Formatting and colours for charts and reports. Rounding is half-up in exact integer maths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Branch colours, assigned to top-level categories in descending order of size.
PALETTE = (
    "#e74c3c",
    "#3498db",
    "#2ecc71",
    "#f39c12",
    "#9b59b6",
    "#1abc9c",
    "#e67e22",
    "#34495e",
    "#e91e63",
    "#00bcd4",
)

# Greys for the root, and for nodes, links and report lines that have no branch.
ROOT_COLOUR = "#808080"
FALLBACK_NODE_COLOUR = "#999"
FALLBACK_LINK_COLOUR = "#ccc"
FALLBACK_PATH_COLOUR = "#999999"

CAPTION_WIDTH = 60
PATH_SEPARATOR = " > "


def palette_colour(rank: Column, palette: Sequence[str] = PALETTE) -> Column:
    """Return the colour for a zero-based rank, cycling through the palette."""
    return F.get(F.lit(list(palette)), rank % len(palette))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _format_tenths(tenths: Column) -> Column:
    return F.concat_ws(
        ".", _div(tenths, 10).cast("string"), (tenths % 10).cast("string")
    )


def short_number(value: Column) -> Column:
    """Abbreviate as ``1.2k`` or ``1.2M``, omitting ``.0``. Values below 1,000 are shown in full."""
    is_millions = value >= 1_000_000
    twentieths = _div(
        value, F.when(is_millions, 1_000_000 // 20).otherwise(1_000 // 20)
    )
    scaled = F.replace(_format_tenths(_div(twentieths + 1, 2)), F.lit(".0"))
    abbreviated = F.concat(scaled, F.when(is_millions, "M").otherwise("k"))
    return F.when(value >= 1_000, abbreviated).otherwise(value.cast("string"))


def format_thousands(value: Column | str) -> Column:
    """Format an integer with commas as thousands separators."""
    return F.format_number(value, 0)


def format_share(value: Column, parent_value: Column) -> Column:
    """Format a positive value's share of its parent as ``53.3%``, or null if the parent is <= 0."""
    twentieths = F.coalesce(
        _div(F.try_multiply(value, F.lit(2000)), parent_value),
        _div(value.cast("decimal(20,0)") * 2000, parent_value),
    )
    return F.when(
        parent_value > 0, F.concat(_format_tenths(_div(twentieths + 1, 2)), F.lit("%"))
    )


def node_caption(
    label: Column, value: Column, parent_value: Column, width: int = CAPTION_WIDTH
) -> Column:
    """Format a caption as ``Label (1.2k, 53.3%)``, omitting the share if ``parent_value`` is null.

    The numbers are always shown in full. A label that does not fit is truncated and ends in ``...``.
    """
    share = F.when(parent_value <= 0, "0.0%").otherwise(
        format_share(value, parent_value)
    )
    suffix = F.concat(
        F.lit(" ("), F.concat_ws(", ", short_number(value), share), F.lit(")")
    )
    label_width = width - F.length(suffix)
    truncated = F.concat(F.left(label, label_width), F.lit("..."))
    return F.concat(
        F.when(F.length(label) > label_width, truncated).otherwise(label), suffix
    )


def node_tooltip(label: Column, value: Column, parent_value: Column) -> Column:
    """Build a two-line tooltip: the full label, then the value and its share if the parent is > 0."""
    share = F.concat(F.lit("("), format_share(value, parent_value), F.lit(")"))
    return F.concat_ws("\n", label, F.concat_ws(" ", format_thousands(value), share))


def link_tooltip(source: Column, target: Column, value: Column) -> Column:
    """Build a two-line tooltip: the source and target, then the abbreviated value."""
    return F.concat(
        source, F.lit(" → "), target, F.lit("\nValue: "), short_number(value)
    )
