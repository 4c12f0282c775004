"""Clean and match the manually entered labels in published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Labels with a fixed meaning in the published tables and in our output.
GRAND_TOTAL = "Total"
NOT_STATED = "Not stated"
SUBCATEGORY_SUFFIX = " (subcategory)"

# Placeholders that upstream tools write for missing labels, in fact tables and in sheets.
MISSING_LABELS = ("", "nan", "NaN")
JUNK_LABELS = (*MISSING_LABELS, "None")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise(label: Column | str) -> Column:
    """Strip a label and replace missing-value placeholders with null."""
    cleaned = strip(label)
    for placeholder in MISSING_LABELS:
        cleaned = F.nullif(cleaned, F.lit(placeholder))
    return cleaned


def matches_any_phrase(label: Column, *phrases: str) -> Column:
    """Check whether a label equals one of ``phrases``, ignoring case and surrounding whitespace."""
    alternatives = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return label.rlike(rf"(?iU)\A\s*(?:{alternatives})\s*\z")


def is_not_stated(province: Column) -> Column:
    """Check whether a province is the publisher's catch-all for unknown locations."""
    return province.rlike("(?i)not stated")


def clean_province(label: Column) -> Column:
    """Normalise ``' North TOTAL'`` to ``'North'``, and "total" alone (any case) to ``'Total'``."""
    return F.when(matches_any_phrase(label, GRAND_TOTAL), GRAND_TOTAL).otherwise(
        F.regexp_replace(strip(label), r"(?iU)\s+total\z", "")
    )


def strip_trailing_dash(label: Column) -> Column:
    """Remove a trailing dash: ``'North -'`` becomes ``'North'``."""
    return F.regexp_replace(label, r"(?U)\s*-\z", "")


def drop_dash_total(label: Column, *, any_case: bool = True) -> Column:
    """``'Economic - Total'`` becomes ``'Economic'``."""
    flags = "(?iU)" if any_case else "(?U)"
    return F.regexp_replace(label, flags + r"\s*-\s*Total\z", "")


def disambiguate_child_label(child: Column, parent: Column) -> Column:
    """Add a suffix to a child label that equals its parent's, to avoid a flow graph self-loop."""
    return F.when(
        child == parent, F.concat(child, F.lit(SUBCATEGORY_SUFFIX))
    ).otherwise(child)
