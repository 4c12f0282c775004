"""Rules for parsing the label columns of each kind of sheet.

:mod:`tabflow.operators.hierarchy` applies the same steps to every sheet. Each rule supplies the
row-level expressions specific to one kind.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.functions.labels import (
    GRAND_TOTAL,
    JUNK_LABELS,
    NOT_STATED,
    clean_province,
    drop_dash_total,
    strip_trailing_dash,
    is_not_stated,
    matches_any_phrase,
    strip,
    disambiguate_child_label,
)

MAX_LABELS = 4
LABELS = tuple(f"label_{level}" for level in range(MAX_LABELS))


class BodyRow(NamedTuple):
    """A body row after filtering and label filling."""

    labels: Sequence[Column]
    n_labels: Column
    is_grand_total: Column
    closes_group: Column


@dataclass(frozen=True)
class BodyRule:
    """Base rule: a province column followed by categories, with parent rows below their children."""

    # Number of label columns checked for subtotals that can only be identified by position.
    nested_levels = MAX_LABELS
    # Whether " -- " is treated as a suppressed count like "--", rather than an unparseable cell.
    padded_marker = True
    # Whether the grand total is kept as a fact, rather than treated as the first footer row.
    keeps_grand_total = True

    def clean_top(self, top_label: Column) -> Column:
        """Clean the top-level label before blank labels are filled."""
        return clean_province(top_label)

    def lend(self, top_label: Column) -> Column:
        """Return the value to backfill into blank top-level labels above, or null to skip the row."""
        return top_label

    def is_total(self, top_label: Column) -> Column:
        """Return whether the row is a grand total candidate. The last candidate is used."""
        return top_label == GRAND_TOTAL

    def is_stray(self, top_label: Column) -> Column:
        """Return whether the row is junk or a repeated header."""
        return F.lit(False)

    def finish(self, row: BodyRow) -> tuple[Sequence[Column], Column]:
        """Return the row's final labels and subtotal flag."""
        return row.labels, row.is_grand_total | row.closes_group


def _category_or_not_stated(category: Column, row: BodyRow) -> Column:
    is_unknown = is_not_stated(row.labels[0]) & (row.n_labels > 1)
    return F.when(is_unknown, NOT_STATED).otherwise(category)


@dataclass(frozen=True)
class FlatBody(BodyRule):
    """A single label column with the header ``heading`` and no subtotals."""

    heading: str

    nested_levels = 1
    keeps_grand_total = False

    def clean_top(self, top_label: Column) -> Column:
        return strip(top_label)

    def lend(self, top_label: Column) -> Column:
        return F.lit(None).cast("string")

    def is_total(self, top_label: Column) -> Column:
        return matches_any_phrase(top_label, GRAND_TOTAL)

    def is_stray(self, top_label: Column) -> Column:
        return (
            top_label.isNull()
            | top_label.isin(*JUNK_LABELS)
            | matches_any_phrase(top_label, self.heading)
        )

    def finish(self, row: BodyRow) -> tuple[Sequence[Column], Column]:
        return row.labels, F.lit(False)


@dataclass(frozen=True)
class ProgrammeBody(BodyRule):
    """Provinces and programme categories, with subtotals labelled ``North Total``."""

    padded_marker = False

    def finish(self, row: BodyRow) -> tuple[Sequence[Column], Column]:
        (province, category_1, category_2, category_3), is_subtotal = super().finish(
            row
        )
        category_2 = F.when(is_subtotal, category_2).otherwise(
            disambiguate_child_label(category_2, category_1)
        )
        return (
            province,
            _category_or_not_stated(category_1, row),
            category_2,
            category_3,
        ), is_subtotal


@dataclass(frozen=True)
class CategoryBody(BodyRule):
    """Provinces and categories, with subtotals labelled ``North - Total`` and repeated headers."""

    headings: tuple[str, ...]

    def clean_top(self, top_label: Column) -> Column:
        return strip_trailing_dash(clean_province(top_label))

    def lend(self, top_label: Column) -> Column:
        return F.when(~self.is_stray(top_label), top_label)

    def is_stray(self, top_label: Column) -> Column:
        return top_label.isin(*JUNK_LABELS) | matches_any_phrase(
            top_label, *self.headings
        )

    def finish(self, row: BodyRow) -> tuple[Sequence[Column], Column]:
        (province, category_1, category_2, category_3), is_subtotal = super().finish(
            row
        )
        category_1 = F.when(is_subtotal, category_1).otherwise(
            drop_dash_total(strip(category_1))
        )
        category_2 = disambiguate_child_label(category_2, category_1)
        category_3 = disambiguate_child_label(category_3, category_2)
        return (
            province,
            _category_or_not_stated(category_1, row),
            category_2,
            category_3,
        ), is_subtotal


@dataclass(frozen=True)
class OfficeBody(BodyRule):
    """Offices broken down by province; a row without a province is its office's subtotal.

    Offices listed in ``undivided`` have no breakdown, so their single row is a detail row.
    """

    undivided: tuple[str, ...]

    nested_levels = 1

    def clean_top(self, top_label: Column) -> Column:
        return top_label

    def lend(self, top_label: Column) -> Column:
        return drop_dash_total(top_label, any_case=False)

    def is_total(self, top_label: Column) -> Column:
        return matches_any_phrase(top_label, GRAND_TOTAL)

    def is_stray(self, top_label: Column) -> Column:
        return top_label.isNull() | top_label.isin(*JUNK_LABELS)

    def finish(self, row: BodyRow) -> tuple[Sequence[Column], Column]:
        office, province, *unused_labels = row.labels
        province = clean_province(province)
        is_subtotal = (F.coalesce(province, F.lit("")) == "") & ~matches_any_phrase(
            office, "", *self.undivided
        )
        return (office, province, *unused_labels), row.is_grand_total | is_subtotal


@dataclass(frozen=True)
class LevelBody(BodyRule):
    """Provinces broken down by one level.

    The row labelled ``unknown_province`` looks like a subtotal but has no child rows. It keeps its
    label and becomes a detail row with the level ``unknown_level``.
    """

    unknown_province: str
    unknown_level: str

    nested_levels = 2

    def clean_top(self, top_label: Column) -> Column:
        is_unknown = matches_any_phrase(top_label, self.unknown_province)
        return F.when(is_unknown, self.unknown_province).otherwise(
            clean_province(top_label)
        )

    def finish(self, row: BodyRow) -> tuple[Sequence[Column], Column]:
        (province, level, *unused_labels), is_subtotal = super().finish(row)
        is_unknown = province.eqNullSafe(self.unknown_province)
        level = F.when(is_unknown, self.unknown_level).otherwise(level)
        return (province, level, *unused_labels), is_subtotal & ~is_unknown
