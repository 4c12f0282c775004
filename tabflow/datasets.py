"""Sheet layouts, fact table schemas and chart settings for the six datasets in a release."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.operators.body_rules import (
    BodyRule,
    CategoryBody,
    FlatBody,
    LevelBody,
    OfficeBody,
    ProgrammeBody,
)
from tabflow.operators.header_rules import (
    FixedHeader,
    HeaderRule,
    YearCountHeader,
    YearMonthHeader,
    YearRunHeader,
)

PROVINCE = "province_territory"
COUNTRY = "country_citizenship"
CATEGORIES = ("category_1", "category_2", "category_3")
HIERARCHY = (PROVINCE, *CATEGORIES)

Rule = TypeVar("Rule", bound=Hashable)


@dataclass(frozen=True)
class Dataset:
    """Configuration for one published table.

    Attributes:
        name: The value of the ``dataset`` and ``stream`` columns.
        labels: The fact table's label columns, in order.
        sheet_labels: The label columns a sheet can have, from left to right.
        header: The rule for detecting a sheet's header.
        body: The rule for parsing a sheet's labels.
        tab: The name or index of the data tab in a workbook.
        flagged: Whether the fact table has subtotal rows, and therefore a ``total_flag`` column.
        root: The root label of the flow graph, if any.
        default_province: The province the graph uses for facts without one. Datasets with no
            default have their own "not stated" province, which the graph shows as one branch.
    """

    name: str
    labels: tuple[str, ...]
    sheet_labels: tuple[str, ...]
    header: HeaderRule
    body: BodyRule
    tab: str | int = 0
    flagged: bool = True
    root: str | None = None
    default_province: str | None = None

    @property
    def table(self) -> str:
        return f"facts_{self.name}"

    @property
    def monthly(self) -> bool:
        return self.header.monthly

    @property
    def levels(self) -> tuple[str, ...]:
        """The label columns below the geographic level, from coarsest to finest."""
        return self.labels[1:]

    @property
    def extracted_labels(self) -> tuple[str, ...]:
        """``labels``, followed by any additional levels in ``sheet_labels``."""
        return (
            *self.labels,
            *(name for name in self.sheet_labels if name not in self.labels),
        )

    @property
    def cell(self) -> tuple[str, ...]:
        """The key columns that identify a fact within a release."""
        return (
            (*self.labels, "year", "month") if self.monthly else (*self.labels, "year")
        )

    @property
    def measures(self) -> tuple[str, ...]:
        """The fact table columns that follow the label columns."""
        flag_cols = ("total_flag",) if self.flagged else ()
        period_cols = ("year_month", "year", "month") if self.monthly else ("year",)
        return (*flag_cols, *period_cols, "value")

    @property
    def columns(self) -> tuple[str, ...]:
        return ("release_id", *self.labels, *self.measures)


# The tab names, headings and catch-all labels below match the publishers' spelling exactly.
ASYLUM = Dataset(
    "asylum",
    labels=(PROVINCE, "claim_office_type"),
    sheet_labels=("claim_office_type", PROVINCE),
    header=YearCountHeader(min_years=3, month_offset=1, n_labels=2),
    body=OfficeBody(undivided=("Other Offices",)),
    root="Asylum",
    default_province="Province/Territory not stated",
)
HC = Dataset(
    "hc",
    labels=(COUNTRY,),
    sheet_labels=(COUNTRY,),
    header=FixedHeader(year_row=2, month_row=4, n_labels=1),
    body=FlatBody(heading="Country of Citizenship"),
    tab="TR - HC CITZ",
    flagged=False,
)
IMP = Dataset(
    "imp",
    labels=HIERARCHY,
    sheet_labels=HIERARCHY,
    header=YearRunHeader(),
    body=ProgrammeBody(),
    root="IMP",
)
PR = Dataset(
    "pr",
    labels=HIERARCHY,
    sheet_labels=HIERARCHY,
    header=YearCountHeader(min_years=5, month_offset=2),
    body=CategoryBody(headings=("Province", "Territory")),
    root="PR",
)
STUDY = Dataset(
    "study",
    labels=(PROVINCE, "study_level"),
    sheet_labels=(PROVINCE, "study_level"),
    header=YearMonthHeader(min_years=4, min_months=6, n_labels=2),
    body=LevelBody(
        unknown_province="Province/territory not stated Total",
        unknown_level="Education level not stated",
    ),
    root="Study",
    default_province="Province/Territory not stated",
)
TFW = Dataset(
    "tfw",
    labels=HIERARCHY[:3],
    sheet_labels=HIERARCHY,
    header=YearRunHeader(),
    body=ProgrammeBody(),
    root="TFW",
)

DATASETS = (ASYLUM, HC, IMP, PR, STUDY, TFW)
DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
CHARTED_DATASETS = tuple(dataset for dataset in DATASETS if dataset.root)
MONTHLY_DATASETS = tuple(dataset for dataset in DATASETS if dataset.monthly)
YEARLY_DATASETS = tuple(dataset for dataset in DATASETS if not dataset.monthly)
CATEGORISED_DATASETS = tuple(
    dataset for dataset in DATASETS if CATEGORIES[0] in dataset.labels
)


def dispatch_by_dataset(
    rules: Mapping[str, Rule], build_expr: Callable[[Rule], Column]
) -> Column:
    """Build a CASE expression that applies the rule for each row's ``dataset``.

    This lets all sheet types share one scan and one shuffle. Datasets without a rule yield null.
    """
    names_by_rule = defaultdict(list)
    for name, rule in rules.items():
        names_by_rule[rule].append(name)
    dataset_col = F.col("dataset")
    case_expr = F.when(F.lit(False), None)
    for rule, names in names_by_rule.items():
        case_expr = case_expr.when(dataset_col.isin(*names), build_expr(rule))
    return case_expr
