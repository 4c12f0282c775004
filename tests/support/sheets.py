"""Small synthetic sheets that follow the publishers' layouts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabflow.functions.periods import MONTHS
from tabflow.sources.tables import SCHEMAS

Row = list[str | None]


def parse_sheet(text: str) -> list[Row]:
    """Parse pipe-delimited text into one row per line, treating empty cells as null."""
    lines = map(str.strip, text.strip().splitlines())
    return [[cell or None for cell in line.split("|")] for line in lines]


def yearly_header(n_labels: int, years: Iterable[int] = range(2015, 2021)) -> list[Row]:
    return [["A title"], [None] * n_labels + [str(year) for year in years]]


def quarterly_header(n_labels: int, years: Iterable[int]) -> list[Row]:
    """Build a header with years on row 2, months on row 4, and quarterly and yearly totals."""
    year_row = [None] * n_labels
    month_row = [None] * n_labels
    for year in years:
        year_row += [str(year), *[None] * 15, f"{year} Total"]
        for quarter in range(4):
            month_row += [
                *MONTHS[3 * quarter : 3 * quarter + 3],
                f"Q{quarter + 1} Total",
            ]
        month_row.append(None)
    return [["A title"], [], year_row, [], month_row]


def monthly_header(n_labels: int, years: Iterable[int]) -> list[Row]:
    """Build a header with years on row 2, months on row 3, and a total after each year."""
    year_row = [None] * n_labels
    month_row = [None] * n_labels
    for year in years:
        year_row += [str(year), *[None] * 11, f"{year} Total"]
        month_row += [*MONTHS, None]
    return [["A title"], [], year_row, month_row]


def make_grid_df(spark: SparkSession, *sheets: tuple[str, Sequence[Row]]) -> DataFrame:
    """Build a grid DataFrame from ``(dataset, rows)`` pairs, assigning release IDs from 1."""
    grid = [
        (release_id, dataset, row_idx, cells)
        for release_id, (dataset, sheet) in enumerate(sheets, start=1)
        for row_idx, cells in enumerate(sheet)
    ]
    return spark.createDataFrame(grid, SCHEMAS["sheet_rows"])


PROGRAMME_SHEET = yearly_header(4) + parse_sheet("""
    |||Traders|1,200
    |||Investors|--
    ||Treaty||1,205
    |Agreements|||1,205
    ||Research||30
    |Research|||30
    |Other||| -- |
    North Total||||1,240
    Area not stated Total||||5
    Total||||1,245
    A footnote
    """)
CATEGORY_SHEET = quarterly_header(4, range(2015, 2020)) + parse_sheet("""
    |||Skilled|100
    |||Worker|20
    ||Worker||120
    |Economic - Total|||120
    Province
    |||Other|10
    ||Other||10
    |Other - Total|||10
    North - Total||||130
    Total||||130
    """)
OFFICE_SHEET = monthly_header(2, range(2015, 2018)) + parse_sheet("""
    |North|40
    |South| -- |
    Airport - Total||45
    Other Offices||5
    Total||50
    A footnote
    """)
LEVEL_SHEET = quarterly_header(2, range(2015, 2019)) + parse_sheet("""
    |School|30
    |College|70
    North Total||100
    Province/territory not stated Total||5
    Total||105
    """)
FLAT_SHEET = quarterly_header(1, [2015]) + parse_sheet("""
    Country of Citizenship
    Arcadia |1,250
    |15
    Borduria, Republic of|--
    TOTAL|1,270
    A footnote
    """)
