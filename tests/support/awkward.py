"""Generate synthetic releases from a fixed seed, with far dirtier data than real releases.

Vocabularies are deliberately small to produce label collisions, broken runs and cyclic links.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tabflow.datasets import DATASETS, HIERARCHY, Dataset
from tests.support.sheets import Row, monthly_header, quarterly_header, yearly_header

RELEASES = range(9_000_000_000, 9_000_000_012)

PROVINCES = ["North", " North\t", "South", "Area NOT stated", "Total", "", "nan", None]
CATEGORIES = [
    *["A", "A", "B", "\u00a0B", "A - Total", "b-total", "PR", "Not stated", "NaN", ""],
    *["Ａ", "\U0001f600", 'say "x",\r\nthen \\', None, None, None, None],
]
VALUES = [None, 0, 0, 1, 2, 2, 5, 5, -5, 6, 15, 40, 1150, 999_999, 2_000_000]
CELLS = [
    *[
        None,
        "",
        "--",
        " -- ",
        "--\u00a0",
        "0",
        "5",
        "15",
        "15",
        "40",
        "007",
        "1,200",
        "1\u202f200",
    ],
    *[
        "1 200",
        "-5",
        "+5",
        "12.5",
        "-0.5",
        "1e2",
        "1E-2",
        "1e15",
        "n/a",
        "NaN",
        "inf",
        "1d",
        "٥",
    ],
]
# Mostly valid fact file values, keyed by column. All other columns use CATEGORIES.
FIELDS = {
    "province_territory": PROVINCES,
    "total_flag": [*["False", "false", "FALSE"] * 4, "True", None, "no"],
    "year_month": ["2020-01", "2021-12", "20x1-01", None],
    "year": [*["2020"] * 9, "2020.0", "2021", "-7", None, "2020.5", " 2020"],
    "month": [*["1"] * 9, "12.0", None, "Jan"],
    "value": [*CELLS, *["5", "15.0", "0.3333333333333333", "0.6666666666666667"] * 8],
}
TOP_LABELS = [
    *[
        "North Total",
        "North - Total",
        " North\u00a0TOTAL ",
        "South",
        "South -",
        "Total - Total",
    ],
    *[
        "Area not stated Total",
        "province/TERRITORY not stated total",
        " other offices",
        "- Total",
    ],
    *["Province", "TERRITORY", "country of citizenship", "  ", "nan", "None"],
    *[" total ", "Subtotal"],
]
NODES = [
    "a",
    "b",
    "c",
    "a-b",
    "b-c",
    "d",
    "e",
    "Ａ",
    "\U0001f600" * 58,
    'q"\n',
    "",
    "x > y",
]


def add_edge_case_rows(source: Path, target: Path, seed: int = 1) -> None:
    """Copy the tables from ``source`` to ``target``, appending the edge-case releases."""
    rng = Random(seed)
    rows_by_table = {
        "releases": _generate_releases(rng),
        "workbooks": [],
        "fact_files": _generate_fact_files(Random(seed)),
        "sheet_rows": _generate_sheet_rows(rng),
        "facts_wide": _generate_wide_rows(rng),
        "flow_links": _links(rng),
        **{dataset.table: _generate_facts(rng, dataset) for dataset in DATASETS},
    }
    for name, new_rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in new_rows]
        rng.shuffle(records)
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target / f"{name}.parquet"
        )


def _generate_releases(rng: Random) -> Iterator[tuple]:
    """Yield releases for two publishers with tied and null dates, omitting the last release ID."""
    base_time = datetime(2023, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        base_time + timedelta(hours=hours) for hours in (-9000, -1, 0, 0, 9000)
    ]
    delays = [
        timedelta(days=30),
        timedelta(days=30, microseconds=1),
        timedelta(hours=-1),
    ]
    for release_id in RELEASES[:-1]:
        published_at = rng.choice(timestamps)
        received_at = published_at + rng.choice(
            [*delays, timedelta(0), timedelta(days=400)]
        )
        yield release_id, -1 - release_id % 2, rng.choice(
            [published_at] * 3 + [None]
        ), received_at


def _generate_facts(rng: Random, dataset: Dataset) -> Iterator[tuple]:
    depth = len(dataset.levels)
    dirty_paths = [
        (rng.choice(PROVINCES), *rng.choices(CATEGORIES, k=depth)) for _ in range(24)
    ]
    dirty_paths += [("Total", *[None] * depth), (None, *[None] * depth)]
    clean_paths = [
        ("North", *rng.choices(["A", "B", "Ａ", "\U0001f600"], k=depth))
        for _ in range(6)
    ]
    for release_id in rng.sample(RELEASES, 10):
        label_paths = rng.choice([dirty_paths, dirty_paths, clean_paths])
        flags = rng.choice([[False, False, False, True, None]] * 4 + [[True]])
        for _ in range(rng.choice([1, 40, 200])):
            year = rng.choice([2014, 2020, 2021, 2021, 2023])
            month = rng.randint(1, 12)
            measures = {
                "total_flag": rng.choice(flags),
                "year_month": f"{year}-{month:02d}",
                "year": year,
                "month": month,
                "value": rng.choice(VALUES),
            }
            row = (
                release_id,
                *rng.choice(label_paths),
                *map(measures.get, dataset.measures),
            )
            yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_fact_files(rng: Random) -> Iterator[tuple]:
    """Yield CSV files with missing or reordered columns, wrong field counts and stray quotes."""

    def format_csv_field(text: str | None) -> str:
        needs_quotes = set(text or "") & set('",\n') or rng.random() < 0.1
        return '"%s"' % (text or "").replace('"', '""') if needs_quotes else text or ""

    for release_id in RELEASES[:6]:
        for dataset in rng.sample(DATASETS, 5):
            columns = [*dataset.columns[1:], "stream"]
            columns = rng.sample(columns, len(columns) - rng.choice([0, 0, 0, 1, 3]))
            lines = [
                rng.choice(["", "\ufeff", "\n"])
                + ",".join(map(format_csv_field, columns))
            ]
            for _ in range(rng.choice([0, 60, 60, 60])):
                fields = [
                    format_csv_field(rng.choice(FIELDS.get(name, CATEGORIES)))
                    for name in columns
                ]
                malformed_rows = [fields[:-1], [*fields, "5"], []]
                malformed_rows += [['"open', *fields[1:]], ['5" x', *fields]]
                lines.append(",".join(rng.choice([fields] * 20 + malformed_rows)))
            yield release_id, dataset.name, rng.choice(["\n", "\r\n"]).join(lines)
    contents = {
        "pr": None,
        "imp": "\ufeff\r\n",
        "hc": "value\n5",
        "visitors": "year,value\n2020,5",
    }
    yield from ((RELEASES[6], *file) for file in contents.items())


def _generate_wide_rows(rng: Random) -> Iterator[tuple]:
    for _ in range(150):
        labels = rng.choice(PROVINCES), *rng.choices(CATEGORIES, k=len(HIERARCHY) - 1)
        flag = rng.choice([False, False, True, None])
        yield rng.choice(RELEASES[:3]), *labels, flag, *rng.choices(CELLS, k=10), "2015"


def _header(rng: Random, dataset: str) -> tuple[list[Row], int]:
    years = rng.sample(range(2010, 2026), rng.choice([3, 5, 6, 6, 6]))
    n_labels = {"hc": 1, "asylum": 2, "study": 2}.get(dataset)
    n_labels = n_labels or rng.choice([0, 1, 2, 3, 4, 4, 4, 5])
    builders = {"imp": yearly_header, "tfw": yearly_header, "asylum": monthly_header}
    header = builders.get(dataset, quarterly_header)(n_labels, years)
    for row in header:
        for _ in range(len(row) // 25 + (len(row) > 5 and rng.random() < 0.3)):
            dirty_cells = [None, "", " 2016 ", "Total 2016", "2016 Total", "1899"]
            dirty_cells += ["JAN", " Jan", "Jan,Feb"]
            row[rng.randrange(len(row))] = rng.choice(dirty_cells)
    return [[]] * rng.choice([0, 0, 0, 0, 0, 1, 6, 9]) + header, n_labels


def _generate_sheet_rows(rng: Random) -> Iterator[tuple]:
    for release_id in RELEASES:
        for dataset in [*(dataset.name for dataset in DATASETS), "visitors"]:
            sheet, n_labels = _header(rng, dataset)
            width = max(map(len, sheet))
            for _ in range(rng.choice([0, 8, 50, 50])):
                labels = [None] * max(n_labels, 1)
                n_populated = rng.choice([0, 1, 1, 1, 1, 2])
                for level in rng.choices(range(len(labels)), k=n_populated):
                    labels[level] = rng.choice(CATEGORIES if level else TOP_LABELS)
                sheet.append(labels + rng.choices(CELLS, k=rng.choice([0, 3, width])))
            sheet += rng.choice(
                [[], [["Total", None, None, None, "5"], [], ["A footnote"], []]]
            )
            for row_idx, cells in enumerate(sheet):
                n_copies = rng.choices([0, 1, 2], [1, 30, 2])[0]
                yield from [(release_id, dataset, row_idx, cells)] * n_copies


def _links(rng: Random) -> Iterator[tuple]:
    for release_id in RELEASES:
        for root in ("PR", "IMP", "Study"):
            nodes = [root, *NODES]
            edges = [
                (rng.choice([root, *nodes]), rng.choice(nodes))
                for _ in range(rng.choice([3, 9, 25, 45]))
            ]
            if root == "Study" and release_id == RELEASES[0]:
                chain = [root, *(f"step {7 * i % 11}" for i in range(11)), "step 3"]
                edges = list(zip(chain, chain[1:]))
            for link_idx, edge in zip(rng.sample(range(500), len(edges)), edges):
                province = rng.choice(["North", "North", "", "ALL"])
                year = rng.choice(["2022", "2023"])
                yield release_id, root, link_idx, *edge, rng.choice(
                    VALUES[1:]
                ), province, year
