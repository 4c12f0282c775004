"""Tests for reports, checks and streams using small synthetic inputs and hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.datasets import DATASETS_BY_NAME
from tabflow.sources.tables import SCHEMAS
from tests.support.compare import multiset
from tests.support.running import QUERIES, get_selected_names
from tests.support.sheets import monthly_header, yearly_header

_ = None


def make_fact(dataset, labels, period, value, flag=False, release=1):
    """Return a fact as (table, row). Labels are slash-delimited; missing or empty ones are null."""
    spec = DATASETS_BY_NAME[dataset]
    year, month = map(int, f"{period}-1".split("-")[:2])
    label_fields = dict(
        zip(spec.labels, (label or None for label in labels.split("/")))
    )
    date_fields = {"year": year, "month": month, "year_month": f"{year}-{month:02}"}
    row = {
        "release_id": release,
        **label_fields,
        **date_fields,
        "total_flag": flag,
        "value": value,
    }
    return spec.table, tuple(map(row.get, spec.columns))


def parse_timestamp(text):
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_release(release_id, publisher, published, received="2024-06-01"):
    return "releases", (
        release_id,
        publisher,
        parse_timestamp(published),
        parse_timestamp(received),
    )


def make_delayed_release(release_id, published, **delay):
    return "releases", (
        release_id,
        1,
        parse_timestamp(published),
        parse_timestamp(published) + timedelta(**delay),
    )


def sheet(dataset, sheet_rows, release=1):
    return [("sheet_rows", (release, dataset, *row)) for row in enumerate(sheet_rows)]


# Releases sort as 3, 1, 2: null dates first, ties broken by ID. Release 9 has no release record.
PUBLISHER_RELEASES = [
    make_release(3, 7, None),
    make_release(1, 7, "2023-01-01"),
    make_release(2, 7, "2023-01-01"),
]

MIXED_CELLS = ["1,200", " -- ", "7", "-5", "n/a", " "]

MULTI_DATASET_FACTS = [
    *[make_fact("hc", "Arcadia", "2019-3", 600)] * 2,
    make_fact("pr", "N/A", 2020, 1205, flag=None),
    make_fact("pr", "N/A", 2021, -5),
    make_fact("pr", "N", 2030, 999, flag=True),
    make_fact("imp", "N/A", 2001, None),
    make_fact("study", "N", 2020, 5, flag=True),
    make_fact("tfw", "N", 2020, 5, flag=True, release=2),
]

EXAMPLES = {
    "summary_profile": (MULTI_DATASET_FACTS, [(1, 3, 2001, 2021, 2400)]),
    "rank_datasets": (
        MULTI_DATASET_FACTS,
        [
            (1, "hc", 1200, 1, "1,200"),
            (1, "pr", 1200, 2, "1,200"),
            (1, "imp", 0, 3, "0"),
        ],
    ),
    "published_subtotals": (
        [
            *[make_fact("pr", "N/A - Total", "2020-1", 10, flag=True)] * 2,
            make_fact("pr", "N/A - Total", "2020-2", None, flag=True),
            make_fact("pr", "N", 2020, None, flag=True),
            make_fact("pr", "N", 2020, 5, flag=None),
            make_fact("pr", "N/A/a", 2020, 5),
        ],
        [(1, "N", "A - Total", _, _, 2020, 20, 2), (1, "N", _, _, _, 2020, 0, 1)],
    ),
    "detail_rollup": (
        [
            *[make_fact("pr", "N/A/a/x", "2020-1", 5)] * 2,
            make_fact("pr", "N/A", "2020-2", None),
            make_fact("pr", "N/A", 2020, 99, flag=None),
        ],
        [
            (1, 2020, 0, _, _, _, _, 10),
            (1, 2020, 1, "N", _, _, _, 10),
            (1, 2020, 2, "N", "A", _, _, 10),
            (1, 2020, 3, "N", "A", "a", _, 10),
            (1, 2020, 3, "N", "A", _, _, 0),
            (1, 2020, 4, "N", "A", "a", "x", 10),
            (1, 2020, 4, "N", "A", _, _, 0),
        ],
    ),
    "detail_year_pivot": (
        [
            *[make_fact("pr", "N/A", 2015, 5)] * 2,
            make_fact("pr", "S/A//x", "2015-2", 2),
            make_fact("pr", "N/A", 2016, None),
            make_fact("pr", "N/A", 2014, 30),
            make_fact("pr", "N//b", 2025, 0),
            make_fact("pr", "N/A", 2017, 99, flag=True),
        ],
        [(1, "A", _, 12, 0, *[_] * 9, 30, 42), (1, _, "b", *[_] * 10, 0, _, 0)],
    ),
    "top_countries": (
        [
            *(make_fact("hc", country, 2020, 10) for country in (" F ", *"FFaEDCB")),
            make_fact("hc", " ", 2020, 500),
            make_fact("hc", "", 2020, 500),
            make_fact("hc", "A", 2021, None),
        ],
        [
            (1, 2020, 1, "F", 30, 37.5),
            *(
                (1, 2020, rank, country, 10, 12.5)
                for rank, country in enumerate("BCDE", 2)
            ),
            (1, 2021, 1, "A", 0, _),
        ],
    ),
    "province_dataset_mix": (
        [
            *[make_fact("tfw", "N/A", 2020, 5)] * 2,
            make_fact("pr", " N/A", 2020, 10),
            make_fact("asylum", "N/A", 2020, None),
            make_fact("imp", "N/A", 2020, 99, flag=None),
            make_fact("study", "/A", 2020, 2),
            make_fact("study", "Area NOT stated/A", 2020, 5),
        ],
        [
            (1, "N", 2020, 0, _, 10, _, 10, "pr"),
            (1, "Not stated", 2020, _, _, _, 7, _, "study"),
        ],
    ),
    "year_over_year_growth": (
        [
            *[make_fact("imp", "N/A", 2020, 10)] * 2,
            make_fact("imp", "N", 2020, None),
            make_fact("imp", "S/A", 2021, 30),
            make_fact("imp", "N", 2021, 10),
            make_fact("imp", "N/A", 2023, 0),
            make_fact("tfw", "N/A", 2021, 5),
        ],
        [
            (1, "imp", "A", 2020, 20, 100, _, _),
            (1, "imp", _, 2020, 0, 0, _, _),
            (1, "imp", "A", 2021, 30, 75, 20, 50),
            (1, "imp", _, 2021, 10, 25, 0, _),
            (1, "imp", "A", 2023, 0, _, _, _),
            (1, "tfw", "A", 2021, 5, 100, _, _),
        ],
    ),
    "rolling_twelve_months": (
        [
            *[make_fact("pr", "N", "2020-1", 5)] * 2,
            make_fact("pr", "N", "2020-12", None),
            make_fact("pr", "N", "2021-1", 2),
            make_fact("pr", "N", "2022-1", 40),
            make_fact("pr", "N", "2021-6", 99, flag=True),
        ],
        [
            (1, "N", _, 2020, 1, 10, 10, 1),
            (1, "N", _, 2020, 12, 0, 10, 2),
            (1, "N", _, 2021, 1, 2, 2, 2),
            (1, "N", _, 2022, 1, 40, 40, 1),
        ],
    ),
    "year_to_date_comparison": (
        [
            *[make_fact("hc", "A", "2020-2", 10)] * 2,
            make_fact("hc", "A", "2020-3", 99),
            make_fact("hc", "A", "2021-1", 25),
            make_fact("hc", "A", "2021-2", None),
            make_fact("pr", "N", "2021-1", 5, flag=None),
            make_fact("pr", "N", "2020-2", 5),
            make_fact("pr", "N", "2021-9", 5, flag=True),
        ],
        [(1, "hc", 2021, 2, 25, 20, 25), (1, "pr", 2021, 1, 5, _, _)],
    ),
    "monthly_surges": (
        [
            *(
                make_fact("asylum", "/A", f"2020-{month}", value)
                for month, value in enumerate([None, *[10] * 5, *[20] * 4, 45, 23], 1)
            ),
            make_fact("asylum", "/A", "2020-12", 23),
            *(
                make_fact("asylum", "Short/A", f"2020-{month}", month**9)
                for month in range(1, 12)
            ),
        ],
        [(1, _, 2020, 12, 46, 15, 5)],
    ),
    "approx_heavy_categories": (
        [
            *[make_fact("pr", "N/A/a", 2020, 496)] * 2,
            make_fact("pr", "N", 2020, 5, release=2),
            make_fact("pr", "N/Light", 2020, 3),
            *(make_fact("pr", "N/A/a", 2020, value) for value in (None, -50)),
        ],
        [("A", "a", _, 992, 1000), (_, _, _, 5, 1000)],
    ),
    "reconcile_subtotals": (
        [
            *[make_fact("pr", "N/ A/a", 2020, 10)] * 2,
            make_fact("pr", "N/B", 2020, None),
            make_fact("pr", "N/A/b", 2020, 99, flag=None),
            *(
                make_fact("pr", "N/A - total/nan", 2020, value, flag=True)
                for value in (5, 26)
            ),
            make_fact("pr", "Total", 2020, 29, flag=True),
            make_fact("pr", "", 2020, None, flag=True),
        ],
        [
            (1, "N", "A", _, _, 2020, 1, 26, 2, 20, 6, True),
            (1, "Total", _, _, _, 2020, 1, 29, 3, 20, 9, False),
            (1, _, _, _, _, 2020, 1, 0, 0, 0, 0, True),
        ],
    ),
    "repeated_fact_keys": (
        [
            *(make_fact("pr", "N/A", 2020, value) for value in (5, 5)),
            *(make_fact("pr", "N/B", 2020, value) for value in (5, None)),
            *(make_fact("pr", "", 2020, value) for value in (None, None, None)),
            *(
                make_fact("pr", "N/C", 2020, 5, flag=flag)
                for flag in (False, True, None)
            ),
        ],
        [
            (1, "N", "A", _, _, 2020, 1, 2, 5, 5, False),
            (1, "N", "B", _, _, 2020, 1, 2, 5, 5, True),
            (1, _, _, _, _, 2020, 1, 3, _, _, False),
        ],
    ),
    "series_gaps": (
        [
            *[make_fact("asylum", "N", "2020-10", 0)] * 2,
            make_fact("asylum", "N", "2020-12", None),
            make_fact("asylum", "N", "2021-1", 5, flag=True),
            *(make_fact("asylum", "N", f"2021-{month}", 5) for month in (2, 3, 5)),
            make_fact("asylum", "N", "2021-9", None),
        ],
        [(1, "N", _, "2020-11", "2021-01", 3), (1, "N", _, "2021-04", "2021-04", 1)],
    ),
    "label_collisions": (
        [
            *[make_fact("imp", "N/b/x/y", 2020, 0)] * 2,
            make_fact("imp", "N/C/ x /y", 2020, None),
            make_fact("imp", "N/D/nan/D", 2020, 5),
            make_fact("imp", "N/y", 2020, 5, flag=None),
            make_fact("tfw", "N/y", 2020, 5),
        ],
        [(1, "imp", "x", (2,), ("C", "b")), (1, "imp", "D", (1, 3), ())],
    ),
    "suppression_bounds": (
        [
            *(
                make_fact("hc", "A", 2020, value)
                for value in (2, 2, 5, 10, 3, None, -5)
            ),
            make_fact("pr", "N", 2020, 6, flag=None),
            make_fact("pr", "N", 2020, 2, flag=True),
        ],
        [(1, "hc", 2020, 17, 13, 25, 2), (1, "pr", 2020, 6, 5, 8, 0)],
    ),
    "profile_cell_quality": (
        [
            *sheet("imp", [*yearly_header(2), ["N", "A", *MIXED_CELLS]]) * 2,
            *sheet("tfw", [*yearly_header(2), ["A footnote"]]),
            *sheet("imp", yearly_header(2), release=2),
            *sheet("pr", [["No header"]]),
        ],
        [
            (1, "imp", 1, 1, 3, 1, 2),
            (1, "tfw", 6, 0, 0, 0, 0),
            (2, "imp", 0, 0, 0, 0, 0),
        ],
    ),
    "check_year_totals": (
        sheet(
            "asylum",
            [
                *monthly_header(2, range(2020, 2023)),
                *(
                    ["A", "N", "10", "--", *[None] * 10, total]
                    for total in ("38", "39")
                ),
                ["A", "S", "30"],
            ],
        )
        * 2,
        [
            (1, "asylum", 5, 14, 2020, 39, 12, 12, 27),
            (1, "asylum", 6, 14, 2020, 0, 30, 12, -30),
        ],
    ),
    "revision_history": (
        [
            *PUBLISHER_RELEASES,
            *(
                make_fact("imp", "N/A", 2020, 5, release=release_id)
                for release_id in (3, 1, 1, 2, 9)
            ),
            make_fact("imp", "N", 2020, None, release=3),
            make_fact("imp", "N", 2020, 0, release=2),
        ],
        [
            (7, "N", "A", _, _, 2020, 1, 5, 3, 1),
            (7, "N", "A", _, _, 2020, 2, 10, 1, 2),
            (7, "N", "A", _, _, 2020, 3, 5, 2, _),
            (7, "N", _, _, _, 2020, 1, 0, 3, _),
        ],
    ),
    "release_revisions": (
        [
            *PUBLISHER_RELEASES,
            *(
                make_fact("pr", "N/Changed", 2020, 5, release=release_id)
                for release_id in (3, 2, 2, 9)
            ),
            make_fact("pr", "N", 2020, None, release=3),
            make_fact("pr", "N", 2020, 0, release=2),
            make_fact("pr", "N/Removed", 2020, 5, release=3),
            make_fact("pr", "N/Added", 2021, 5, release=2),
            make_fact("pr", "N", 2020, 5, flag=True, release=1),
        ],
        [(2, 3, 2020, 0, 1, 1, 1, 5), (2, 3, 2021, 1, 0, 0, 0, 0)],
    ),
    "category_changes": (
        [
            *PUBLISHER_RELEASES,
            make_fact("tfw", "N/A/nan", 2020, 5, release=3),
            make_fact("tfw", "S/ A", 2021, None, release=1),
            *[make_fact("tfw", "N/a", 2020, 0, release=2)] * 2,
            make_fact("tfw", "N/B", 2020, 5, release=9),
        ],
        [(2, 1, "tfw", "a", _, _, "added"), (2, 1, "tfw", "A", _, _, "removed")],
    ),
    "layout_drift": (
        [
            *PUBLISHER_RELEASES,
            *sheet("imp", yearly_header(4, range(2010, 2016)), release=3) * 2,
            *sheet("imp", [["No header"]], release=1),
            *sheet("imp", [[], *yearly_header(2, range(2011, 2018))], release=2),
            *sheet("imp", yearly_header(2), release=9),
        ],
        [(2, "imp", 3, 1, -2, 2, 1)],
    ),
    "summary_as_of": (
        [
            make_release(1, 7, "2021-01-01", received="2021-12-31 23:59"),
            make_release(2, 7, "2021-01-01", received="2022-01-01"),
            make_release(3, 7, None, received="2024-01-01"),
            make_release(4, 8, None, received="2022-05-01"),
            *(
                make_fact("hc", "A", 2020, 5 * release_id, release=release_id)
                for release_id in (1, 2, 2, 3, 9)
            ),
            make_fact("hc", "A", 2020, None, release=4),
        ],
        [
            (2021, "hc", 2020, 5, 1),
            (2022, "hc", 2020, 20, 2),
            (2024, "hc", 2020, 20, 2),
        ],
    ),
    "stream_release_arrivals": (
        [
            make_delayed_release(1, "2023-01-31 23:00", days=30),
            make_delayed_release(2, "2023-01-01", days=30, seconds=1),
            make_delayed_release(3, "2023-02-01", hours=-1),
            make_release(4, 1, None),
            make_release(5, 1, None),
        ],
        [("2023-01", 2, 1, 30), ("2023-02", 1, 0, -1), (_, 2, 0, _)],
    ),
    "stream_latest_figures": (
        [
            *PUBLISHER_RELEASES,
            *(
                make_fact("hc", "A", 2020, value, release=2)
                for value in (None, 10, 5, 5)
            ),
            *(
                make_fact("hc", "A", 2020, 99, release=release_id)
                for release_id in (3, 1, 9)
            ),
            make_fact("hc", "", 2020, 99, release=3),
            make_fact("hc", "", 2020, None, release=1),
        ],
        [(7, "A", 2020, 1, 2, 10, 3), (7, _, 2020, 1, 1, _, 2)],
    ),
    "stream_flow_edges": (
        [
            *[make_fact("pr", " N/A/a", "2020-1", 5)] * 2,
            make_fact("pr", "N/A/nan/x", "2020-2", -10),
            make_fact("pr", "Not STATED/B", 2020, 2),
            *(make_fact("pr", "N/C", 2020, value) for value in (0, None)),
            make_fact("pr", "N/C", 2020, 5, flag=None),
            make_fact("pr", "/C", 2020, 5),
        ],
        [
            (1, 1, "N", 2020, "PR", "A", 0),
            (1, 2, "N", 2020, "A", "a", 10),
            (1, 1, "Not STATED", 2020, "PR", "Not stated", 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run each query on its own tables, concurrently because such small queries mostly wait."""
    schemas = {
        name: to_arrow_schema(StructType.fromDDL(ddl)) for name, ddl in SCHEMAS.items()
    }

    def run_query(name, data_dir):
        for table, schema in schemas.items():
            records = [
                dict(zip(schema.names, row))
                for target, row in EXAMPLES[name][0]
                if target == table
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
            )
        actual = QUERIES[name](spark, str(data_dir)).collect()
        return multiset(
            *(
                tuple(tuple(v) if isinstance(v, list) else v for v in row)
                for row in actual
            )
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        names = get_selected_names(request)
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == multiset(*EXAMPLES[name][1])
