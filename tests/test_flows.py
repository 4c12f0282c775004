"""End-to-end tests for a hand-verified flow graph, from facts to export and chart output."""

import time

import pytest

from tabflow.datasets import IMP
from tabflow.errors import MissingYearsError, ReconciliationError
from tabflow.functions.display import PALETTE, ROOT_COLOUR
from tabflow.operators.amounts import split_amounts
from tabflow.operators.charts import Charts, build_ancestor_paths
from tabflow.operators.cycles import find_cyclic_components
from tabflow.operators.flows import FlowGraphs, ensure_long_format
from tabflow.operators.slices import Selection, select_edges
from tabflow.plans.charts import export_documents, render_charts
from tabflow.plans.flows import chart_fact_files, export_flows
from tabflow.queries import charts
from tabflow.sources.tables import SCHEMAS, read_links
from tests.support.compare import multiset, read_json_records, rows

FACTS = [
    (1, "North", "A", "A1", "x", False, 2020, 60),
    (1, "North", "A", "A1", "é", False, 2020, 20),
    (1, "North", "A", None, None, False, 2020, 20),
    (1, "North", "A", None, None, True, 2020, 100),
    (1, "North", "B", "B1", None, False, 2020, 50),
    (1, "South", "C", "C1", None, False, 2021, 5),
    (1, "South", "D", None, None, False, 2021, 0),
]
FACTS_WITH_NULL_PROVINCE = [
    (2, "North", "A", None, None, False, 2020, 100),
    (2, None, "A", None, None, False, 2020, 7),
]


def make_imp_facts(spark, facts):
    return {IMP: spark.createDataFrame(facts, SCHEMAS[IMP.table])}


def read_ordered_records(folder, sort_key, *fields):
    records = sorted(read_json_records(folder), key=lambda record: record[sort_key])
    return [tuple(record[field] for field in fields) for record in records]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("export")
    (output_dir / "links.json").mkdir()
    (output_dir / "links.json/part-earlier.json").write_text('{"release_id": 3}')
    export_flows(
        make_imp_facts(spark, FACTS + FACTS_WITH_NULL_PROVINCE), str(output_dir)
    )
    return output_dir


def test_only_reconciled_graph_is_exported(export):
    labels = [
        label
        for (label,) in read_ordered_records(export / "nodes.json", "node_id", "label")
    ]
    assert labels == ["IMP", "A", "B", "C", "A1", "B1", "C1", "x", "é"]
    assert read_ordered_records(
        export / "links.json", "link_idx", "source", "target", "value", "year"
    ) == [
        ("IMP", "A", 100, "2020"),
        ("IMP", "B", 50, "2020"),
        ("A", "A1", 80, "2020"),
        ("B", "B1", 50, "2020"),
        ("A1", "x", 60, "2020"),
        ("A1", "é", 20, "2020"),
        ("IMP", "C", 5, "2021"),
        ("C", "C1", 5, "2021"),
    ]
    colours = read_ordered_records(
        export / "colours.json", "colour_rank", "label", "colour"
    )
    assert colours == list(zip("ABCD", PALETTE))
    assert any(
        "é" in part_file.read_text("utf-8")
        for part_file in export.glob("links.json/part-*")
    )


def test_mismatches_are_reported(export):
    fields = ("release_id", "label", "fact_value", "edge_value")
    assert read_ordered_records(
        export / "quarantine/mismatches.json", "level", *fields
    ) == [
        (2, "IMP", 107, 100),
        (2, "A", 107, 100),
    ]


def test_strict_export_lists_mismatches_and_writes_nothing(spark, tmp_path):
    with pytest.raises(ReconciliationError, match="(?s)2 totals differ.*'gap': 7"):
        export_flows(
            make_imp_facts(spark, FACTS_WITH_NULL_PROVINCE), str(tmp_path), strict=True
        )
    assert list(tmp_path.iterdir()) == []


def test_reconciliation_error_includes_all_mismatches(spark):
    null_province_facts = [
        (1, None, f"Trade {n}", None, None, False, 2020, 5) for n in range(24)
    ]
    graphs = FlowGraphs(make_imp_facts(spark, null_province_facts))
    with pytest.raises(
        ReconciliationError, match="(?s)25 totals differ.*and 5 more"
    ) as exc_info:
        graphs.reconcile(graphs.edges(), strict=True)
    assert rows(exc_info.value.problems, "label") == multiset(
        ("IMP",), *((fact[2],) for fact in null_province_facts)
    )


def test_reconciliation_validates_supplied_edges(spark):
    graphs = FlowGraphs(make_imp_facts(spark, FACTS))
    graphs.reconcile(graphs.edges(), strict=True)
    with pytest.raises(ReconciliationError, match="(?s)1 totals differ.*'label': 'B1'"):
        graphs.reconcile(graphs.edges().filter("target != 'B1'"), strict=True)


def test_subtotals_can_be_kept(spark):
    edges_df = FlowGraphs(make_imp_facts(spark, FACTS), drop_totals=False).edges()
    assert rows(edges_df.filter("target = 'A'"), "value") == multiset((200,))


def test_ensure_long_format_handles_long_and_wide_tables(spark):
    wide_df = spark.createDataFrame(
        [("A", "1,200", 7)], "label string, `2015` string, y2016 int"
    )
    assert rows(split_amounts(ensure_long_format(wide_df))) == multiset(
        ("A", 2015, 0, 1200), ("A", 2016, 0, 7)
    )
    long_df = spark.createDataFrame(
        [(2015, "1,200"), (2016, "--")], "year int, value string"
    )
    assert rows(split_amounts(ensure_long_format(long_df))) == multiset(
        (2015, 0, 1200), (2016, 0, 0)
    )
    with pytest.raises(MissingYearsError, match="found .'label'."):
        ensure_long_format(wide_df.select("label"))


def test_renders_single_selection(spark, export, tmp_path):
    render_charts(
        spark, f"{export}/links.json", str(tmp_path), Selection("North", "2020")
    )
    red, blue, green = PALETTE[:3]
    assert read_ordered_records(
        tmp_path / "chart_nodes.json", "position", "caption", "colour"
    ) == [
        ("IMP (150)", ROOT_COLOUR),
        ("A (80, 53.3%)", red),
        ("B (50, 33.3%)", blue),
        ("A1 (80, 100.0%)", red),
        ("B1 (50, 100.0%)", blue),
        ("x (60, 75.0%)", red),
        ("é (20, 25.0%)", red),
    ]
    assert read_ordered_records(
        tmp_path / "zero_flows.json", "position", "path_text", "colour"
    ) == [
        ("C > C (0)", green),
        ("C > C1 (0)", green),
    ]
    assert len(read_json_records(tmp_path / "chart_links.json")) == 6
    assert len(read_json_records(tmp_path / "facets.json")) == 4


@pytest.mark.parametrize(
    ("selection", "n_edges"),
    [
        (Selection(), 8),
        (Selection("South"), 2),
        (Selection(year="2020"), 6),
        (Selection("south"), 0),
    ],
)
def test_province_and_year_filters_are_optional(spark, export, selection, n_edges):
    assert (
        select_edges(read_links(spark, f"{export}/links.json"), selection).count()
        == n_edges
    )


def test_every_document_includes_full_colour_map(spark, export, tmp_path):
    export_documents(spark, f"{export}/links.json", str(tmp_path))
    colours = [document["colours"] for document in read_json_records(tmp_path)]
    assert colours == [dict(zip("ABC", PALETTE))] * 7


def make_links_df(spark, edges):
    links = [
        (1, "R", link_idx, *edge, 5, "North", "2020")
        for link_idx, edge in enumerate(edges)
    ]
    return spark.createDataFrame(links, SCHEMAS["flow_links"])


def test_paths_have_no_depth_limit(spark):
    chain = ["R", *map(str, range(70))]
    deepest_df = build_ancestor_paths(
        make_links_df(spark, zip(chain, chain[1:]))
    ).filter("label = '69'")
    assert rows(deepest_df, "path", "top_label", "depth") == multiset(
        (" > ".join(chain[1:]), "0", 70)
    )


def test_cyclic_components_exclude_nodes_between_cycles(spark):
    edges = ["xy", "yx", "ya", "ab", "bm", "mn", "no", "om", "mm", "oz", "zz"]
    components_df = find_cyclic_components(make_links_df(spark, edges), ["release_id"])
    assert rows(components_df, "label", "cycle_group", "group_size") == multiset(
        ("x", "x", 2),
        ("y", "x", 2),
        ("m", "m", 3),
        ("n", "m", 3),
        ("o", "m", 3),
        ("z", "z", 1),
    )


def test_branch_assignment_is_fast_when_root_links_to_every_chain_node(spark):
    chain = [f"n{i}" for i in range(499)]
    root_edges = [
        ("R", label) for label in (*chain[:250], *reversed(chain[250:]), chain[400])
    ]
    links_df = make_links_df(spark, [*zip(chain, chain[1:]), *root_edges])
    start_time = time.perf_counter()
    branches = rows(Charts(links_df, Selection()).node_colours(), "label", "branch")
    assert time.perf_counter() - start_time < 15
    expected = [(label, chain[min(i, 250)]) for i, label in enumerate(chain)]
    assert branches == multiset(("R", None), *expected)


@pytest.mark.parametrize(("length", "cycle"), [(1000, None), (660, 2), (990, 330)])
def test_cycle_detection_is_fast_on_long_chains(spark, length, cycle):
    chain = [f"n{i:04}" for i in range(length + 1)]
    cycle_starts = range(0, length, cycle) if cycle else []
    back_edges = [(chain[i + cycle - 1], chain[i]) for i in cycle_starts]
    start_time = time.perf_counter()
    components_df = find_cyclic_components(
        make_links_df(spark, [*zip(chain, chain[1:]), *back_edges]), ["release_id"]
    )
    actual = rows(components_df, "label", "cycle_group", "group_size")
    assert time.perf_counter() - start_time < 15
    assert actual == multiset(
        *((chain[i + j], chain[i], cycle) for i in cycle_starts for j in range(cycle))
    )


def test_flow_leaks_reports_internal_nodes_with_unequal_inflow_and_outflow(
    spark, tmp_path
):
    edges = ["Ra", "Ra", "Ra", "Ra", "ab", "bc", "Rd", "de", "de", "xy"]
    make_links_df(spark, edges).write.parquet(str(tmp_path / "flow_links.parquet"))
    slices = [
        (province, year) for province in ("North", None) for year in ("2020", None)
    ]
    leaks = [("a", 20, 5, 15, 75.0), ("d", 5, 10, -5, -100.0)]
    expected = [(1, "R", *slice_key, *leak) for slice_key in slices for leak in leaks]
    assert rows(charts.flow_leaks(spark, str(tmp_path))) == multiset(*expected)


def test_links_have_tooltips(spark, tmp_path):
    make_links_df(spark, ["Ra", "ab", "Ra"]).write.parquet(
        str(tmp_path / "flow_links.parquet")
    )
    tooltips_df = charts.chart_link_tooltips(spark, str(tmp_path), Selection())
    assert rows(tooltips_df, "tooltip") == multiset(
        ("R → a\nValue: 10",), ("a → b\nValue: 5",)
    )


def test_builds_flows_from_csv_fact_files(spark, tmp_path):
    # Synthetic input files, some deliberately malformed.
    files = {
        "1_study": "value,study_level,year,month,province_territory\r\n"
        '"1,200",School,2020.0,x,North\r\n0.6,School,2020,,North\r\n0.6,School,2020,,North\r\n'
        "--,College,2020,,North\r\n15.0,College,2020,,\r\n5,School,,,North\r\n5,School\r\n",
        "1_tfw": "province_territory,category_1,category_2,total_flag,year,value\n"
        "North,A,,FALSE,2020,10\n,A,,false,2020,5\nNorth,A,,,2020,99\nNorth,A,,no,2020,99\n",
        "1_imp": "province_territory,category_1,year\nNorth,A,2020\n",
        "1_pr": "",
        "1_hc": "year\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    output_dir = tmp_path / "out"
    edges_df = chart_fact_files(spark, str(tmp_path), str(output_dir))
    assert rows(
        edges_df, "root", "province_territory", "target", "value", "reconciled"
    ) == multiset(
        ("Study", "North", "School", 1201, True),
        ("Study", "Province/Territory not stated", "College", 15, True),
        ("TFW", "North", "A", 10, False),
    )
    assert {link["root"] for link in read_json_records(output_dir / "links.json")} == {
        "Study"
    }
    assert read_ordered_records(
        output_dir / "quarantine/files.json", "file", "file", "reason"
    ) == [
        ("1_imp.csv", "the file lacks category_2, category_3, value"),
        ("1_pr.csv", "the file is empty"),
    ]
    assert read_ordered_records(
        output_dir / "quarantine/records.json", "reason", "reason"
    ) == [
        ("2 fields, but the header has 5",),
        ("total_flag is not true or false",),
        ("year is empty",),
    ]
