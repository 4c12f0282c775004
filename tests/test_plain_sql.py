"""Queries expressible in SQL match their reference SQL on sample and edge-case rows."""

import pytest

from tabflow.queries.plain_sql import plain_sql
from tests.support.compare import assert_matches_sql
from tests.support.running import lowered_limits, run_queries, get_selected_names

STATEMENTS = plain_sql()

# Together, these queries cover every code path specific to a large sheet, chart, file or group.
SPLIT_QUERIES = (
    "render_chart_nodes",
    "extract_pr",
    "extract_imp_tfw_untrimmed",
    "extract_asylum",
    "flow_cycles",
    "render_chart_links",
    "slice_node_tree",
    "zero_flow_report",
    "export_slice_documents",
    "check_year_totals",
    "select_slice",
    "flow_palette",
    "scan_fact_files",
    "recover_quarantined_records",
)


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    return run_queries(spark, get_selected_names(request), awkward_dir)


@pytest.fixture(scope="module")
def split_results(request, spark, awkward_dir):
    with lowered_limits(spark):
        return run_queries(spark, get_selected_names(request), awkward_dir)


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_results_match_sql_when_large_groups_are_split(name, split_results, awkward_db):
    assert_matches_sql(split_results[name].result(), awkward_db, STATEMENTS[name])
