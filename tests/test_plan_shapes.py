"""Physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from tabflow.operators.batches import ReleaseBatch, batch_pending_releases
from tabflow.operators.groups import number_rows
from tabflow.operators.layout import detect_layouts, explode_period_columns
from tabflow.operators.releases import with_publisher
from tabflow.operators.sheets import Sheets
from tabflow.queries import analysis, charts, models, quality, summaries
from tabflow.sources.fact_files import FactFiles, malformed, well_formed
from tabflow.sources.tables import read_table
from tests.support.compare import multiset, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        summaries.rank_datasets,
        summaries.missing_input_report,
        charts.render_chart_nodes,
        charts.zero_flow_report,
        quality.reconcile_subtotals,
        analysis.year_over_year_growth,
        models.forecast_monthly_counts,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_hierarchy_needs_no_shuffle_after_layout_join(spark, sample_dir, plan_of):
    plan = plan_of(Sheets(read_table(spark, sample_dir, "sheet_rows")).labelled())
    post_join_plan = plan.partition("Join")[0]
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_header_detection_runs_once(spark, sample_dir, plan_of):
    plan = plan_of(
        explode_period_columns(
            detect_layouts(read_table(spark, sample_dir, "sheet_rows"))
        )
    )
    assert plan.count("unknown_dataset") == 1


@pytest.mark.parametrize("part", [well_formed, malformed])
def test_record_is_split_into_fields_once(spark, tmp_path, plan_of, part):
    (tmp_path / "1_pr.csv").write_text("year,value\n2020,5\n")
    assert (
        plan_of(part(FactFiles(spark, str(tmp_path)).records())).count("split(record#")
        == 1
    )


def test_release_batch_filter_is_pushed_down_to_fact_scan(spark, sample_dir, plan_of):
    releases_df, facts_df = (
        read_table(spark, sample_dir, name) for name in ("releases", "facts_pr")
    )
    batch = batch_pending_releases(releases_df, releases_df.limit(0), 3)[0]
    plan = plan_of(with_publisher(batch.select(facts_df), batch.releases), "formatted")
    assert (
        re.search(r"PushedFilters: .*In\(release_id", plan)
        and "BroadcastHashJoin" in plan
    )

    large_batch = ReleaseBatch(spark.range(3, 5000, 2).toDF("release_id"))
    assert "GreaterThanOrEqual(release_id,3)" in plan_of(
        large_batch.select(facts_df), "formatted"
    )
    assert rows(large_batch.select(spark.range(7).toDF("release_id"))) == multiset(
        (3,), (5,)
    )


def test_summary_profile_prunes_label_columns(spark, sample_dir, plan_of):
    plan = plan_of(summaries.summary_profile(spark, sample_dir), "formatted")
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert len(read_schemas) == 6
    assert not any("string" in schema for schema in read_schemas)


def test_detail_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(analysis.detail_rollup(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(total_flag", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(analysis.top_countries(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("tiny_tasks")
def test_number_rows_splits_large_group_into_ranges(spark, plan_of):
    df = spark.range(300).selectExpr("IF(id < 290, 0, id DIV 5) AS key", "id")
    numbered_df = number_rows(df, ["key"], [df.id.desc()], "place")
    assert re.search(r"windowspecdefinition\(key#\d+L?, _range", plan_of(numbered_df))
    row_numbers = [row.place for row in numbered_df.orderBy("id").collect()]
    assert row_numbers == [*range(289, -1, -1), 4, 3, 2, 1, 0, 4, 3, 2, 1, 0]
    assert number_rows(df, [], ["id"], "place").where("place = id").count() == 300
