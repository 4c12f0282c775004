"""Tests for checkpoint locations, shared join operators and the CLI."""

from itertools import pairwise
from random import Random
from types import SimpleNamespace

import pytest

from tabflow import cli
from tabflow.operators.joins import join_groups, join_lookup
from tabflow.operators.traversal import find_connected_components
from tabflow.runtime import run_concurrently, get_checkpoint_folder
from tests.support.compare import multiset, read_csv_records, read_json_records, rows
from tests.support.sheets import OFFICE_SHEET
from tests.support.workbooks import workbook


def make_fake_session(master, conf):
    """Return a fake SparkSession with no checkpoint directory set."""
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_folder(session) == "hdfs:///shared"
    session.conf["spark.checkpoint.dir"] = "hdfs:///moved"
    assert get_checkpoint_folder(session) == "hdfs:///moved"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(make_fake_session(master, {}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cli_builds_chart_from_workbook_end_to_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source = tmp_path / "source"
    out = tmp_path / "out"
    source.mkdir()
    for path in (source / "1_asylum_1.xlsx", tmp_path / "claims.xlsx"):
        path.write_bytes(workbook({"Cover": [["Notes"]], "Data": OFFICE_SHEET}))

    def run_cli(command):
        return cli.main(command.split())

    assert run_cli(f"extract {source} {out} --dataset asylum --strict") == 1
    (rejection,) = read_json_records(out / "quarantine/refusals.json")
    assert rejection["status"] == "no_years"
    assert (
        run_cli(f"extract {tmp_path}/claims.xlsx {out} --dataset asylum --tab 2") == 1
    )
    assert (
        run_cli(f"extract {tmp_path}/claims.xlsx {out} --dataset asylum --tab Data")
        == 0
    )
    assert run_cli(f"summarise {out} {out}") == 0
    assert (
        run_cli(f"flows {out}/facts_asylum.csv/ {out} --dataset asylum --strict") == 0
    )
    assert run_cli(f"charts {out}/links.json {out} --year 2015") == 0

    assert [record["value"] for record in read_csv_records(out / "summary.csv")] == [
        "47",
        "0",
        "0",
    ]
    assert {
        node["caption"] for node in read_json_records(out / "chart_nodes.json")
    } == {
        "Asylum (47)",
        "Airport (42, 89.4%)",
        "Other Offices (5, 10.6%)",
    }


def test_cli_accepts_csv_written_by_other_tools(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    lines = [
        "\ufeffprovince_territory,study_level,total_flag,year,value",
        'North,"Two\r\nlines",False,2020,15.0',
        'North,School,False,2020.0,"1,200"',
        "North,,True,2020,1215",
    ]
    (tmp_path / "own_study.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    out = tmp_path / "out"
    assert cli.main(["summarise", str(tmp_path), str(out), "--names", "own_{}"]) == 0
    assert (
        cli.main(["flows", f"{tmp_path}/own_study.csv", str(out), "--dataset", "study"])
        == 0
    )
    assert [record["value"] for record in read_csv_records(out / "summary.csv")] == [
        "1215"
    ]
    links = {
        link["target"]: link["value"] for link in read_json_records(out / "links.json")
    }
    assert links == {"Two\r\nlines": 15, "School": 1200}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, tiny_tasks, how):
    facts_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 70, 5)) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], ["id"], how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_join_groups_spreads_skewed_key_across_partitions(spark):
    facts_df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id DIV 2) AS key", "id")
    groups_df = (
        facts_df.groupBy("key")
        .count()
        .withColumnRenamed("count", "n_rows")
        .filter("key != 7")
    )
    joined_df = join_groups(facts_df, groups_df, ["key"])
    assert rows(joined_df) == rows(facts_df.join(groups_df, "key"))
    assert (
        joined_df.selectExpr("key", "spark_partition_id()")
        .distinct()
        .filter("key = -1")
        .count()
        > 1
    )


def test_chain_and_star_each_form_one_connected_component(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *((node, 999) for node in range(100, 400))]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected_star = [(node, 100) for node in (*range(100, 400), 999)]
    assert rows(components_df) == multiset(
        *((node, 0) for node in chain), *expected_star
    )
