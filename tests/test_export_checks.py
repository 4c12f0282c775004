"""Test that export audits detect parts that are missing, duplicated or from different runs."""

import json

from tabflow import cli
from tabflow.plans.flows import audit_export
from tests.support.compare import multiset, read_json_records, rows


def graph(*branches: str) -> dict[str, list[dict]]:
    """Build the export tables for a graph whose root links to each of ``branches``."""
    branch_nodes = list(enumerate(branches, 1))
    return {
        "nodes": [
            {"node_id": node_id, "level": min(node_id, 1), "label": label}
            for node_id, label in [(0, "IMP"), *branch_nodes]
        ],
        "links": [
            {
                "link_idx": n - 1,
                "source_id": 0,
                "source": "IMP",
                "target_id": n,
                "target": label,
            }
            for n, label in branch_nodes
        ],
        "colours": [{"label": label} for label in branches if label != "Not stated"],
    }


def save(export_dir, *graphs: dict[str, list[dict]]) -> str:
    for table in ("nodes", "links", "colours"):
        lines = (
            json.dumps({"release_id": release_id, "root": "IMP", **record})
            for release_id, graph_tables in enumerate(graphs)
            for record in graph_tables[table]
        )
        (export_dir / f"{table}.json").write_text("\n".join(lines))
    return str(export_dir)


def test_audit_counts_errors_per_graph(spark, tmp_path):
    valid = graph("A", "B", "Not stated")
    stale = graph("B", "Not stated")
    export_dir = save(
        tmp_path,
        valid,
        valid | {"links": valid["links"][1:]},
        {table: records + records[:1] for table, records in valid.items()},
        valid | {"nodes": stale["nodes"]},
        valid | {"colours": stale["colours"]},
        valid | {"nodes": []},
        graph(),
    )
    assert rows(audit_export(spark, export_dir).drop("root")) == multiset(
        (0, 4, 3, 2, 0, 0, 0, 0, True),
        (1, 4, 2, 2, 1, 0, 0, 0, False),
        (2, 5, 4, 3, 0, 3, 0, 0, False),
        (3, 3, 3, 2, 0, 0, 3, 0, False),
        (4, 4, 3, 1, 0, 0, 0, 1, False),
        (5, 0, 3, 2, 0, 0, 4, 0, False),
        (6, 1, 0, 0, 0, 0, 0, 0, True),
    )


def test_verify_command_fails_and_reports_invalid_graphs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["verify", save(tmp_path, graph("A"))]) == 0
    assert (
        cli.main(["verify", save(tmp_path, graph("A"), graph("A") | {"colours": []})])
        == 1
    )
    (rejection,) = read_json_records(tmp_path / "quarantine/refusals.json")
    assert (rejection["release_id"], rejection["n_uncoloured"]) == (1, 1)
