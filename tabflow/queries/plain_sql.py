"""Reference implementations of the queries in DuckDB SQL, used by tests to verify Spark results.

``sql/<query>.sql`` defines one query over views named after the input tables. A statement may
reference another by its file name, including the shared subqueries in ``sql/shared``. The SQL is
written to be easy to verify on small data, and shares no logic with the Spark code.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Leading or trailing Unicode whitespace.
_PADDING_PATTERN = r"^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$"


def plain_sql() -> dict[str, str]:
    """Return the self-contained reference SQL statements, keyed by query name."""
    sql_by_name = {path.stem: _read(path) for path in _SQL_DIR.rglob("*.sql")}
    return {
        path.stem: _build_query_with_ctes(path.stem, sql_by_name)
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _read(path: Path) -> str:
    """Read a SQL file and expand ``strip(column)``, the only supported macro."""
    return re.sub(
        r"\bstrip\((\w+)\)",
        lambda match: f"regexp_replace({match[1]}, '{_PADDING_PATTERN}', '', 'g')",
        path.read_text("utf-8"),
    )


def _build_query_with_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current])
        dependencies[current] = sorted(sql_by_name.keys() & referenced_tables)
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
