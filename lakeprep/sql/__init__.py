"""DuckDB SQL reference implementations of each query, used to verify the Spark code independently.

Each query's statement is in the ``sql`` folder of its package. The files in this folder define
relations shared by several statements. A statement can select from any other by its file name.
The SQL is written to be easy to verify, not to scale.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {
    path.stem: path for path in sorted(Path(__file__).parents[1].glob("*/sql/*.sql"))
}
_RELATIONS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*.sql"))
} | STATEMENTS


def build_equivalent_sql(query_name: str) -> str:
    """Build self-contained SQL for ``query_name`` over the snapshot tables, inlining dependencies as CTEs."""
    sql = _RELATIONS[query_name].read_text(encoding="utf-8")
    dependencies = sorted(_RELATIONS.keys() & re.findall(r"\b(?:FROM|JOIN) (\w+)", sql))
    ctes = [f"{name} AS (\n{build_equivalent_sql(name)})" for name in dependencies]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
