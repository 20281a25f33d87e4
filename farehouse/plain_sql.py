"""Reference implementations of the jobs in plain DuckDB SQL, with their default parameters.

The ``.sql`` file next to each job defines its expected output as simply as possible, with no
regard for scale. The tests compare the jobs' results against these queries.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query(name: str) -> str:
    """Build a standalone query over the raw tables, inlining its SQL file dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = SQL_FILES[cte_name].read_text()
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{body})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
