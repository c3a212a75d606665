"""Reference SQL definitions (DuckDB dialect) of the queries, over a dataset's tables.

Each package keeps these statements in its ``sql`` folder. They favor clarity over scalability,
and the tests validate the Spark implementations against them. A statement can select from another
by its file name.
"""

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


def load_sql_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load all statements from the library and ``extra_roots``, inlining dependencies as CTEs."""
    roots = (Path(__file__).parent, *extra_roots)
    statements = {
        path.stem: path.read_text()
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            table
            for table in _TABLE_NAME_PATTERN.findall(statements[name])
            if table in statements
        ]
        return list(
            dict.fromkeys(
                dep for table in direct_deps for dep in (*resolve_deps(table), table)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{statements[cte]})" for cte in (*resolve_deps(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in statements}
