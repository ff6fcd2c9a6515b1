"""Reference queries, in DuckDB SQL, that define the expected results of the jobs.

Each package stores them in its ``sql`` folder. They read the source tables by name and share no code with the
library, so they serve as an independent test oracle. A statement can depend on others, declared in a
``-- uses: first, second`` comment.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    sql_dirs = [
        package / "sql"
        for package in resources.files(__package__).iterdir()
        if package.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def expected_sql(name: str) -> str:
    """Build a runnable query from the named statement, with its transitive dependencies as CTEs."""
    statements = load_statements()

    def resolve_dependencies(query_name: str) -> list[str]:
        direct_deps = [
            dep.strip()
            for line in _USES_PATTERN.findall(statements[query_name])
            for dep in line.split(",")
        ]
        return [
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        ]

    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})"
        for dep in dict.fromkeys(resolve_dependencies(name))
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
