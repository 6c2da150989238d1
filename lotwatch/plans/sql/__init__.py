"""DuckDB SQL reference implementations of the queries over the source tables, for the default study.

These statements favour readability over speed, and the tests validate the Spark queries against them.
A file may select from other files by name, declaring those dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    file_names = (file.name for file in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named SQL file, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
