"""Reference SQL definitions that document each query's result and serve as an independent test oracle.

A definition is a ``.sql`` file in the DuckDB dialect, stored next to the query's code. It is written for clarity
rather than scale, and may select from the input tables and from other definitions.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL definition files in this package and ``extra_dirs``, keyed by name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def build_definition_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for the named definition, with its dependencies as preceding CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, find_definition_files(*extra_dirs), ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_dependencies(
    name: str, files: Mapping[str, Path], ctes: dict[str, str]
) -> None:
    sql = files[name].read_text(encoding="utf-8")
    for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
        if dependency in files and dependency not in ctes:
            _collect_dependencies(dependency, files, ctes)
    ctes[name] = sql
