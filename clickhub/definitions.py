"""Reference SQL definitions of the reports, in the DuckDB dialect.

A ``.sql`` file next to a report defines its expected output, favoring simplicity over scalability.
Tests validate the Spark code against it. It may select from input tables and other definitions.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has_definition(name: str, *more_folders: Path) -> bool:
    return name in _files(*more_folders)


def build_definition_sql(name: str, *more_folders: Path) -> str:
    """Build a single SQL statement for ``name``, with its dependencies as CTEs.

    Searches the library and ``more_folders`` for SQL files.
    """
    sql_by_name = _files(*more_folders)
    cte_names = TopologicalSorter(
        _resolve_dependencies(name, sql_by_name)
    ).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files(*more_folders: Path) -> dict[str, str]:
    search_dirs = (Path(__file__).parent, *more_folders)
    paths = [path for directory in search_dirs for path in directory.rglob("*.sql")]
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(
    name: str, sql_by_name: dict[str, str]
) -> dict[str, list[str]]:
    """Return the dependency graph rooted at ``name`` as an adjacency list."""
    referenced_tables = set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]))
    graph = {name: sorted(referenced_tables & sql_by_name.keys())}
    for dependency in graph[name]:
        graph |= _resolve_dependencies(dependency, sql_by_name)
    return graph
