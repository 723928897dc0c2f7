"""Reference implementations of the queries in DuckDB SQL, stored in `sql/` next to their Spark code.

The statements favour clarity over speed and share no logic with the Spark code, so tests can
compare the two. Each file declares its dependencies in a `-- uses:` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions(*packages: Path) -> dict[str, str]:
    files = (
        path
        for package in (Path(__file__).parent, *packages)
        for path in package.glob("*/sql/*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _build_dependency_graph(
    name: str, definitions: dict[str, str]
) -> dict[str, list[str]]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(definitions[name])
        for dependency in line.split(", ")
    ]
    graph = {name: dependencies}
    for dependency in dependencies:
        graph |= _build_dependency_graph(dependency, definitions)
    return graph


def names(*packages: Path) -> set[str]:
    """Return the names of all queries and shared CTEs defined in this package or in `packages`."""
    return set(_load_definitions(*packages))


def build_statement(name: str, *packages: Path) -> str:
    """Build a self-contained statement over the raw tables, with its dependencies as CTEs."""
    definitions = _load_definitions(*packages)
    sorted_names = TopologicalSorter(
        _build_dependency_graph(name, definitions)
    ).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions[cte_name]})" for cte_name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
