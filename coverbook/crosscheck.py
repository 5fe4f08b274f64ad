"""DuckDB reference queries that independently verify the results of the Spark jobs.

Each package stores its queries in ``sql/<result name>.sql``. A query declares its dependencies on
other queries in a ``-- uses:`` line. The raw tables must be available as views.
"""

from collections.abc import Sequence
from graphlib import TopologicalSorter
from pathlib import Path

_QUERY_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def statement(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build standalone SQL for the named query, including its dependencies as CTEs."""
    files = {
        path.stem: path
        for root in (_QUERY_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    queries, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text()
        lines = [
            line
            for line in queries[current].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        deps[current] = [
            dep.strip()
            for line in lines
            for dep in line[len(_USES_DIRECTIVE) :].split(",")
        ]
        pending += [dep for dep in deps[current] if dep not in queries]
    ctes = [
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
