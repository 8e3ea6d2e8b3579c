"""DuckDB SQL reference implementations of the jobs, used to independently verify the Spark code.

Each file is a single SELECT that references sources, raw tables and other SQL files by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_FOLDER = Path(__file__).parent


def is_stated(name: str) -> bool:
    """Return whether a SQL file exists for the named job or model."""
    return (_FOLDER / f"{name}.sql").exists()


def build_statement(name: str) -> str:
    """Build a single statement for the named query, inlining its dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = (_FOLDER / f"{current}.sql").read_text(encoding="utf-8")
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        dependencies[current] = sorted(set(filter(is_stated, sources)))
        pending += [source for source in dependencies[current] if source not in queries]
    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
