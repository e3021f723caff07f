"""DuckDB reference queries that compute each job's expected output independently of the Spark code.

Each ``sql/<name>.sql`` file next to the jobs contains one query over the input tables. A query may select from
other queries, which it declares in a ``-- uses:`` line, and ``${name}`` inlines another file's full query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_queries() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _query_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _load_queries()[name], re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            query_name
            for dep in direct_deps
            for query_name in (*_query_dependencies(dep), dep)
        )
    )


def names() -> set[str]:
    return set(_load_queries())


def _render_query(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}", lambda match: statement(match[1]), _load_queries()[name]
    )


def statement(name: str) -> str:
    """Return the named query as a single statement, with its dependencies as common table expressions."""
    ctes = [f"{dep} AS (\n{_render_query(dep)})" for dep in _query_dependencies(name)]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_render_query(name)})"
        if ctes
        else _render_query(name)
    )
