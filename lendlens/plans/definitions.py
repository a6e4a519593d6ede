"""Reference implementations of the queries in plain DuckDB SQL, for documentation and independent validation.

Each file is named after the result it computes. Its `-- uses:` line lists the files it depends
on, which `build_sql_definition` prepends as common table expressions (CTEs).
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("lendlens.plans", "lendlens.streaming")


@cache
def _load_statements() -> dict[str, str]:
    entries = (
        entry
        for package in _PACKAGES
        for entry in files(package).joinpath("sql").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def get_defined_names() -> set[str]:
    """Return the names of all queries and intermediate results that have a SQL definition."""
    return set(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.*)$", _load_statements()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query, reading from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
