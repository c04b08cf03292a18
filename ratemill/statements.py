"""DuckDB reference SQL for the queries, written independently of their Spark implementations.

Each statement is in the `sql` directory next to the Spark code, in a file named after what it computes. It reads
the input tables, and any statements listed on a `-- uses:` line, as if they were views.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements."""
    return list(_find_sql_files())


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _load_with_dependencies(dependency)
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
