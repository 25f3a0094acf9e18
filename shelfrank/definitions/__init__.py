"""Reference DuckDB SQL queries that define each job's expected output.

A job's definition is the `.sql` file with the same name, stored next to its code. Definitions are
written for clarity rather than scale, and the tests compare each job's output against them. A
`-- uses: a, b` line exposes other definitions as tables. Shared definitions live in this directory.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_PATTERN.search(_load_sql_files()[name])
    direct_deps = match[1].split(", ") if match else []
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def has_definition(name: str) -> bool:
    """Return whether the job `name` has a SQL definition."""
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for `name` over the shop's tables. Timestamps are in UTC."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
