"""Reference DuckDB SQL statements that define each job's expected result on the dataset's tables.

The statements are not written to scale; the tests compare each job's output against them.
A ``-- uses: a, b`` line in a file makes ``a.sql`` and ``b.sql`` available as named CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its dependencies resolved."""
    return resolve_dependencies(_text(name))


def has_statement(name: str) -> bool:
    return _find_sql_file(name) is not None


def resolve_dependencies(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}
    _gather(sql, dependencies)
    ctes = "".join(
        f"{name} AS MATERIALIZED (\n{query}),\n" for name, query in dependencies.items()
    )
    return f"WITH {ctes}answer AS (\n{sql})\nSELECT * FROM answer"


def _gather(sql: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            _gather(_text(name), dependencies)
            dependencies.setdefault(name, _text(name))


def _text(name: str) -> str:
    if (path := _find_sql_file(name)) is None:
        raise KeyError(f"there is no {name}.sql")
    return path.read_text(encoding="utf-8")


def _find_sql_file(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
