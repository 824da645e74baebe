"""Independent reference implementations of the queries in plain DuckDB SQL.

The `.sql` files next to the code define each query's expected result over the tables in a data
directory, favouring clarity over scalability. The tests compare the two implementations. A file
declares its dependencies on other files with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a reference SQL file with this name exists."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build the named SQL statement, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
