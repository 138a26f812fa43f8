"""Reference definitions of job results in DuckDB SQL, assuming the default settings.

The queries favor clarity over scalability, and the tests validate the Spark jobs against them.
A file can declare dependencies on other files with a `-- uses: first, second` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tickmend.jobs") / "sql"


def _steps(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, keyed by name in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: sql}


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def read_sql_definition(name: str) -> str:
    """Return a self-contained query over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
