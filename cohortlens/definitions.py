"""Reference SQL definitions of the job results.

The statements in ``plans/sql`` and ``streaming/sql`` are written for clarity, not for speed. They run
in DuckDB over views named after the input tables, and the tests compare job output against them. A
statement named after a job defines its result; the others are shared steps or baselines for estimates.
A ``-- uses: a, b`` line declares dependencies on other statements, which become CTEs of the same name.
"""

import re
from functools import cache
from importlib import resources

_SQL_FOLDERS = ("plans", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    package = resources.files("cohortlens")
    files = (
        file for folder in _SQL_FOLDERS for file in (package / folder / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def load_sql_definition(name: str) -> str:
    """Return a self-contained query for a statement, with its dependencies prepended as CTEs."""
    sql_by_name = statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
