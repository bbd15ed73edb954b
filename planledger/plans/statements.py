"""Reference queries in DuckDB SQL that verify job results without sharing code with the jobs.

A file may start with a line such as ``-- uses: live_values, changes`` to select from other files.
``${name}`` expands to a full statement, so that it can run against tables that the file redefines.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Build a self-contained query over the tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(
            cte_name, re.sub(r"\$\{(\w+)}", lambda match: statement(match[1]), sql)
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
