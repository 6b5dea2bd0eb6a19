"""Reference DuckDB SQL that defines each job's expected output. The tests compare the jobs against it.

Each definition is stored in `sql/<name>.sql` next to its job. It can reference the source tables by name,
as well as other definitions declared as dependencies on a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """Return the definition of `name` as a single statement that depends only on the source tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for line in _USES_PATTERN.findall(query):
            for name in line.split(", "):
                definition = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                dependencies.setdefault(name, definition)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
