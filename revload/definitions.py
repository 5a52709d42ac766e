"""Reference SQL definitions that the tests compare the Spark jobs against.

Each package stores them in its ``sql`` directory. They use the DuckDB dialect, query views named
after the extract tables, and favor clarity over scalability. Two comment directives declare
dependencies on other files::

    -- uses: a, b            includes definitions a and b as CTEs with the same names
    -- replaces t: a         overrides t with definition a, including in the file's dependencies
"""

import re
from collections.abc import Collection
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPLACES_PATTERN = re.compile(r"^-- replaces (\w+): (\w+)$", re.MULTILINE)


def load_definition(name: str, overridden_names: Collection[str] = ()) -> str:
    """Return ``<name>.sql`` as a single statement, with its dependencies inlined as CTEs."""
    query = _read_sql_file(name)
    overrides = {
        table: load_definition(dependency)
        for table, dependency in _REPLACES_PATTERN.findall(query)
    }
    overridden_names = {*overridden_names, *overrides}
    dependencies = {
        dependency: load_definition(dependency, overridden_names)
        for line in _USES_PATTERN.findall(query)
        for dependency in line.split(", ")
        if dependency not in overridden_names
    }
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in (overrides | dependencies).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n" if ctes else query


def _read_sql_file(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"there is no SQL definition of {name}")
