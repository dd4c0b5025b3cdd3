"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

The SQL is deliberately naive: whole-track windows, no slicing, no duplicate collapsing. Each
``.sql`` file is one SELECT that may reference input tables and other files by name. The directive
``-- using a = b`` overrides ``a`` with the file ``b`` throughout a statement, and the macro
``km(lat1, lon1, lat2, lon2)`` expands to the great-circle distance.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- using (\w+) = (\w+)$", re.MULTILINE)
_KM_MACRO_PATTERN = re.compile(r"\bkm\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)")
_GREAT_CIRCLE_SQL = (
    r"(12742 * asin(sqrt(pow(sin((radians(\3) - radians(\1)) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin((radians(\4) - radians(\2)) / 2), 2))))"
)


def is_defined(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build one statement from ``<name>.sql``, with its transitive dependencies as CTEs."""
    overrides = dict(_TABLE_OVERRIDE_PATTERN.findall(_load_sql(name)))
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for source in _TABLE_REFERENCE_PATTERN.findall(sql):
            if source not in ctes and is_defined(source):
                definition = _load_sql(overrides.get(source, source))
                add_dependencies(definition)
                ctes[source] = f"{source} AS MATERIALIZED (\n{definition})"

    add_dependencies(_load_sql(name))
    with_clause = "WITH " + ",\n".join(ctes.values()) if ctes else ""
    return f"{with_clause}\nSELECT * FROM (\n{_load_sql(name)})"


def _load_sql(name: str) -> str:
    return _KM_MACRO_PATTERN.sub(
        _GREAT_CIRCLE_SQL, files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
