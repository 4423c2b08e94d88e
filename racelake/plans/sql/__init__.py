"""DuckDB SQL reference implementations of the queries, used to cross-check results in tests.

``<query>.sql`` returns the expected rows for the query of that name, reading from views named after the
input tables. Shared definitions, such as a download's pagination chain, live in ``terms/``. A file declares
its dependencies on its first line, ``-- uses: a, b``, and they are included as common table expressions.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_DIRECTIVE = "-- uses:"


def _resolve_dependencies(file: Traversable, ctes: dict[str, str]) -> str:
    """Return the file's SQL, after adding the CTEs it needs to ``ctes`` in dependency order."""
    text = file.read_text(encoding="utf-8")
    first_line, _, rest = text.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return text
    for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
        if name not in ctes:
            ctes[name] = _resolve_dependencies(
                files(__name__) / "terms" / f"{name}.sql", ctes
            )
    return rest


def sql_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    statements = {}
    for file in sorted(files(__name__).iterdir(), key=lambda entry: entry.name):
        if file.name.endswith(".sql"):
            ctes: dict[str, str] = {}
            body = _resolve_dependencies(file, ctes)
            definitions = ",\n".join(
                f"{name} AS (\n{sql})" for name, sql in ctes.items()
            )
            statement = (
                f"WITH RECURSIVE {definitions}\nSELECT * FROM (\n{body})"
                if ctes
                else body
            )
            statements[file.name.removesuffix(".sql")] = statement
    return statements
