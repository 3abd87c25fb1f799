"""Load the reference DuckDB SQL used to validate query results on small datasets."""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _resolve_shared_ctes(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the CTEs in `shared/` that `sql` references to `ctes`, in dependency order."""
    for file in sorted(
        files(__package__).joinpath("shared").iterdir(), key=lambda file: file.name
    ):
        name = file.name.removesuffix(".sql")
        if name not in ctes and re.search(rf"\b{name}\b", sql):
            body = file.read_text(encoding="utf-8")
            _resolve_shared_ctes(body, ctes)[name] = body
    return ctes


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]).joinpath(f"{query.__name__}.sql")


def has_sql_file(query: Callable) -> bool:
    """Return whether a query has a reference SQL file. Estimates, models and free-form JSON have none."""
    return "." in query.__module__ and _get_sql_file(query).is_file()


def load_sql(query: Callable) -> str:
    """Load a query's reference SQL with its shared CTEs. The SQL expects views named after the input tables."""
    sql = _get_sql_file(query).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_shared_ctes(sql, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
