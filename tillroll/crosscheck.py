"""Independent DuckDB reference SQL for validating query results.

Each deterministic query has its reference SQL in `sql/<query name>.sql` in its package. The other
files there define the exact values or rows used to evaluate an estimate or a model.
Besides the stored tables, a statement may read the parsed relations defined in `sources/sql`.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_RELATIONS = (
    "csv_fields",
    "amount_readings",
    "chip_readings",
    "csv_lines",
    "txns",
    "corrected",
)


def crosscheck_sql(query: Callable, name: str = "") -> str | None:
    """Return the reference SQL for `query`, or for `name` in the same package; None if missing."""
    package = query.__module__.rpartition(".")[0]
    if (
        package
        and (sql_file := _get_sql_file(package, name or query.__name__)).is_file()
    ):
        return with_relations(sql_file.read_text("utf-8"))
    return None


def with_relations(statement: str) -> str:
    """Wrap `statement` in a query that defines the parsed relations as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_get_sql_file('tillroll.sources', name).read_text('utf-8')})"
        for name in _RELATIONS
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
