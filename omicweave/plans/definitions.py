"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

These statements define the expected results and are not optimized. The tests validate the Spark jobs against them.
"""

from importlib import resources
from types import ModuleType


def load_sql_definition(module: ModuleType, name: str) -> str:
    """Load ``sql/<name>.sql`` from the module's package and prepend the shared subqueries it may use."""
    shared_sql = (
        resources.files(__package__).joinpath("shared.sql").read_text(encoding="utf-8")
    )
    query_sql = (
        resources.files(module.__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"
