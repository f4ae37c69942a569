"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer

ColumnOrName = Column | str
Constant = str | int | Sequence["Constant"]


def to_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions, e.g. ``named_columns(n_rows="count(*)")``."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def literal_column(value: Constant) -> Column:
    """Build a literal column from a string, an integer or nested lists of them, using a single SQL expression."""
    return F.expr(sql_literal(value))


def is_in(name: str, values: Iterable[str]) -> Column:
    """Check whether a string column is in a list of literal values. Always false for an empty list."""
    in_list = ", ".join(map(sql_literal, values))
    return F.expr(f"{quote_identifier(name)} IN ({in_list})" if in_list else "false")


def map_literal_values(name: str, mapping: Mapping[str, Constant]) -> Column:
    """Map the values of a string column using a static mapping. Unmapped values become null."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(value)}"
        for key, value in mapping.items()
    )
    return F.expr(
        f"CASE {quote_identifier(name)} {cases} END"
        if cases
        else "CAST(NULL AS STRING)"
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive top-level expression so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines an expression into every filter on its result, but not through a generator.
    """
    return explode_outer(array(expr))


def sql_literal(value: Constant) -> str:
    """Render a constant as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"array({', '.join(map(sql_literal, value))})"
