"""SQL expression builders for row-wise aggregates over sample columns. Aggregates ignore nulls.

Terms are expanded inline so they stay in codegen; higher-order array functions would be interpreted per value.
"""

from collections.abc import Iterable

from omicweave.functions.expressions import quote_identifier


def valid_intensity(column: str) -> str:
    """Return SQL for the column's intensity if it is finite and positive, otherwise null."""
    quoted = quote_identifier(column)
    return f"IF({quoted} > 0 AND {quoted} < double('inf'), {quoted}, NULL)"


def array_of(values: Iterable[str]) -> str:
    """Return SQL for an array of the values as doubles, including nulls."""
    return f"CAST(array({', '.join(values)}) AS ARRAY<DOUBLE>)"


def count_of(values: Iterable[str]) -> str:
    """Return SQL for the number of non-null values."""
    return (
        "("
        + " + ".join(["0", *(f"int({value} IS NOT NULL)" for value in values)])
        + ")"
    )


def sum_of(values: Iterable[str]) -> str:
    """Return SQL for the sum of the non-null values, or 0 if there are none."""
    return (
        "(" + " + ".join(["0D", *(f"coalesce({value}, 0D)" for value in values)]) + ")"
    )


def mean_of(values: list[str]) -> str:
    """Return SQL for the mean of the non-null values, or null if there are none."""
    return f"try_divide({sum_of(values)}, {count_of(values)})"


def min_of(values: Iterable[str]) -> str:
    """Return SQL for the minimum of the non-null values, or null if there are none."""
    return f"array_min({array_of(values)})"


def max_of(values: Iterable[str]) -> str:
    """Return SQL for the maximum of the non-null values, or null if there are none."""
    return f"array_max({array_of(values)})"
