"""Helpers for validating columns, unioning DataFrames and exploding delimited values."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from omicweave.functions.expressions import quote_identifier
from omicweave.functions.text import split_list


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = columns


def require_columns(
    available: Collection[str], required: Iterable[str], source: str
) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists every missing column."""
    if missing := [name for name in required if name not in available]:
        raise MissingColumnsError(source, missing)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames like ``union_all``, casting columns with conflicting types to string."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            types_by_column[name.lower()].add(dtype)

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicting = [
            name for name in df.columns if len(types_by_column[name.lower()]) > 1
        ]
        return df.withColumns(
            {name: col(quote_identifier(name)).cast("string") for name in conflicting}
        )

    return union_all(map(cast_conflicting_columns, dfs))


def explode_delimited(df: DataFrame, column: str, separator: str = ";") -> DataFrame:
    """Explode a delimited column into one row per ``token``, with its zero-based ``token_position``.

    Empty and duplicate tokens are kept; a missing value produces no rows.
    """
    tokens = posexplode(split_list(quote_identifier(column), separator)).alias(
        "token_position", "token"
    )
    return df.select(
        *(quote_identifier(name) for name in df.columns if name != column), tokens
    )
