"""Deduplication, anti-joins and inserts for tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from omicweave.functions.expressions import quote_identifier
from omicweave.operators.sieve import KeySieve


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the ``columns`` (default: all) of each key's first row, including nulls.

    ``order_by`` is a non-null SQL expression; the row with the minimum value is kept. Rows are partially
    aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    if not columns:
        return df.select(*keys).distinct()
    first_row = expr(
        f"min_by(struct({', '.join(map(quote_identifier, columns))}), {order_by}) AS _first"
    )
    return df.groupBy(*keys).agg(first_row).selectExpr(*keys, "_first.*")


def anti_join(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``. Keys must be unique in both DataFrames."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def prefiltered_anti_join(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``anti_join``, but the shuffle size scales with ``incoming`` regardless of the size of ``existing``.

    The incoming rows are materialized, and their keys are used to prefilter the existing keys before the exact join.
    """
    incoming, key_filter = KeySieve.over(incoming, keys)
    return anti_join(incoming, key_filter.narrow(existing.select(*keys)), keys)


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the incoming rows with new keys to ``existing``, whose rows are neither modified nor shuffled."""
    return existing.unionByName(prefiltered_anti_join(incoming, existing, keys))
