"""Separate independent groups that fit in a single task from oversized ones."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import skew_join
from omicweave.session import IntSetting
from omicweave.sources.scratch import materialize_observed

MAX_PART_SIZE = IntSetting("spark.omicweave.maxPartSize", 500_000)


def split_by_size(
    df: DataFrame, group_col: str, size_expr: str = "count(*)"
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (small groups, large groups). The second item is None if no group is large.

    A group is the rows sharing a non-null value of ``group_col``. It is small if the SQL aggregate
    ``size_expr`` is at most ``MAX_PART_SIZE``, so grouping the first result is safe even on skewed data.
    """
    group_sizes = df.groupBy(group_col).agg(*named_columns(part_size=size_expr))
    max_size = MAX_PART_SIZE.get(df.sparkSession)
    large_groups, metrics = materialize_observed(
        group_sizes.filter(f"part_size > {max_size}"), n_parts="count(*)"
    )
    if not metrics["n_parts"]:
        return df, None
    return skew_join(df, large_groups, group_col, "left_anti"), skew_join(
        df, large_groups, group_col, "left_semi"
    )
