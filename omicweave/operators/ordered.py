"""Running totals, row numbers and ranks over groups of any size.

A plain window function sorts each group in a single task. Here the rows are range-partitioned by
the sort order into slices of about equal size. The window is evaluated within each slice, then
merged with the aggregates of the group's other slices, taken from a table with one row per slice.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, from_json, lit, struct
from pyspark.sql.types import ArrayType

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import skew_join
from omicweave.session import SHUFFLE_PARTITIONS, IntSetting
from omicweave.sources.scratch import materialize_observed

MIN_SLICE_ROWS = IntSetting("spark.omicweave.minSliceRows", 100_000)
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


class WindowAggregate(NamedTuple):
    """An aggregate of an SQL expression over a window frame within the current row's group."""

    function: Literal["sum", "min", "max"]
    value: str
    span: Literal["up_to_row", "from_row", "whole_group"] = "up_to_row"


@dataclass(frozen=True)
class SlicedGroups:
    """Ordered groups, range-partitioned into slices. Create with ``of``, call ``with_totals``, then ``rows``."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_cut_group: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SlicedGroups":
        """Group by the ``keys`` columns and sort ascending by the ``order_by`` columns.

        Rows that tie on every sort column can't be split across slices, so end ``order_by`` with a unique column.
        """
        spark = df.sparkSession
        df, metrics = materialize_observed(df, n_rows="count(*)")
        df = df.selectExpr(
            "*", f"xxhash64({', '.join(['0', *keys])}) AS _hash", "0 AS _slice"
        )
        n_slices = min(
            metrics["n_rows"] // MIN_SLICE_ROWS.get(spark),
            _SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark),
            MAX_SLICES,
        )
        if n_slices < 2:
            return cls(df, ["_hash", *keys], order_by)

        with_sort_key = df.selectExpr(
            "*", f"struct(_hash, {', '.join(order_by)}) AS _point"
        )
        boundaries = _sample_range_boundaries(
            with_sort_key, metrics["n_rows"], n_slices
        )
        if not boundaries:
            return cls(df, ["_hash", *keys], order_by)
        in_split_group = f"_hash IN ({', '.join(sorted({str(boundary['_hash']) for boundary in boundaries}))})"
        return cls(
            _assign_slices(with_sort_key, boundaries, in_split_group),
            ["_hash", *keys],
            order_by,
            in_split_group,
        )

    def with_totals(self, **totals: WindowAggregate) -> "SlicedGroups":
        """Add one column per aggregate. Later calls can reference earlier aggregates and reuse their shuffle."""
        within_slice = {
            name: _window_expr(agg, [*self.keys, "_slice"], self.order)
            for name, agg in totals.items()
        }
        df = self.frame.select("*", *named_columns(**within_slice))
        if self.in_cut_group is None:
            return replace(self, frame=df)

        # Only groups that contain a boundary span several slices, so this has at most 2 * MAX_SLICES rows.
        carry_over = broadcast(self._from_other_slices(totals))
        merged = {
            name: expr(_merge_aggregate_expr(agg, name, f"_carried.{name}"))
            for name, agg in totals.items()
        }
        df = df.join(carry_over, expr(f"{self._slice_key} = _key"), "left").withColumns(
            merged
        )
        return replace(self, frame=df.drop("_key", "_carried"))

    def rows(self) -> DataFrame:
        """Return the rows with their aggregates, dropping the helper columns."""
        return self.frame.drop("_hash", "_slice")

    @property
    def _slice_key(self) -> str:
        return f"struct({', '.join(self.keys)}, _slice)"

    def _from_other_slices(self, totals: dict[str, WindowAggregate]) -> DataFrame:
        per_slice = {
            name: f"{agg.function}({agg.value})" for name, agg in totals.items()
        }
        across_slices = {
            name: _window_expr(
                agg._replace(value=name), self.keys, ["_slice"], until="1 PRECEDING"
            )
            for name, agg in totals.items()
        }
        return (
            self.frame.filter(self.in_cut_group)
            .groupBy(*self.keys, "_slice")
            .agg(*named_columns(**per_slice))
            .select(
                *named_columns(_key=self._slice_key),
                struct(*named_columns(**across_slices)).alias("_carried"),
            )
        )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, or across the whole DataFrame if ``keys`` is empty."""
    numbered = (
        SlicedGroups.of(df, keys, order_by)
        .with_totals(**{output_col: WindowAggregate("sum", "1")})
        .rows()
    )
    return numbered.withColumn(output_col, expr(f"{output_col} + {start - 1}"))


def assign_first_seen_ids(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return the distinct values of each group, numbered from 0 in order of first appearance."""
    first_seen = df.groupBy(*keys, value_col).agg(
        F.min(struct(*order_by)).alias("_first")
    )
    numbered = add_row_numbers(
        first_seen.select(*keys, value_col, "_first.*"), keys, order_by, output_col
    )
    return numbered.select(*keys, output_col, value_col)


def average_rank(
    df: DataFrame, key: str, value_col: str, output_col: str = "average_rank"
) -> DataFrame:
    """Rank ``value_col`` within ``key``, starting at 1. Tied rows get the mean of their ranks.

    The rank is null if the key or the value is null.
    """
    value_counts = (
        df.dropna(subset=[key, value_col])
        .groupBy(key, value_col)
        .agg(*named_columns(n_tied="count(*)"))
    )
    cumulative = SlicedGroups.of(value_counts, [key], [value_col]).with_totals(
        last_place=WindowAggregate("sum", "n_tied")
    )
    ranks = cumulative.rows().selectExpr(
        key, value_col, f"last_place - (n_tied - 1) / 2 AS {output_col}"
    )
    return skew_join(df, ranks, [key, value_col], "left").select(
        *df.columns, output_col
    )


def _sample_range_boundaries(df: DataFrame, n_rows: int, n_slices: int) -> list[dict]:
    """Return fewer than ``n_slices`` ascending ``_point`` values that split the rows about evenly.

    The boundaries come from a sample of bounded size. They affect only load balance, not the aggregates.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows)
    stride = f"ceil(size(points) / {n_slices})"
    sample = (
        df.select("_point")
        .sample(fraction, seed=0)
        .selectExpr("sort_array(collect_list(_point)) AS points")
    )
    (boundaries_json,) = sample.selectExpr(
        f"to_json(filter(points, (point, n) -> n > 0 AND n % {stride} = 0))"
    ).first()
    return json.loads(boundaries_json)


def _assign_slices(
    df: DataFrame, boundaries: list[dict], in_split_group: str
) -> DataFrame:
    """Set ``_slice`` to the number of boundaries at or before the row, using a binary search in generated code."""
    df = df.withColumn(
        "_cuts",
        from_json(lit(json.dumps(boundaries)), ArrayType(df.schema["_point"].dataType)),
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        is_past_boundary = (
            f"{in_split_group} AND get(_cuts, _slice + {2**bit - 1}) <= _point"
        )
        df = df.withColumn(
            "_slice", expr(f"_slice + IF({is_past_boundary}, {2**bit}, 0)")
        )
    return df.drop("_cuts", "_point")


def _window_expr(
    agg: WindowAggregate,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    until: str = "CURRENT ROW",
) -> str:
    window = f"PARTITION BY {', '.join(partition_by)}"
    if agg.span != "whole_group":
        # Spark recomputes a shrinking window frame for every row, so "from_row" reverses the sort instead.
        direction = "ASC" if agg.span == "up_to_row" else "DESC"
        sort_spec = ", ".join(f"{column} {direction}" for column in order_by)
        window += f" ORDER BY {sort_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {until}"
    return f"{agg.function}({agg.value}) OVER ({window})"


def _merge_aggregate_expr(
    agg: WindowAggregate, within_slice: str, carry_over: str
) -> str:
    if agg.span == "whole_group":
        return f"coalesce({carry_over}, {within_slice})"
    if agg.function == "sum":
        return f"coalesce({within_slice} + {carry_over}, {within_slice}, {carry_over})"
    return f"{'least' if agg.function == 'min' else 'greatest'}({within_slice}, {carry_over})"
