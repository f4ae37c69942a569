"""Skew-tolerant joins that stay parallel in the presence of hot keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit

from omicweave.functions.expressions import named_columns, quote_identifier
from omicweave.session import SHUFFLE_PARTITIONS, IntSetting
from omicweave.sources.scratch import IterationState

MAX_BROADCAST_BYTES = IntSetting("spark.omicweave.maxBroadcastBytes", 32 * 1024 * 1024)
JOIN_TILE_ROWS = IntSetting("spark.omicweave.joinTileRows", 100_000)
_TILES_PER_TASK = 16
_MAX_HOT_KEYS = 100_000
_TEXT_TYPES = ("string", "binary")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that splits the rows of a hot key across tasks.

    Adaptive query execution (AQE) measures both sides, then broadcasts a small side or splits skewed
    partitions. However, it only splits when both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. The most common pattern, joining to an aggregate on the same key, does
    not qualify and leaves the hot key in one task. This join therefore also compares a salted hash of the key,
    giving it a partitioning that no upstream or downstream operator shares.

    Use a plain join when the key is unique on both sides, and ``many_to_many_skew_join`` when it repeats on both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_other_{key}" for key in keys}
    left_keys = list(map(quote_identifier, keys))
    right_keys = list(map(quote_identifier, right_aliases.values()))
    salt = zlib.crc32(repr([left.columns, right.columns, how]).encode())
    casts = get_join_key_casts(left, right, keys)
    hashes = [
        f"xxhash64({salt}, {', '.join(map(str.format, casts, names))})"
        for names in (left_keys, right_keys)
    ]
    condition = expr(
        " AND ".join(
            f"{lhs} = {rhs}" for lhs, rhs in [hashes, *zip(left_keys, right_keys)]
        )
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    excluded_cols = (
        left_keys if how.endswith(("semi", "anti")) else left_keys + right_keys
    )
    return joined.selectExpr(*left_keys, f"* EXCEPT ({', '.join(excluded_cols)})")


def many_to_many_skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform an inner equi-join on keys that repeat on both sides, spreading each hot key's output across tasks.

    AQE detects skew by input size, so it misses keys whose few input rows produce many output rows. This join first
    counts the output rows per key. A hot key's rows are hashed into blocks on each side, and each pair of blocks is
    joined as a separate tile. Only the largest keys need tiling: any other key is a small fraction of one task's rows.
    """
    spark = left.sparkSession
    keys = [on] if isinstance(on, str) else list(on)
    n_tasks = max(SHUFFLE_PARTITIONS.get(spark), 1)
    max_tiles = min(_TILES_PER_TASK * n_tasks, _MAX_HOT_KEYS)
    tagged_keys = [
        side.select(*map(quote_identifier, keys), lit(n).alias("_side"))
        for n, side in enumerate([left, right])
    ]
    n_tiles = (
        f"least(ceil(_n_left * _n_right / {JOIN_TILE_ROWS.get(spark)}), {max_tiles})"
    )
    hot_keys = broadcast(
        DataFrame.union(*tagged_keys)
        .groupBy(*map(quote_identifier, keys))
        .agg(
            *named_columns(
                _n_left="double(count_if(_side = 0))",
                _n_right="double(count_if(_side = 1))",
            )
        )
        .filter(f"{n_tiles} > 1")
        .orderBy(expr("_n_left * _n_right").desc(), *map(quote_identifier, keys))
        .limit(max_tiles)
        .selectExpr(
            "*",
            f"least(ceil(sqrt({n_tiles} * _n_left / _n_right)), {n_tiles}) AS _n_down",
        )
        .selectExpr(
            *map(quote_identifier, keys),
            "_n_down",
            f"ceil({n_tiles} / _n_down) AS _n_across",
        )
    )

    def assign_tiles(
        side: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_cols = named_columns(
            **{
                f"_{hashed_axis}": f"coalesce(pmod(xxhash64({', '.join(map(quote_identifier, side.columns))}), _n_{hashed_axis}), 0)",
                f"_{replicated_axis}": f"explode(sequence(0, coalesce(_n_{replicated_axis}, 1) - 1))",
            }
        )
        salted = side.join(hot_keys, keys, "left").select(
            *map(quote_identifier, side.columns), *tile_cols
        )
        return salted.repartition(
            n_tasks, *map(quote_identifier, keys), "_down", "_across"
        )

    joined = assign_tiles(left, "down", "across").join(
        assign_tiles(right, "across", "down"), [*keys, "_down", "_across"]
    )
    return joined.drop("_down", "_across")


def skew_join_condition(left: str, right: str) -> Column:
    """Build a join condition as a lightweight ``skew_join`` alternative for loops that alternate joins and aggregates.

    Both columns are wrapped in an identity expression, so the join never shares an aggregate's partitioning.
    """
    return expr(
        f"least({quote_identifier(left)}, NULL) = least({quote_identifier(right)}, NULL)"
    )


def materialize_join_side(
    df: DataFrame, state: IterationState | None = None
) -> DataFrame:
    """Materialize a flat DataFrame and add a join hint based on its measured size.

    It is broadcast if small; otherwise both sides are shuffled. Use this where the optimizer's size estimates
    are unreliable: around exploded arrays, whose row growth it ignores, and inside loops. If ``state`` is given,
    the DataFrame replaces that state's previous version on disk.
    """
    materialized, metrics = (state or IterationState()).advance(
        df, n_bytes=total_bytes_expr(df)
    )
    return hint_join_by_size(materialized, metrics["n_bytes"])


def total_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the in-memory size of a flat DataFrame in a join."""
    if nested_cols := [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct", "variant"))
    ]:
        raise ValueError(
            f"Only flat columns can be measured, not: {', '.join(nested_cols)}"
        )
    length_exprs = [
        f"coalesce(octet_length({quote_identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in _TEXT_TYPES
    ]
    return f"coalesce(sum({' + '.join([f'{8 * (len(df.columns) + 1)}L', *length_exprs])}), 0)"


def hint_join_by_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``n_bytes`` is within the broadcast threshold, and a sort-merge join otherwise."""
    return df.hint(
        "broadcast" if n_bytes <= MAX_BROADCAST_BYTES.get(df.sparkSession) else "merge"
    )


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``lookup_df`` has a row with the same join key."""
    lookup_keys = lookup_df.select(on).distinct().withColumn(flag_col, lit(True))
    return skew_join(df, lookup_keys, on, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def get_join_key_casts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return a SQL cast template per join key, so that equal numbers of different types hash identically."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(
        key in left_types and left_types[key] == right_types.get(key) for key in keys
    ):
        return ["{}"] * len(keys)
    unioned_keys = left.select(*map(quote_identifier, keys)).union(
        right.select(*map(quote_identifier, keys))
    )
    return [f"CAST({{}} AS {dtype})" for _, dtype in unioned_keys.dtypes]
