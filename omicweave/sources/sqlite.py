"""Parallel reader for SQLite tables, partitioned by ``rowid`` range.

Projections and filters are passed to the reader explicitly rather than pushed down from the query plan. A Python data
source would get them through ``pushFilters``, but Spark 4.1 reuses one query's pushed filters for later queries on the
same DataFrame, which drops rows.
"""

import sqlite3
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle by value so executors can run this module's tasks without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 32 * 1024 * 1024
_ROWS_PER_BATCH = 20_000


class _RowidRange(NamedTuple):
    """The input partition of one task: an inclusive rowid range in a file, with the table's column types."""

    uri: str
    types: dict[str, pa.DataType]
    first: int
    last: int


_RangeTask = Callable[[sqlite3.Connection, _RowidRange], Iterator[list[tuple]]]


def read_sqlite(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    *,
    columns: Sequence[str] | None = None,
    where: str = "1",
    parameters: Sequence[object] = (),
    as_text: Collection[str] = (),
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read a table from one or more SQLite files, which must be mounted at the same paths on every executor.

    The schema is merged across the files. A column missing from a file is null for that file's rows, or raises an
    error if it is listed in ``columns``. SQLite is dynamically typed, so a value that doesn't match its column's
    declared numeric type is read as null, unless the column is listed in ``as_text``. Columns with no declared type,
    or with conflicting types across files, are read as strings.

    The ``where`` predicate is pushed down to SQLite, with ``parameters`` bound to its ``?`` placeholders. Large files
    are split into ranges with roughly equal row counts, even if their rowids are skewed.
    """
    paths = [paths] if isinstance(paths, str) else paths
    ranges = [
        part
        for path in paths
        for part in _plan_ranges(path, table, columns or (), bytes_per_task)
    ]
    if not ranges:
        raise ValueError("No SQLite file was given")
    types = {}
    for name, dtype in (column for part in ranges for column in part.types.items()):
        types[name] = (
            dtype
            if types.get(name, dtype) == dtype and name not in as_text
            else pa.string()
        )
    schema = pa.schema((name, types[name]) for name in columns or types)
    if len(ranges) > len(paths):
        ranges = _rebalance_ranges(spark, ranges, table)
    return _map_ranges(
        spark,
        ranges,
        partial(_read_range, table, where, tuple(parameters), schema),
        schema,
    )


def _plan_ranges(
    path: str, table: str, required_columns: Sequence[str], bytes_per_task: int
) -> list[_RowidRange]:
    uri = Path(path).resolve(strict=True).as_uri() + "?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        declared_types = dict(
            conn.execute("SELECT name, type FROM pragma_table_info(?)", (table,))
        )
        if not declared_types:
            raise ValueError(f"{path} has no table {table}")
        (min_rowid,) = conn.execute(
            f"SELECT coalesce(min(rowid), 0) FROM {_quote_identifier(table)}"
        ).fetchone()
        (max_rowid,) = conn.execute(
            f"SELECT coalesce(max(rowid), 0) FROM {_quote_identifier(table)}"
        ).fetchone()
    if missing_columns := [
        name for name in required_columns if name not in declared_types
    ]:
        raise ValueError(
            f"{table} in {path} lacks required columns: {', '.join(missing_columns)}"
        )
    types = {
        name: _to_arrow_type(declared_type)
        for name, declared_type in declared_types.items()
    }
    n_tasks = 1 + Path(path).stat().st_size // bytes_per_task
    bounds = [
        min_rowid + (max_rowid - min_rowid + 1) * i // n_tasks
        for i in range(n_tasks + 1)
    ]
    return [
        _RowidRange(uri, types, start, end - 1)
        for start, end in pairwise(bounds)
        if start < end
    ]


def _rebalance_ranges(
    spark: SparkSession, ranges: Sequence[_RowidRange], table: str
) -> list[_RowidRange]:
    """Count the rows in equal-width ranges and split skewed ones at their quantiles. Both scans run on executors."""
    result_schema = pa.schema([("numbers", pa.list_(pa.int64()))])
    counts = [
        n_rows
        for ((n_rows,),) in _map_ranges(
            spark, ranges, partial(_count_rows, table), result_schema
        ).collect()
    ]
    counts_by_uri = defaultdict(list)
    for part, n_rows in zip(ranges, counts):
        counts_by_uri[part.uri].append(n_rows)
    target_sizes = {
        uri: 1 + sum(file_counts) // len(file_counts)
        for uri, file_counts in counts_by_uri.items()
    }
    skewed_indices = [
        i for i, part in enumerate(ranges) if counts[i] > 2 * target_sizes[part.uri]
    ]
    quantiles = _map_ranges(
        spark,
        [ranges[i] for i in skewed_indices],
        partial(_compute_rowid_quantiles, table, target_sizes),
        result_schema,
    ).collect()
    split_points = {i: rowids for i, (rowids,) in zip(skewed_indices, quantiles)}
    return [
        part._replace(first=start, last=end - 1)
        for i, part in enumerate(ranges)
        for start, end in pairwise(
            [part.first, *split_points.get(i, ()), part.last + 1] if counts[i] else []
        )
    ]


def _map_ranges(
    spark: SparkSession,
    ranges: Sequence[_RowidRange],
    task: _RangeTask,
    schema: pa.Schema,
) -> DataFrame:
    def process_partition(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in (
            ranges[i] for batch in index_batches for i in batch[0].to_pylist()
        ):
            with closing(sqlite3.connect(part.uri, uri=True)) as conn:
                yield from (
                    pa.record_batch(list(zip(*rows)), schema=schema)
                    for rows in task(conn, part)
                )

    return spark.range(0, len(ranges), 1, max(len(ranges), 1)).mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def _read_range(
    table: str,
    where: str,
    parameters: tuple,
    schema: pa.Schema,
    conn: sqlite3.Connection,
    part: _RowidRange,
) -> Iterator[list[tuple]]:
    select_list = ", ".join(
        _cast_column_sql(field) if field.name in part.types else "NULL"
        for field in schema
    )
    query = f"SELECT {select_list} FROM {_quote_identifier(table)} WHERE rowid BETWEEN ? AND ? AND ({where})"
    cursor = conn.execute(query, (part.first, part.last, *parameters))
    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
        yield rows


def _count_rows(
    table: str, conn: sqlite3.Connection, part: _RowidRange
) -> Iterator[list[tuple]]:
    query = (
        f"SELECT count(*) FROM {_quote_identifier(table)} WHERE rowid BETWEEN ? AND ?"
    )
    yield [(conn.execute(query, (part.first, part.last)).fetchone(),)]


def _compute_rowid_quantiles(
    table: str,
    target_sizes: dict[str, int],
    conn: sqlite3.Connection,
    part: _RowidRange,
) -> Iterator[list[tuple]]:
    query = f"SELECT rowid FROM {_quote_identifier(table)} WHERE rowid BETWEEN ? AND ? ORDER BY rowid LIMIT 1 OFFSET ?"
    bounds = [part.first]
    while next_bound := conn.execute(
        query, (bounds[-1], part.last, target_sizes[part.uri])
    ).fetchone():
        bounds += next_bound
    yield [(bounds[1:],)]


def _to_arrow_type(declared_type: str) -> pa.DataType:
    declared_type = declared_type.upper()
    if "INT" in declared_type:
        return pa.int64()
    if any(
        keyword in declared_type
        for keyword in ("REAL", "FLOA", "DOUB", "NUMERIC", "DECIMAL")
    ):
        return pa.float64()
    return pa.binary() if "BLOB" in declared_type else pa.string()


def _cast_column_sql(field: pa.Field) -> str:
    name = _quote_identifier(field.name)
    if field.type == pa.int64():
        return f"CASE WHEN typeof({name}) = 'integer' THEN {name} END"
    if field.type == pa.float64():
        return f"CASE WHEN typeof({name}) IN ('integer', 'real') THEN CAST({name} AS REAL) END"
    return f"CAST({name} AS {'BLOB' if field.type == pa.binary() else 'TEXT'})"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
