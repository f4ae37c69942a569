"""Read and write import folders: one ``<file_name>.csv`` with a header per table, as a file or part-file directory."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from omicweave.functions.expressions import (
    map_literal_values,
    named_columns,
    quote_identifier,
)
from omicweave.graph.merge import filter_by_tables
from omicweave.graph.schema import GraphSchema, TableSpec
from omicweave.graph.store import GraphStore, Load
from omicweave.operators.reshape import require_columns
from omicweave.session import IntSetting, run_concurrently
from omicweave.sources import filesystem
from omicweave.sources.csv_files import write_csv
from omicweave.sources.csv_records import CsvRecords

IMPORT_TASK_BYTES = IntSetting("spark.omicweave.importTaskBytes", 64 * 1024 * 1024)

# Per-row sort memory on top of the text and column slots: the file name, the row order and the sorter's bookkeeping.
_ROW_OVERHEAD_BYTES = 96
_LINES_PER_CHUNK = 64


def load_import_folder(
    spark: SparkSession,
    schema: GraphSchema,
    import_folder: str,
    store_folder: str,
    *,
    strict: bool = False,
) -> Load:
    """Merge all CSV files of a graph into a store. Reloading the same files is idempotent."""
    node_rows, edge_rows = read_import_folder(spark, schema, import_folder)
    return GraphStore(spark, store_folder).merge(
        schema, node_rows, edge_rows, order="file_order", strict=strict
    )


def read_import_folder(
    spark: SparkSession, schema: GraphSchema, folder: str
) -> tuple[DataFrame, DataFrame | None]:
    """Read a folder into one node and one edge DataFrame, each with string values and a ``file_order`` column.

    Columns are matched by import header, falling back to their name in the graph schema. Property columns are optional,
    but key columns are required. The edge DataFrame is None if the schema has no edge tables.
    """
    table_groups = [tables for tables in (schema.nodes, schema.edges) if tables]
    node_rows, *edge_rows = run_concurrently(
        spark, [partial(_read_tables, spark, tables, folder) for tables in table_groups]
    )
    return node_rows, edge_rows[0] if edge_rows else None


def table_name_expr(spark: SparkSession, folder: str) -> str:
    """Return SQL that extracts the table name from ``file_path``: the segment below ``folder``, without ``.csv``."""
    path_segment = f"split(regexp_replace(file_path, '^[^/]*(//[^/]*)?/', ''), '/')[{filesystem.depth(spark, folder)}]"
    return f"regexp_replace(url_decode(replace({path_segment}, '+', '%2B')), '[.]csv$', '')"


def write_import_folder(
    schema: GraphSchema,
    node_rows: DataFrame,
    edge_rows: DataFrame,
    folder: str,
    *,
    replace: bool = False,
) -> None:
    """Write node and edge rows as one import CSV per table. Empty tables produce a header-only file.

    Each DataFrame is scanned once per table, so materialize it first. Fails if a file exists, unless ``replace`` is set.
    """

    def write_table(rows: DataFrame, spec: TableSpec) -> None:
        headers = {column: aliases[0] for column, aliases in spec.key_columns.items()}
        headers |= {prop.name: prop.header for prop in spec.properties}
        select_exprs = [
            f"{name} AS {quote_identifier(header)}" for name, header in headers.items()
        ]
        write_csv(
            filter_by_tables(rows, [spec]).selectExpr(*select_exprs),
            f"{folder}/{spec.file_name}.csv",
            replace=replace,
        )

    write_jobs = [partial(write_table, node_rows, spec) for spec in schema.nodes]
    write_jobs += [partial(write_table, edge_rows, spec) for spec in schema.edges]
    run_concurrently(node_rows.sparkSession, write_jobs)


def _read_tables(
    spark: SparkSession, tables: Sequence[TableSpec], folder: str
) -> DataFrame:
    """Read all tables in a single scan, resolving column positions from each file's own header."""
    paths = {spec.file_name: f"{folder}/{spec.file_name}.csv" for spec in tables}
    records = CsvRecords(spark, list(paths.values()), table_name_expr(spark, folder))
    records.require_closed_quotes()
    positions = defaultdict(dict)
    for spec in tables:
        file_headers = (
            records.headers[spec.file_name].names
            if spec.file_name in records.headers
            else []
        )
        header_aliases = spec.key_columns | {
            prop.name: (prop.header,) for prop in spec.properties
        }
        resolved_headers = {
            column: next(
                (header for header in (*aliases, column) if header in file_headers),
                aliases[0],
            )
            for column, aliases in header_aliases.items()
        }
        require_columns(
            file_headers,
            [resolved_headers[column] for column in spec.key_columns],
            paths[spec.file_name],
        )
        for column, header in resolved_headers.items():
            if header in file_headers:
                positions[column][spec.file_name] = file_headers.index(header)
    position_cols = {
        f"_{column}": map_literal_values("table_name", by_table)
        for column, by_table in positions.items()
    }
    columns = [records.cell(col(f"_{column}")).alias(column) for column in positions]
    rows = (
        records.numbered_rows()
        .withColumns(position_cols)
        .select(*named_columns(file_name="table_name"), "file_order", *columns)
    )
    return _repartition_by_size(
        rows,
        records.n_bytes + records.n_lines * (_ROW_OVERHEAD_BYTES + 8 * len(columns)),
    )


def _repartition_by_size(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition a large import by its estimated in-memory size, since a merge first sorts each partition.

    Input splits are based on file size, but a short line expands to many times its size as a row. Partitioning by
    ``file_order`` rather than by key avoids skew from hot keys.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(n_bytes / IMPORT_TASK_BYTES.get(spark))
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(n_partitions, expr(f"file_order DIV {_LINES_PER_CHUNK}"))
