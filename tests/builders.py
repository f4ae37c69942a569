"""Helpers for building small test inputs."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.model import ImportView


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def make_reaction_import_view(
    spark: SparkSession, nodes: Iterable[tuple], edges: Iterable[tuple]
) -> ImportView:
    """Build a view of (load, file, key) nodes and (load, file, source, target, role) edges with sequential row IDs."""
    node_rows = [
        (file, key, load, row_id) for row_id, (load, file, key) in enumerate(nodes)
    ]
    edge_rows = [
        (file, src, dst, load, row_id, role)
        for row_id, (load, file, src, dst, role) in enumerate(edges)
    ]
    return ImportView(
        REACTION_GRAPH,
        frame(spark, REACTION_GRAPH.node_layout(typed=False), node_rows),
        frame(spark, REACTION_GRAPH.edge_layout(typed=False), edge_rows),
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
