"""Deduplicate and validate import rows to produce nodes and edges.

Import rows from all files are unioned, with ``file_name`` as the discriminator column, so any number of
tables can be merged in one pass. The same rules apply to every table:

* A node is a distinct non-null key within a file. An edge is a distinct pair of keys within a file
  where both endpoints exist as nodes.
* The first row for a key supplies all properties, including nulls. Later rows are ignored.
* Keys are strings and must match exactly: ``17`` does not equal ``17.0``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from omicweave.functions.expressions import map_literal_values, is_in
from omicweave.functions.numbers import parse_double
from omicweave.graph.schema import (
    EDGE_KEY,
    NODE_KEY,
    LINEAGE_COLUMNS,
    EdgeSpec,
    NodeSpec,
    TableSpec,
    collect_properties,
)
from omicweave.operators.joins import flag_matches, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.sieve import KeySieve
from omicweave.sources.scratch import materialize_observed

ENDPOINTS = ("src", "dst")


def filter_by_tables(rows: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return the rows that belong to the given tables."""
    return rows.filter(
        is_in("file_name", dict.fromkeys(spec.file_name for spec in tables))
    )


def merge_nodes(
    rows: DataFrame,
    tables: Sequence[NodeSpec],
    columns: Sequence[str] | None = None,
    order: str = "row_id",
) -> DataFrame:
    """Return one row per node with its key and ``columns`` (all properties by default)."""
    return _keep_first_per_key(
        rows.filter("node_key IS NOT NULL"), tables, NODE_KEY, columns, order
    )


def merge_edges(
    rows: DataFrame,
    tables: Sequence[EdgeSpec],
    nodes: DataFrame,
    columns: Sequence[str] | None = None,
    order: str = "row_id",
) -> DataFrame:
    """Return one row per edge between ``nodes`` with its keys and ``columns`` (all properties by default)."""
    return resolve_endpoints(
        deduplicate_edges(rows, tables, columns, order), tables, nodes
    )


def deduplicate_edges(
    rows: DataFrame,
    tables: Sequence[EdgeSpec],
    columns: Sequence[str] | None = None,
    order: str = "row_id",
) -> DataFrame:
    """Deduplicate edge rows like ``merge_edges``, without checking that their endpoints exist."""
    return _keep_first_per_key(
        rows.filter("src_key IS NOT NULL AND dst_key IS NOT NULL"),
        tables,
        EDGE_KEY,
        columns,
        order,
    )


def resolve_endpoints(
    rows: DataFrame,
    tables: Sequence[EdgeSpec],
    nodes: DataFrame,
    ends: Sequence[str] = ENDPOINTS,
) -> DataFrame:
    """Return the rows of the given edge tables whose ``ends`` exist in ``nodes``, which may contain duplicates."""
    resolved = filter_by_tables(rows, tables)
    for endpoint in ends:
        resolved, candidates, join_keys = prepare_endpoint_join(
            resolved, tables, nodes, endpoint
        )
        resolved = skew_join(resolved, candidates.distinct(), join_keys, "left_semi")
    return resolved.selectExpr(*rows.columns)


def resolve_batch_endpoints(
    rows: DataFrame, tables: Sequence[EdgeSpec], nodes: DataFrame
) -> DataFrame:
    """Like ``resolve_endpoints``, but the shuffle size scales with the batch rather than the number of nodes.

    The rows are materialized, and their endpoint keys are used to pre-filter the nodes before the exact joins.
    """
    count_exprs = {
        endpoint: f"approx_count_distinct(xxhash64(file_name, {endpoint}_key), 0.2)"
        for endpoint in ENDPOINTS
    }
    materialized, key_counts = materialize_observed(
        filter_by_tables(rows, tables), **count_exprs
    )
    resolved = materialized
    for endpoint in ENDPOINTS:
        keys = materialized.select(
            map_literal_values("file_name", get_endpoint_files(tables, endpoint)),
            f"{endpoint}_key",
        ).toDF(*NODE_KEY)
        resolved = resolve_endpoints(
            resolved,
            tables,
            KeySieve(keys, key_counts[endpoint]).narrow(nodes),
            [endpoint],
        )
    return resolved


def flag_endpoints(
    rows: DataFrame, tables: Sequence[EdgeSpec], nodes: DataFrame
) -> DataFrame:
    """Return the rows of the given edge tables with added ``src_found`` and ``dst_found`` flags."""
    flagged = filter_by_tables(rows, tables)
    for endpoint in ENDPOINTS:
        flagged, candidates, join_keys = prepare_endpoint_join(
            flagged, tables, nodes, endpoint
        )
        flagged = flag_matches(flagged, candidates, join_keys, f"{endpoint}_found")
    return flagged.selectExpr(*rows.columns, "src_found", "dst_found")


def get_endpoint_files(tables: Sequence[EdgeSpec], endpoint: str) -> dict[str, str]:
    """Map each edge file to the node file at its ``src`` or ``dst`` endpoint."""
    return {
        spec.file_name: (spec.source if endpoint == "src" else spec.target).file_name
        for spec in tables
    }


def prepare_endpoint_join(
    rows: DataFrame, tables: Sequence[EdgeSpec], nodes: DataFrame, endpoint: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the left side, right side and join keys for joining edge rows to the nodes at one endpoint."""
    endpoint_files = get_endpoint_files(tables, endpoint)
    node_files = sorted(set(endpoint_files.values()))
    candidates = nodes.filter(is_in("file_name", node_files))
    if len(node_files) == 1:
        return (
            rows,
            candidates.selectExpr(f"node_key AS {endpoint}_key"),
            [f"{endpoint}_key"],
        )
    return (
        rows.withColumn(
            f"{endpoint}_file", map_literal_values("file_name", endpoint_files)
        ),
        candidates.selectExpr(
            f"file_name AS {endpoint}_file", f"node_key AS {endpoint}_key"
        ),
        [f"{endpoint}_file", f"{endpoint}_key"],
    )


def nullify_undeclared_properties(
    rows: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Set each property to null in the rows of tables that do not declare it."""
    select_exprs = []
    for name in rows.columns:
        declaring_files = [
            f"'{spec.file_name}'"
            for spec in tables
            if name in collect_properties([spec])
        ]
        needs_mask = 0 < len(declaring_files) < len(tables)
        select_exprs.append(
            f"IF(file_name IN ({', '.join(declaring_files)}), {name}, NULL) AS {name}"
            if needs_mask
            else name
        )
    return rows.selectExpr(*select_exprs)


def cast_numeric_properties(rows: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Parse numeric properties that are still strings as doubles. Invalid values become null."""
    numeric_names = {
        name for name, prop in collect_properties(tables).items() if prop.numeric
    }
    parsed_cols = {
        name: parse_double(name)
        for name, dtype in rows.dtypes
        if name in numeric_names and dtype == "string"
    }
    return rows.withColumns(parsed_cols) if parsed_cols else rows


def _keep_first_per_key(
    rows: DataFrame,
    tables: Sequence[TableSpec],
    keys: Sequence[str],
    columns: Sequence[str] | None,
    order: str,
) -> DataFrame:
    columns = list(collect_properties(tables)) if columns is None else columns
    literal_cols = {
        name: lit(None).cast(LINEAGE_COLUMNS.get(name, "STRING"))
        for name in columns
        if name not in rows.columns
    }
    if len(tables) == 1:
        # Use a literal so the optimizer can keep this column out of the shuffle.
        literal_cols["file_name"] = lit(tables[0].file_name)
    deduplicated = first_per_key(
        filter_by_tables(rows, tables).withColumns(literal_cols), keys, order, columns
    )
    if len(tables) > 1:
        deduplicated = nullify_undeclared_properties(deduplicated, tables)
    return cast_numeric_properties(deduplicated, tables) if columns else deduplicated
