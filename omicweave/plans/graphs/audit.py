"""Data quality checks for rows and values that a graph load silently drops or ignores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode, regexp_replace

from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.functions.text import normalize_name
from omicweave.graph.merge import (
    ENDPOINTS,
    get_endpoint_files,
    flag_endpoints,
    resolve_endpoints,
    filter_by_tables,
)
from omicweave.graph.model import ImportView, PropertyGraph
from omicweave.graph.schema import EDGE_KEY, NODE_KEY, collect_properties
from omicweave.operators.joins import skew_join
from omicweave.sources.scratch import materialize


def find_dangling_edges(view: ImportView) -> DataFrame:
    """Return the edge rows that a load drops, with each endpoint's status: ``ok``, ``null`` or ``unknown``."""
    status_exprs = {
        f"{endpoint}_status": f"CASE WHEN {endpoint}_key IS NULL THEN 'null' WHEN {endpoint}_found THEN 'ok' ELSE 'unknown' END"
        for endpoint in ENDPOINTS
    }
    return _find_unresolved_edges(view).select(
        lit(view.schema.name).alias("graph_name"),
        "row_id",
        *EDGE_KEY,
        *named_columns(**status_exprs),
    )


def suggest_key_repairs(view: ImportView) -> DataFrame:
    """Return the dropped edge rows that can be repaired, with their corrected node keys.

    A malformed key is repaired if it matches exactly one node key, ignoring surrounding whitespace, case
    and a trailing ``.0``, which spreadsheets append to integers.
    """
    key_lookup = (
        view.node_rows.filter("node_key IS NOT NULL")
        .groupBy(
            *named_columns(node_file="file_name"),
            _normalize_key("node_key").alias("loose_key"),
        )
        .agg(*named_columns(meant="min(node_key)", other="max(node_key)"))
        .filter("meant = other")
        .drop("other")
    )
    unresolved_edges = _find_unresolved_edges(view).filter(
        "src_key IS NOT NULL AND dst_key IS NOT NULL"
    )
    for endpoint in ENDPOINTS:
        join_keys = {
            "node_file": map_literal_values(
                "file_name", get_endpoint_files(view.schema.edges, endpoint)
            ),
            "loose_key": _normalize_key(f"{endpoint}_key"),
        }
        unresolved_edges = (
            skew_join(
                unresolved_edges.withColumns(join_keys),
                key_lookup,
                list(join_keys),
                "left",
            )
            .withColumn(
                f"fixed_{endpoint}_key",
                expr(f"IF({endpoint}_found, {endpoint}_key, meant)"),
            )
            .drop("meant")
        )
    return unresolved_edges.select(
        "row_id", *EDGE_KEY, "fixed_src_key", "fixed_dst_key"
    ).dropna()


def find_property_conflicts(view: ImportView) -> DataFrame:
    """Summarize, per node and property, the later rows whose value conflicts with the first row's."""
    tables = [spec for spec in view.schema.nodes if spec.properties]
    properties_by_file = {
        spec.file_name: list(collect_properties([spec])) for spec in tables
    }
    when_clauses = " ".join(
        f"WHEN '{file_name}' THEN array({', '.join(columns)})"
        for file_name, columns in properties_by_file.items()
    )
    candidates = filter_by_tables(view.node_rows, tables)
    duplicate_keys = candidates.groupBy(*NODE_KEY).count().filter("count > 1")
    versions = materialize(
        skew_join(candidates, duplicate_keys, NODE_KEY, "left_semi").selectExpr(
            *NODE_KEY, "row_id", f"CASE file_name {when_clauses} END AS stated"
        )
    )
    return (
        skew_join(
            versions,
            versions.groupBy(*NODE_KEY).agg(
                *named_columns(kept="min_by(stated, row_id)")
            ),
            NODE_KEY,
        )
        .filter("stated != kept")
        .select(
            "*",
            posexplode(map_literal_values("file_name", properties_by_file)).alias(
                "position", "property_name"
            ),
        )
        .filter("stated[position] IS DISTINCT FROM kept[position]")
        .groupBy(
            *NODE_KEY, "property_name", *named_columns(kept_value="kept[position]")
        )
        .agg(
            *named_columns(
                latest_value="max_by(stated[position], row_id)", n_differing="count(*)"
            )
        )
    )


def find_discarded_edge_values(
    view: ImportView, edge_type: str, property_name: str
) -> DataFrame:
    """Return edges with conflicting values for a property: the ``kept`` value, the ``lost`` values and ``n_rows``."""
    tables = [view.schema.edge(edge_type)]
    conflicts = (
        filter_by_tables(view.edge_rows, tables)
        .groupBy(*EDGE_KEY)
        .agg(
            *named_columns(
                kept=f"min_by({property_name}, row_id)",
                stated=f"collect_set({property_name})",
                n_rows="count(*)",
            )
        )
        .selectExpr(
            *EDGE_KEY,
            "kept",
            "sort_array(array_except(stated, array(kept))) AS lost",
            "n_rows",
        )
        .filter("size(lost) > 0")
    )
    return resolve_endpoints(conflicts, tables, view.node_rows).drop("file_name")


def node_degrees(graph: PropertyGraph) -> DataFrame:
    """Compute each node's out-degree and in-degree, to identify hubs and orphan nodes."""
    schema = graph.schema
    endpoint_rows = (
        graph.stacked_edges(schema.edges)
        .withColumns(
            {
                f"{endpoint}_file": map_literal_values(
                    "file_name", get_endpoint_files(schema.edges, endpoint)
                )
                for endpoint in ENDPOINTS
            }
        )
        .selectExpr("stack(2, src_file, src_key, 1, 0, dst_file, dst_key, 0, 1)")
    )
    return (
        graph.stacked_nodes(schema.nodes)
        .selectExpr("*", "0 AS outgoing", "0 AS incoming")
        .union(endpoint_rows)
        .groupBy(*NODE_KEY)
        .agg(
            *named_columns(
                out_degree="sum(outgoing)",
                in_degree="sum(incoming)",
                is_orphan="sum(outgoing) + sum(incoming) = 0",
            )
        )
    )


def _find_unresolved_edges(view: ImportView) -> DataFrame:
    flagged = flag_endpoints(
        view.edge_rows.select("row_id", *EDGE_KEY), view.schema.edges, view.node_rows
    )
    return flagged.filter("NOT (src_found AND dst_found)")


def _normalize_key(key_col: str) -> Column:
    return regexp_replace(normalize_name(key_col), r"\.0\z", "")
