"""Flatten a graph into a single table for export and for comparing loads."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import map_literal_values
from omicweave.graph.model import PropertyGraph
from omicweave.graph.schema import collect_properties


def list_graph_wide(graph: PropertyGraph) -> DataFrame:
    """Return every node and edge with its label or edge type, and one column per graph property."""
    properties = list(collect_properties(graph.schema.tables))
    label = map_literal_values(
        "file_name", {spec.file_name: spec.label for spec in graph.schema.tables}
    )
    elements = graph.elements(*properties).withColumn("label", label)
    return elements.selectExpr("file_name", "label", "src_key", "dst_key", *properties)


def list_graph_compact(graph: PropertyGraph) -> DataFrame:
    """Like ``list_graph_wide``, but pack the non-null string properties into a sorted ``name=value`` array."""
    properties = collect_properties(graph.schema.tables)
    numeric_cols = [name for name, spec in properties.items() if spec.numeric]
    key_value_exprs = ", ".join(
        f"concat('{name}=', {name})" for name in properties if name not in numeric_cols
    )
    return list_graph_wide(graph).selectExpr(
        "file_name",
        "label",
        "src_key",
        "dst_key",
        f"sort_array(array_compact(array({key_value_exprs}))) AS properties",
        *numeric_cols,
    )
