"""Read access to the tables of a graph, backed by either stored data or raw import rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from omicweave.graph.merge import (
    deduplicate_edges,
    merge_edges,
    merge_nodes,
    resolve_endpoints,
    filter_by_tables,
)
from omicweave.graph.schema import (
    EDGE_KEY,
    NODE_KEY,
    LINEAGE_COLUMNS,
    EdgeSpec,
    GraphSchema,
    NodeSpec,
    collect_properties,
)
from omicweave.operators.joins import skew_join
from omicweave.operators.reshape import require_columns


class PropertyGraph:
    """A graph whose ``node_rows`` and ``edge_rows`` contain exactly one row per node and edge."""

    def __init__(self, schema: GraphSchema, node_rows: DataFrame, edge_rows: DataFrame):
        self.schema = schema
        self.node_rows = node_rows
        self.edge_rows = edge_rows

    def nodes(self, name: str, key: str, *properties: str) -> DataFrame:
        """Return the nodes of one label, with their key aliased as ``key`` and the requested properties."""
        spec = self.schema.node(name)
        require_columns(
            [*collect_properties([spec]), *LINEAGE_COLUMNS], properties, spec.table_name
        )
        return self.stacked_nodes([spec], properties).selectExpr(
            f"node_key AS {key}", *properties
        )

    def edges(self, name: str, src: str, dst: str, *properties: str) -> DataFrame:
        """Return the edges of one table, with endpoints aliased as ``src`` and ``dst`` and the requested properties."""
        spec = self.schema.edge(name)
        require_columns(
            [*collect_properties([spec]), *LINEAGE_COLUMNS], properties, spec.table_name
        )
        edges = self.stacked_edges([spec], properties)
        return edges.selectExpr(f"src_key AS {src}", f"dst_key AS {dst}", *properties)

    def targets(self, name: str, src: str, dst: str, *properties: str) -> DataFrame:
        """Like ``edges``, but select the properties from the target nodes."""
        nodes = self.nodes(self.schema.edge(name).target.file_name, dst, *properties)
        return skew_join(self.edges(name, src, dst), nodes, dst)

    def table(self, name: str) -> DataFrame:
        """Return one node or edge table with its keys and all its properties."""
        spec = self.schema.table(name)
        read = self.nodes if isinstance(spec, NodeSpec) else self.edges
        return read(spec.file_name, *spec.key_columns, *collect_properties([spec]))

    def stacked_nodes(
        self, tables: Sequence[NodeSpec], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the union of the given node tables with ``file_name``, ``node_key`` and ``columns``."""
        return filter_by_tables(self.node_rows, tables).selectExpr(*NODE_KEY, *columns)

    def stacked_edges(
        self, tables: Sequence[EdgeSpec], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the union of the given edge tables with ``file_name``, ``src_key``, ``dst_key`` and ``columns``."""
        return filter_by_tables(self.edge_rows, tables).selectExpr(*EDGE_KEY, *columns)

    def select_nodes(self, keys: DataFrame) -> DataFrame:
        """Return the nodes whose ``file_name`` and ``node_key`` appear in ``keys``, with all properties."""
        matched_rows = skew_join(
            self.node_rows, keys.select(*NODE_KEY).distinct(), NODE_KEY, "left_semi"
        )
        filtered_graph = type(self)(self.schema, matched_rows, self.edge_rows)
        return filtered_graph.stacked_nodes(
            self.schema.nodes, list(collect_properties(self.schema.nodes))
        )

    def elements(self, *columns: str) -> DataFrame:
        """Return the union of all nodes and edges. Nodes have their key in ``src_key`` and a null ``dst_key``."""
        node_columns, edge_columns = (
            [
                name
                for name in columns
                if name in LINEAGE_COLUMNS or name in collect_properties(tables)
            ]
            for tables in (self.schema.nodes, self.schema.edges)
        )
        nodes = self.stacked_nodes(self.schema.nodes, node_columns).withColumnRenamed(
            "node_key", "src_key"
        )
        edges = self.stacked_edges(self.schema.edges, edge_columns)
        return nodes.unionByName(edges, allowMissingColumns=True).select(
            *EDGE_KEY, *columns
        )


class ImportView(PropertyGraph):
    """A merge-on-read graph view over raw import rows.

    Only the tables and properties that a query selects are scanned and merged.
    """

    def stacked_nodes(
        self, tables: Sequence[NodeSpec], columns: Sequence[str] = ()
    ) -> DataFrame:
        return merge_nodes(self.node_rows, tables, columns)

    def stacked_edges(
        self, tables: Sequence[EdgeSpec], columns: Sequence[str] = ()
    ) -> DataFrame:
        return merge_edges(self.edge_rows, tables, self.node_rows, columns)

    def targets(self, name: str, src: str, dst: str, *properties: str) -> DataFrame:
        # Only resolve the source here: the inner join for the properties already drops edges with a missing target.
        spec = self.schema.edge(name)
        edges = resolve_endpoints(
            deduplicate_edges(self.edge_rows, [spec], ()),
            [spec],
            self.node_rows,
            ends=["src"],
        )
        endpoints = edges.selectExpr(f"src_key AS {src}", f"dst_key AS {dst}")
        return skew_join(
            endpoints, self.nodes(spec.target.file_name, dst, *properties), dst
        )
