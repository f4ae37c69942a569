"""Graph schema definitions: node tables, edge tables and their source files."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any

NODE_KEY = ("file_name", "node_key")
EDGE_KEY = ("file_name", "src_key", "dst_key")

# The load and the input row that created a node or edge, when the input provides them.
LINEAGE_COLUMNS = {"load_no": "INT", "row_id": "BIGINT"}


@dataclass(frozen=True)
class Property:
    """A property column and its header in import files."""

    name: str
    header: str
    numeric: bool = False


@dataclass(frozen=True)
class NodeSpec:
    """A node table definition. The key is read from the first of ``key_headers`` present in a file.

    ``searched_as`` pairs each searchable column with its user-facing search name.
    """

    file_name: str
    label: str
    key_headers: tuple[str, ...]
    properties: tuple[Property, ...] = ()
    searched_as: tuple[tuple[str, str], ...] = field(default=(), compare=False)

    @property
    def table_name(self) -> str:
        """The table's display name."""
        return self.label

    @property
    def key_columns(self) -> dict[str, tuple[str, ...]]:
        """The accepted headers for each key column, preferred header first."""
        return {"node_key": self.key_headers}

    @property
    def search_names(self) -> dict[str, str]:
        """The user-facing search name of the key column and of each other searchable column."""
        return {"node_key": self.key_headers[0], **dict(self.searched_as)}

    def column_of(self, name: str) -> str:
        """Resolve a search name or import header to its column name. Any other name is returned unchanged."""
        aliases = dict.fromkeys(self.key_headers, "node_key") | {
            prop.header: prop.name for prop in self.properties
        }
        aliases |= {search_name: column for column, search_name in self.searched_as}
        return name if name in aliases.values() else aliases.get(name, name)


@dataclass(frozen=True)
class EdgeSpec:
    """An edge table definition. Its file identifies both endpoints by the key headers of their node tables."""

    file_name: str
    source: NodeSpec
    label: str
    target: NodeSpec
    properties: tuple[Property, ...] = ()

    @property
    def table_name(self) -> str:
        """The table's display name. It includes the node labels, as one edge type may connect several label pairs."""
        return f"{self.source.label}-{self.label}-{self.target.label}"

    @property
    def key_columns(self) -> dict[str, tuple[str, ...]]:
        """The accepted headers for each key column, preferred header first."""
        return {"src_key": self.source.key_headers, "dst_key": self.target.key_headers}


TableSpec = NodeSpec | EdgeSpec


@dataclass(frozen=True)
class GraphSchema:
    """The schema of a named graph. Labels and file names are scoped to their own graph."""

    name: str
    nodes: tuple[NodeSpec, ...]
    edges: tuple[EdgeSpec, ...]

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        """All tables in load order: nodes before edges."""
        return self.nodes + self.edges

    def node(self, name: str) -> NodeSpec:
        """Return the node table with the given label or file name."""
        return self._find(self.nodes, name)

    def edge(self, name: str) -> EdgeSpec:
        """Return the edge table with the given edge type, table name or file name."""
        return self._find(self.edges, name)

    def table(self, name: str) -> TableSpec:
        """Return the node or edge table with the given name."""
        return self._find(self.tables, name)

    def part(self, *names: str) -> "GraphSchema":
        """Return this schema restricted to the named tables. The others can be added to a store in a later load."""
        selected = [self.table(name) for name in names]
        nodes, edges = (
            tuple(spec for spec in tables if spec in selected)
            for tables in (self.nodes, self.edges)
        )
        return GraphSchema(self.name, nodes, edges)

    def searched_properties(self) -> dict[str, list[NodeSpec]]:
        """Map each searchable property to the node tables in which it is searchable."""
        properties = collect_properties(self.nodes)
        tables_by_property = {
            name: [spec for spec in self.nodes if name in spec.search_names]
            for name in properties
        }
        return {name: tables for name, tables in tables_by_property.items() if tables}

    def node_layout(self, typed: bool = True) -> str:
        """Return the DDL schema for the union of all node tables. Numeric properties are strings unless ``typed``."""
        return _build_ddl(NODE_KEY, self.nodes, typed)

    def edge_layout(self, typed: bool = True) -> str:
        """Return the DDL schema for the union of all edge tables. Numeric properties are strings unless ``typed``."""
        return _build_ddl(EDGE_KEY, self.edges, typed)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> "GraphSchema":
        """Deserialize a schema from the output of ``dataclasses.asdict``."""

        def parse_properties(table: dict[str, Any]) -> tuple[Property, ...]:
            return tuple(Property(**prop) for prop in table["properties"])

        def parse_node(table: dict[str, Any]) -> NodeSpec:
            aliases = tuple(map(tuple, table.get("searched_as", ())))
            return NodeSpec(
                table["file_name"],
                table["label"],
                tuple(table["key_headers"]),
                parse_properties(table),
                aliases,
            )

        def parse_edge(table: dict[str, Any]) -> EdgeSpec:
            source = parse_node(table["source"])
            target = parse_node(table["target"])
            return EdgeSpec(
                table["file_name"],
                source,
                table["label"],
                target,
                parse_properties(table),
            )

        return cls(
            data["name"],
            tuple(map(parse_node, data["nodes"])),
            tuple(map(parse_edge, data["edges"])),
        )

    def _find(self, tables: tuple[TableSpec, ...], name: str):
        matches = [
            spec
            for spec in tables
            if name in (spec.label, spec.table_name, spec.file_name)
        ]
        if len(matches) != 1:
            choices = ", ".join(spec.table_name for spec in matches or tables)
            raise KeyError(
                f"{name!r} doesn't name one table of the {self.name} graph; choose from {choices}"
            )
        return matches[0]


def collect_properties(tables: Iterable[TableSpec]) -> dict[str, Property]:
    """Return the union of the tables' properties, keyed by name."""
    return {prop.name: prop for spec in tables for prop in spec.properties}


def _build_ddl(
    key_columns: tuple[str, ...], tables: Iterable[TableSpec], typed: bool
) -> str:
    column_types = dict.fromkeys(key_columns, "STRING") | LINEAGE_COLUMNS
    for name, prop in collect_properties(tables).items():
        column_types[name] = "DOUBLE" if typed and prop.numeric else "STRING"
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
