"""Extraction of self-contained subgraphs from the metabolite graph."""

from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.graph.catalog import PATHWAY
from omicweave.graph.merge import get_endpoint_files
from omicweave.graph.model import PropertyGraph
from omicweave.graph.schema import NODE_KEY, collect_properties
from omicweave.operators.joins import skew_join
from omicweave.sources.scratch import materialize

METABOLITE_ATTRIBUTE_EDGES = (
    "HAS_CLASS",
    "HAS_ONTOLOGY",
    "HAS_SYNONYM",
    "HAS_PROPERTIES",
)


def extract_pathway_subgraph(graph: PropertyGraph, category: str) -> PropertyGraph:
    """Extract the pathways of one category, their metabolites, and those metabolites' attribute nodes."""
    schema = graph.schema
    edge_properties = list(collect_properties(schema.edges))
    pathways = graph.stacked_nodes([PATHWAY], ["pathway_category"])
    pathways = pathways.filter(pathways["pathway_category"] == category).select(
        *NODE_KEY
    )

    membership_edges = graph.stacked_edges(
        [schema.edge("CONTAINS_METABOLITE")], edge_properties
    )
    membership_edges = skew_join(
        membership_edges,
        pathways.selectExpr("node_key AS src_key"),
        "src_key",
        "left_semi",
    )
    attribute_edges = graph.stacked_edges(
        [schema.edge(name) for name in METABOLITE_ATTRIBUTE_EDGES], edge_properties
    )
    attribute_edges = skew_join(
        attribute_edges,
        membership_edges.selectExpr("dst_key AS src_key").distinct(),
        "src_key",
        "left_semi",
    )
    edges = materialize(membership_edges.unionByName(attribute_edges))

    target_nodes = edges.select(
        map_literal_values("file_name", get_endpoint_files(schema.edges, "dst")),
        *named_columns(node_key="dst_key")
    )
    return PropertyGraph(
        schema, materialize(graph.select_nodes(pathways.union(target_nodes))), edges
    )
