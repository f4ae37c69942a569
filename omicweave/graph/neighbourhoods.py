"""Search a graph by name and return the k-hop neighbourhood of the matching nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, concat, lit

from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.graph.merge import ENDPOINTS, get_endpoint_files
from omicweave.graph.model import PropertyGraph
from omicweave.graph.schema import NODE_KEY
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.reshape import union_all
from omicweave.operators.sieve import KeySieve
from omicweave.sources.scratch import materialize

_MATCH_COLUMNS = ["search_term", *NODE_KEY]


def search_neighbourhoods(
    graph: PropertyGraph, terms: DataFrame, radius: int, *properties: str
) -> DataFrame:
    """For each term in a single-column DataFrame, return the nodes within ``radius`` hops of its matching nodes.

    A term matches a node if it exactly equals one of the node's searchable properties. All edges are treated as
    undirected. Returns ``search_term``, ``label``, ``node_key``, the ``properties``, ``distance`` (hops from the
    nearest match), ``n_paths`` (number of paths of that length from all the term's matches) and ``first_path`` (the
    lexicographically smallest of those paths, as a list of ``label:key``). Unmatched terms produce no rows.

    Runs a breadth-first search for all terms at once. Each iteration pre-filters the stored edges by the current
    frontier, so the cost scales with the number of edges traversed. Paths are counted but never enumerated.
    """
    if radius < 0:
        raise ValueError("radius can't be negative")
    label = map_literal_values(
        "file_name", {spec.file_name: spec.label for spec in graph.schema.nodes}
    )
    extended_path = array_append("first_path", concat(label, lit(":"), "node_key"))
    frontier = _match_search_terms(graph, terms).selectExpr(
        "*", "1L AS n_paths", "CAST(array() AS ARRAY<STRING>) AS first_path"
    )
    levels, n_nodes = [], 0
    while True:
        frontier = frontier.withColumns(
            {"first_path": extended_path, "distance": lit(len(levels))}
        )
        level, frontier_filter = KeySieve.over(frontier, NODE_KEY)
        levels.append(level)
        n_nodes += frontier_filter.n_keys
        if len(levels) > radius or not frontier_filter.n_keys or not graph.schema.edges:
            break
        neighbours = many_to_many_skew_join(
            level,
            materialize(frontier_filter.narrow(_bidirectional_edges(graph))),
            NODE_KEY,
        )
        frontier = neighbours.groupBy(
            "search_term", *named_columns(file_name="next_file", node_key="next_key")
        ).agg(*named_columns(n_paths="sum(n_paths)", first_path="min(first_path)"))
        # Edges are undirected, so an already visited neighbour must be in one of the last two BFS levels.
        frontier = frontier.join(union_all(levels[-2:]), _MATCH_COLUMNS, "left_anti")

    visited = union_all(levels)
    nodes = KeySieve(visited.select(*NODE_KEY), n_nodes).narrow(
        graph.stacked_nodes(graph.schema.nodes, properties)
    )
    return skew_join(visited, nodes, NODE_KEY).select(
        "search_term",
        label.alias("label"),
        "node_key",
        *properties,
        "distance",
        "n_paths",
        "first_path",
    )


def _match_search_terms(graph: PropertyGraph, terms: DataFrame) -> DataFrame:
    """Find the nodes matching each term, scanning each property separately so small lookups can use its Bloom filters."""
    _, term_filter = KeySieve.over(terms.toDF("search_term"), ["search_term"])
    lookups = [
        term_filter.select(
            graph.stacked_nodes(tables, [column]).withColumnRenamed(
                column, "search_term"
            )
        )
        for column, tables in graph.schema.searched_properties().items()
    ]
    if not lookups:
        raise ValueError(f"The {graph.schema.name} graph has no searched properties")
    return union_all(lookups).distinct()


def _bidirectional_edges(graph: PropertyGraph) -> DataFrame:
    """Return every edge in both directions, from ``file_name`` and ``node_key`` to ``next_file`` and ``next_key``."""
    tables = graph.schema.edges
    return union_all(
        graph.stacked_edges(tables)
        .select(
            *(
                column
                for endpoint in direction
                for column in (
                    map_literal_values(
                        "file_name", get_endpoint_files(tables, endpoint)
                    ),
                    f"{endpoint}_key",
                )
            )
        )
        .toDF(*NODE_KEY, "next_file", "next_key")
        for direction in (ENDPOINTS, ENDPOINTS[::-1])
    )
