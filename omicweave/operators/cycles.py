"""Strongly connected components (SCCs) of directed edges (``src``, ``dst``)."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from omicweave.functions.expressions import named_columns
from omicweave.operators.components import relabel_endpoints
from omicweave.operators.joins import skew_join
from omicweave.operators.propagation import propagate_min_labels
from omicweave.operators.reshape import union_all
from omicweave.operators.small_parts import split_by_size
from omicweave.sources.scratch import materialize

# Pickle by value so executors can run this module's tasks without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the numeric id of its SCC as ``component``.

    Every node on a cycle is included; any omitted node is a singleton component.

    Each iteration finds, for every node, the lowest-ranked node that reaches it and the lowest-ranked node it
    reaches. If the two labels match, that node's SCC is complete. Nodes in the same SCC share both labels, so
    edges between nodes with different labels are dropped, splitting the rest into independent subgraphs. Large
    subgraphs get another iteration, and small ones are solved locally within tasks (Slota et al., IPDPS 2014).
    """
    edges = materialize(edges.select("src", "dst"))
    node_ranks = materialize(_rank_nodes_by_degree(edges))
    edges = materialize(relabel_endpoints(edges, node_ranks))
    component_dfs = []
    while edges is not None:
        min_labels = _propagate_min_labels_bidirectionally(edges)
        component_dfs.append(
            min_labels.filter("reaching = reached").selectExpr(
                "number", "reached AS component"
            )
        )

        subgraph_ids = min_labels.filter("reaching != reached").selectExpr(
            "number", "xxhash64(reaching, reached) AS part"
        )
        out_edges = skew_join(
            edges.select("src", "dst"), subgraph_ids.toDF("src", "part"), "src"
        )
        subgraph_edges = materialize(
            skew_join(out_edges, subgraph_ids.toDF("dst", "part"), ["dst", "part"])
        )
        small_subgraphs, edges = split_by_size(subgraph_edges, "part")
        component_dfs.append(
            small_subgraphs.groupBy("part").applyInArrow(
                _run_local_kosaraju, "number BIGINT, component BIGINT"
            )
        )
    return node_ranks.join(union_all(component_dfs), "number").drop("number")


def _rank_nodes_by_degree(edges: DataFrame) -> DataFrame:
    """Assign a unique ``number`` to each node with both incoming and outgoing edges.

    High-degree nodes get low numbers, with ties broken by hash. The highest-degree node is almost always in the
    largest SCC, so the first iteration usually resolves that component.
    """
    index_in_partition = f"monotonically_increasing_id() % {2**33}"
    return (
        edges.selectExpr("stack(2, src, 1, 0, dst, 0, 1) AS (node, n_out, n_in)")
        .groupBy("node")
        .agg(*named_columns(traffic="double(sum(n_out)) * sum(n_in)"))
        .filter("traffic > 0")
        .sortWithinPartitions(desc("traffic"), xxhash64("node"), "node")
        .selectExpr(
            "node", f"{index_in_partition} * {2**24} + spark_partition_id() AS number"
        )
    )


def _propagate_min_labels_bidirectionally(edges: DataFrame) -> DataFrame:
    """Propagate minimum labels forward over even-numbered node copies and backward over odd-numbered ones."""
    doubled_edges = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)",
        "0 AS cost",
    )
    seeds = (
        doubled_edges.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .selectExpr("node", "node DIV 2 AS label")
    )
    labels = propagate_min_labels(seeds, doubled_edges, origin="2 * label + node % 2")
    return labels.groupBy(*named_columns(number="node DIV 2")).agg(
        *named_columns(reaching="min_by(label, node)", reached="max_by(label, node)")
    )


def _run_local_kosaraju(edges: pa.Table) -> pa.Table:
    """Find SCCs with Kosaraju's algorithm: each DFS of the transposed graph, in reverse postorder, visits one SCC."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited, assigned = set(), set()
    postorder = [
        node
        for start in list(successors)
        for node in _dfs_postorder(successors, start, visited)
    ]
    component_by_node = {
        node: start
        for start in reversed(postorder)
        for node in _dfs_postorder(predecessors, start, assigned)
    }
    return pa.table(
        {
            "number": list(component_by_node),
            "component": list(component_by_node.values()),
        }
    )


def _dfs_postorder(
    adjacency: dict[int, list[int]], start: int, visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited nodes reachable from ``start`` in DFS postorder. Consumes the ``adjacency`` lists."""
    stack = [] if start in visited else [start]
    while stack:
        visited.add(stack[-1])
        if not adjacency[stack[-1]]:
            yield stack.pop()
        elif (neighbour := adjacency[stack[-1]].pop()) not in visited:
            stack.append(neighbour)
