"""Connected components of undirected edges (``src``, ``dst``), and graph contraction helpers."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import (
    materialize_join_side,
    skew_join,
    skew_join_condition,
)
from omicweave.sources.scratch import IterationState, materialize

_CONTRACTION_HOPS = 3


def symmetrize_edges(edges: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each edge and its reverse, scanning the input only once."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *extra_exprs
    )


def relabel_endpoints(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using a mapping of old to new ids. Edges with an unmapped endpoint are dropped."""
    for endpoint in ("src", "dst"):
        edges = (
            skew_join(edges, id_mapping.toDF(endpoint, "new_name"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("new_name", endpoint)
        )
    return edges


def resolve_root_parents(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each ``node`` of the first level to its root by following ``parent`` through the later levels.

    Each level lists all nodes still active at that level. Later levels are smaller, so they are joined first.
    """
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        ancestors = resolved.selectExpr("node AS parent", "parent AS ancestor")
        resolved = skew_join(level, ancestors, "parent", "left").selectExpr(
            "node", "coalesce(ancestor, parent) AS parent"
        )
    return resolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge to another node to a ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): each node is relabelled with the id of the
    minimum-hash node within a few hops, and the resulting self-loops are dropped. The graph shrinks by a
    constant factor per iteration, so the number of iterations is logarithmic, even for a long chain.
    """
    state = IterationState()
    levels = []
    for salt in count():
        canonical_edges = edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = state.advance(canonical_edges.distinct(), n_links="count(*)")
        if not metrics["n_links"]:
            break
        levels.append(materialize(_find_min_neighbours(edges, salt)))
        edges = relabel_endpoints(edges, levels[-1])
    return (resolve_root_parents(levels) if levels else edges).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    neighbourhoods = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    )
    join_condition = skew_join_condition("node", "src")
    group_key, min_hash_parent = named_columns(
        node="dst", parent=f"min_by(parent, xxhash64({salt}, parent))"
    )
    parents = (
        neighbourhoods.withColumnRenamed("src", "parent")
        .groupBy(group_key)
        .agg(min_hash_parent)
    )
    for _ in range(_CONTRACTION_HOPS - 1):
        parents = (
            parents.join(neighbourhoods, join_condition)
            .groupBy(group_key)
            .agg(min_hash_parent)
        )
    return parents


def cluster_items(holder_items: DataFrame) -> DataFrame:
    """Cluster items that share a ``holder``, directly or transitively.

    ``holder_items`` has an integer ``holder`` column; the other columns form the item key and must be non-null.
    Returns one row per item with its minimum ``holder`` and its ``cluster`` id. For each item, holders are
    connected only to the minimum holder, which avoids generating all pairs.
    """
    item_keys = [name for name in holder_items.columns if name != "holder"]
    items = materialize(
        holder_items.groupBy(*item_keys).agg(
            *named_columns(node="min(holder)", is_shared="min(holder) < max(holder)")
        )
    )
    edges = skew_join(
        holder_items, materialize_join_side(items.filter("is_shared")), item_keys
    ).selectExpr("holder AS src", "node AS dst")
    return skew_join(items, connected_components(edges), "node", "left").selectExpr(
        *item_keys, "node AS holder", "coalesce(component, node) AS cluster"
    )
