"""Community detection by parallel agglomerative modularity optimization."""

from itertools import count

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.components import (
    symmetrize_edges,
    resolve_root_parents,
    relabel_endpoints,
)
from omicweave.operators.joins import skew_join
from omicweave.sources.scratch import IterationState, materialize_observed


def detect_communities(
    undirected_edges: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Assign each ``node`` of an undirected graph to a ``community``, identified by one of its members.

    ``undirected_edges`` must list each (``src``, ``dst``) pair once, with no self-loops. At each level, communities
    are randomly split into merge sources and targets, and each source merges into the adjacent target with the
    highest modularity gain relative to its size. The graph is then contracted to one node per community, so later
    levels are cheaper. Iteration stops when the combined gain of every community's best merge is at most
    ``tolerance`` times the current modularity, with that threshold floored at zero. The default trades about 5% of
    modularity for skipping the last, low-gain levels; 0 continues as long as any merge improves modularity.
    """
    state = IterationState()
    edges, graph_metrics = state.advance(
        symmetrize_edges(undirected_edges, "1L AS weight"), volume="count(*)"
    )
    if not graph_metrics["volume"]:
        return edges.selectExpr("src AS node", "dst AS community")

    levels = []
    for salt in count():
        merges, level_metrics = materialize_observed(
            _find_best_merges(edges, graph_metrics["volume"], salt),
            modularity="sum(modularity)",
            attainable="sum(best_gain)",
        )
        if level_metrics["attainable"] <= max(
            0.0, tolerance * level_metrics["modularity"]
        ):
            break
        levels.append(merges.select("node", "parent"))
        edges, _ = state.advance(
            relabel_endpoints(edges, levels[-1])
            .groupBy("src", "dst")
            .agg(*named_columns(weight="sum(weight)"))
        )
    return resolve_root_parents(levels or [merges.select("node", "node")]).toDF(
        "node", "community"
    )


def _find_best_merges(edges: DataFrame, total_weight: int, salt: int) -> DataFrame:
    """Return each community's merge target, its modularity contribution and its share of its best merge's gain."""
    degree_fractions = edges.groupBy("src").agg(
        *named_columns(share=f"sum(weight) / {total_weight}")
    )
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, degree_fractions.toDF(endpoint, f"{endpoint}_share"), endpoint
        )
    can_merge = f"gain > 0 AND xxhash64({salt}, src) < 0 AND xxhash64({salt}, dst) >= 0"
    return (
        edges.select(
            "*",
            *named_columns(
                gain=f"IF(src = dst, 0D, weight / {total_weight} - src_share * dst_share)"
            ),
        )
        .groupBy("src")
        .agg(
            *named_columns(
                host=f"max(struct(gain / dst_share, dst)) FILTER (WHERE {can_merge})",
                modularity=f"sum(IF(src = dst, weight, 0)) / {total_weight} - pow(max(src_share), 2)",
                best_gain="greatest(max(gain), 0D)",
            )
        )
        .selectExpr(
            "src AS node",
            "coalesce(host.dst, src) AS parent",
            "modularity",
            "best_gain",
        )
    )
