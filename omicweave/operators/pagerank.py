"""PageRank with a fixed number of synchronous iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.sources.scratch import IterationState, materialize, materialize_observed

ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``n_out_links`` and PageRank ``score``. Scores start uniform and sum to 1.

    ``nodes`` must have distinct non-null ``node`` values, and ``edges`` distinct (``src``, ``dst``) pairs
    of those nodes. A dangling node (one with no outgoing edges) distributes its score over all nodes.
    """
    edges = materialize(edges)
    out_degrees = edges.groupBy(*named_columns(node="src")).agg(
        *named_columns(n_out_links="count(*)")
    )
    nodes, metrics = materialize_observed(
        nodes.join(out_degrees, "node", "left").fillna(0, "n_out_links"),
        n_nodes="count(*)",
    )
    transitions = materialize_join_side(
        _build_transition_edges(nodes, edges, max(metrics["n_nodes"], 1))
    )

    state = IterationState()
    scores, _ = state.advance(
        transitions.filter("src IS NULL").selectExpr("dst AS node", "weight AS score")
    )
    contribution = (
        f"weight * ({damping}D * score + IF(src IS NULL, 1 - {damping}D, 0D))"
    )
    # A null-safe join key forces a new shuffle on both sides, so skewed hub nodes are split as in ``skew_join``.
    join_condition = expr("src <=> node")
    next_score = expr(f"sum({contribution})")
    for iteration in range(1, iterations + 1):
        scores = (
            scores.join(transitions, join_condition)
            .groupBy("dst")
            .agg(next_score)
            .toDF("node", "score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores, _ = state.advance(scores)
    return nodes.join(scores, "node")


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, n_nodes: int
) -> DataFrame:
    """Build the weighted edges, adding a virtual (null) node that tracks the total score of the dangling nodes.

    Every contribution to a dangling node also goes to the virtual node, which links uniformly to all nodes.
    Each iteration then needs only one join and one sum, with no global aggregate to wait for.
    """
    weighted_edges = skew_join(
        edges, nodes.withColumnRenamed("node", "src"), "src"
    ).selectExpr("src", "dst", "1 / n_out_links AS weight")
    transitions = weighted_edges.union(
        nodes.selectExpr("NULL", "node", f"1 / {n_nodes}")
    )
    dangling_nodes = nodes.filter("n_out_links = 0").selectExpr("node AS dst")
    edges_to_virtual = (
        skew_join(transitions, dangling_nodes, "dst", "left_semi")
        .groupBy("src")
        .agg(*named_columns(weight="sum(weight)"))
    )
    return transitions.unionByName(edges_to_virtual, allowMissingColumns=True)
