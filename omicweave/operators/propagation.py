"""Iterative propagation of values along graph edges until convergence.

Several hops run in one Spark plan before the state is checkpointed to shared storage, which keeps lineage
short without the cost of a write at every hop. Each hop is one join and one numeric hash aggregate.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import (
    materialize_join_side,
    skew_join,
    skew_join_condition,
)
from omicweave.operators.ordered import add_row_numbers
from omicweave.sources.scratch import IterationState, materialize_observed

HOPS_PER_CHECKPOINT = 8
STEPS_PER_CHECKPOINT = 4

# Labels are packed into one integer during propagation: label * _LABEL_UNIT + hops since the last checkpoint.
_LABEL_UNIT = HOPS_PER_CHECKPOINT + 1


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, origin: str | None = None
) -> DataFrame:
    """Return the minimum ``label`` that reaches each ``node`` from the seeds, over paths of any length.

    Labels are non-negative integers. Edges have ``src``, ``dst`` and a non-negative integer ``cost`` that is
    added to a label crossing them. If all costs are 0, ``origin`` may be an SQL expression for the node that a
    ``label`` started from. Each ``node`` then also adopts that node's latest label (pointer jumping), so long
    chains converge in few hops.
    """
    transitions = edges.selectExpr(
        f"stack(3, src, dst, cost * {_LABEL_UNIT}L + 1, src, src, 0L, dst, dst, 0L) AS (src, dst, gain)"
    )
    transitions = materialize_join_side(transitions.distinct())
    join_condition = skew_join_condition("node", "src")
    dst_node, min_label = named_columns(node="dst", best="min(best + gain)")

    state = IterationState()
    packed_labels = frontier = seeds.selectExpr(
        "node", f"label * {_LABEL_UNIT}L AS best"
    )
    while True:
        for _ in range(HOPS_PER_CHECKPOINT):
            frontier = (
                frontier.join(transitions, join_condition)
                .groupBy(dst_node)
                .agg(min_label)
            )
        merged = (
            frontier.union(packed_labels)
            .groupBy("node")
            .agg(*named_columns(best="min(best)"))
        )

        # A label that arrived before the last hop has already been propagated.
        is_new = f"best % {_LABEL_UNIT} = {HOPS_PER_CHECKPOINT}"
        checkpointed, metrics = state.advance(merged, n_new=f"count_if({is_new})")
        labels = checkpointed.selectExpr(
            "node", f"best DIV {_LABEL_UNIT} AS label", f"{is_new} AS is_new"
        )
        if not metrics["n_new"]:
            return labels.drop("is_new")
        active = labels.filter("is_new").drop("is_new")
        if origin:
            active = active.union(_get_label_updates_from_origin(labels, origin))
        packed_labels, frontier = (
            df.selectExpr("node", f"label * {_LABEL_UNIT} AS best")
            for df in (labels, active)
        )


def _get_label_updates_from_origin(labels: DataFrame, origin: str) -> DataFrame:
    origin_labels = labels.selectExpr("node AS origin", "label AS newest")
    joined = skew_join(
        labels.withColumn("origin", expr(origin)), origin_labels, "origin"
    )
    return joined.filter("newest < label").select("node", "newest")


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and ``distance``. Ties go to the smallest source.

    ``sources`` has distinct ``node`` values. Edges have ``src``, ``dst`` and a non-negative integer ``length``.
    """
    ranked, metrics = materialize_observed(
        add_row_numbers(sources, [], ["node"], "label"), n_sources="count(*)"
    )
    # Pack both into one label that sorts by distance, then by source rank.
    n_sources = max(metrics["n_sources"], 1)
    reachable = propagate_min_labels(
        ranked, edges.selectExpr("src", "dst", f"length * {n_sources}L AS cost")
    ).selectExpr(
        "node",
        f"int(label DIV {n_sources}) AS distance",
        f"label % {n_sources} AS rank",
    )
    return skew_join(reachable, ranked.toDF("source", "rank"), "rank").drop("rank")


def forward_closure(
    seeds: DataFrame, rule_inputs: DataFrame, rule_outputs: DataFrame
) -> DataFrame:
    """Derive all items reachable from the seeds by forward chaining. A rule fires once all its inputs are available.

    ``seeds`` has distinct ``item`` values; ``rule_inputs`` and ``rule_outputs`` have distinct (``rule``,
    ``item``) pairs. The result has each available ``item`` and the first ``step`` at which it is available,
    0 for seeds. A rule with no inputs never fires.
    """
    rule_inputs = rule_inputs.selectExpr("rule", "item AS input")
    rule_outputs = materialize_join_side(
        rule_outputs.selectExpr("rule AS maker", "item")
    )
    input_condition = skew_join_condition("item", "input")
    output_condition = skew_join_condition("rule", "maker")
    firing_step = named_columns(
        step="IF(count(*) = max(n_needed), max(step) + 1, NULL)"
    )
    min_step = named_columns(step="min(step)")

    state = IterationState()
    closure, _ = state.advance(seeds.selectExpr("item", "0 AS step"))
    for steps_taken in count(0, STEPS_PER_CHECKPOINT):
        # Inputs available before the latest step can no longer trigger a rule, so prune them to shrink the join.
        satisfied = closure.filter(f"step < {steps_taken}").selectExpr("item AS input")
        rule_inputs = skew_join(
            rule_inputs.drop("n_needed"), satisfied, "input", "left_anti"
        )
        rule_inputs = materialize_join_side(
            skew_join(
                rule_inputs,
                rule_inputs.groupBy("rule").agg(*named_columns(n_needed="count(*)")),
                "rule",
            )
        )

        available = frontier = closure.filter(f"step = {steps_taken}")
        for step in range(1, STEPS_PER_CHECKPOINT + 1):
            fired = (
                available.join(rule_inputs, input_condition)
                .groupBy("rule")
                .agg(*firing_step)
                .filter("step IS NOT NULL")
            )
            derived = fired.join(rule_outputs, output_condition).selectExpr(
                "item", "step"
            )
            available = (
                derived.union(frontier if step < STEPS_PER_CHECKPOINT else closure)
                .groupBy("item")
                .agg(*min_step)
            )
        closure, metrics = state.advance(available, last_step="max(step)")
        if metrics["last_step"] != steps_taken + STEPS_PER_CHECKPOINT:
            return closure
