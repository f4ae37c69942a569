"""Greedy set cover for many independent problems of any size."""

import heapq
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.components import cluster_items
from omicweave.operators.joins import skew_join
from omicweave.operators.kernels import Batches, KernelResults, map_groups
from omicweave.operators.reshape import union_all
from omicweave.operators.small_parts import split_by_size
from omicweave.sources.scratch import IterationState, materialize

_SET = ["problem", "set_id"]
_ITEM = ["problem", "item"]
_CHOICES = "problem STRING, set_id STRING, size BIGINT, n_covered BIGINT"


def greedy_set_cover(blocks: DataFrame) -> DataFrame:
    """Return the greedily selected sets: ``problem``, ``set_id``, ``size`` and ``n_covered`` newly covered items.

    Each row of ``blocks`` states that, within a non-null ``problem``, each of its ``set_ids`` contains all of its
    ``items``; both are non-empty string arrays. The algorithm repeatedly selects the set with the most uncovered
    items, breaking ties by smallest id, until every item is covered.

    Selections interact only within a connected component (``part``) of sets that share items. A component whose
    measured size is small is solved in a single task. Larger ones are reduced in parallel rounds until they split
    into small components: a set that outranks every set it overlaps would be selected before all of them and cover
    the same items, so all such sets are selected in one round. Both paths give the same result.
    """
    small, large = split_by_size(
        materialize(_assign_part_ids(blocks)),
        "part",
        "sum(bigint(size(set_ids)) * size(items))",
    )
    local_selections = map_groups(small, ["part"], _run_local_greedy_cover, _CHOICES)
    if large is None:
        return local_selections

    members = materialize(_explode_set_members(large).distinct())
    set_sizes = members.groupBy(*_SET).agg(*named_columns(size="count(*)"))
    selections = []
    uncovered_state = IterationState()
    component_state = IterationState()
    while members is not None:
        locally_best_sets = materialize(_unbeaten_sets(members))
        uncovered = skew_join(
            members,
            skew_join(members, locally_best_sets, _SET, "left_semi"),
            _ITEM,
            "left_anti",
        )
        uncovered, _ = uncovered_state.advance(
            uncovered.selectExpr(
                "problem", "array(set_id) AS set_ids", "array(item) AS items"
            )
        )
        small, large = split_by_size(
            component_state.advance_by(partial(_assign_part_ids, uncovered)), "part"
        )
        selections += [
            locally_best_sets,
            materialize(
                map_groups(small, ["part"], _run_local_greedy_cover, _CHOICES).drop(
                    "size"
                )
            ),
        ]
        members = None if large is None else _explode_set_members(large)
    return local_selections.unionByName(set_sizes.join(union_all(selections), _SET))


def _assign_part_ids(blocks: DataFrame) -> DataFrame:
    """Add each block's connected component id as ``part``. Hash collisions only merge components, which is harmless."""
    blocks = blocks.selectExpr("*", "xxhash64(problem, true, set_ids[0]) AS anchor")
    memberships = blocks.selectExpr(
        "problem",
        "anchor",
        "size(set_ids) AS n_sets",
        "posexplode(concat(set_ids, items)) AS (place, name)",
    ).selectExpr(
        "anchor AS holder", "xxhash64(problem, place < n_sets, name) AS anchor"
    )
    return skew_join(
        blocks,
        cluster_items(memberships).selectExpr("anchor", "cluster AS part"),
        "anchor",
    ).drop("anchor")


def _explode_set_members(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("*", "explode(set_ids) AS set_id").selectExpr(
        *_SET, "explode(items) AS item"
    )


def _unbeaten_sets(members: DataFrame) -> DataFrame:
    set_sizes = members.groupBy(*_SET).agg(*named_columns(size="count(*)"))
    return (
        skew_join(members, set_sizes, _SET)
        .groupBy(*_ITEM)
        .agg(*named_columns(best="min(struct(-size AS deficit, set_id))"))
        .groupBy("problem", "best.set_id", "best.deficit")
        .agg(*named_columns(n_covered="count(*)"))
        .filter("n_covered + deficit = 0")
        .drop("deficit")
    )


def _run_local_greedy_cover(batches: Batches) -> KernelResults:
    """Run lazy greedy set cover on each batch. Components are independent, so they can share one priority queue."""
    for batch in batches:
        items_by_set = defaultdict(set)
        for block in batch.select(["problem", "set_ids", "items"]).to_pylist():
            for set_id in block["set_ids"]:
                items_by_set[block["problem"], set_id].update(block["items"])
        heap = sorted((-len(items), *key) for key, items in items_by_set.items())
        covered, selections = defaultdict(set), []
        while heap:
            # Uncovered counts only decrease, so the set at the top of the heap is the best if its count is not stale.
            negated_count, problem, set_id = heapq.heappop(heap)
            items = items_by_set[problem, set_id]
            n_uncovered = len(items - covered[problem])
            if n_uncovered == -negated_count:
                covered[problem] |= items
                selections.append((problem, set_id, len(items), n_uncovered))
            elif n_uncovered:
                heapq.heappush(heap, (-n_uncovered, problem, set_id))
        yield dict(zip([*_SET, "size", "n_covered"], map(list, zip(*selections))))
