"""Annotation of unidentified peaks by propagation through the reaction network.

Matching on mass alone yields many candidates per peak, but a compound is far more likely to be present if it is one
reaction away from a compound already found in the experiment. Annotations are therefore propagated breadth-first
from the confident ones, for as long as some peak matches the mass of the next neighbour.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from omicweave.functions.chemistry import PROTON_MASS, monoisotopic_mass
from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import is_valid_intensity
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import (
    many_to_many_skew_join,
    materialize_join_side,
    skew_join,
)
from omicweave.operators.reshape import union_all
from omicweave.operators.sieve import KeySieve
from omicweave.plans.integration.names import get_named_peaks, with_normalized_name
from omicweave.plans.metabolomics.annotations import is_confident
from omicweave.plans.reactions.tables import IS_PRODUCT, IS_SUBSTRATE, get_participants
from omicweave.sources.scratch import IterationState, materialize, materialize_observed

_EXPERIMENT_METABOLITE_KEY = ["experiment_id", "metabolite_id"]
_EXPERIMENT_BIN_KEY = ["experiment_id", "band"]
_REACTION_SIDE_KEY = ["reaction_id", "is_product"]
_METABOLITE_MASS_COLUMNS = ["metabolite_id", "mass", "band"]
_TOLERANCES_PER_BIN = 8
_MAX_PAIRWISE_SIDE_SIZE = 8


def annotate_by_network(
    alignments: DataFrame, graph: PropertyGraph, tolerance: float = 1e-5
) -> DataFrame:
    """Match low-confidence peaks to discovered metabolites whose ion m/z is within the relative ``tolerance``.

    Round 0 seeds each experiment with the metabolites that match its confident peaks by name. Each later round adds
    the metabolites on the opposite side of a reaction from the previous round's, provided they match a low-confidence
    peak. Returns ``row_id``, ``experiment_id``, ``metabolite_id``, ``found_round``, ``via_id`` (the smallest
    predecessor id) and the peak's ``n_candidates``.
    """
    metabolites = graph.nodes(
        "Metabolite", "metabolite_id", "node_name", "chemical_formula"
    )
    metabolites = metabolites.withColumn(
        "mass", monoisotopic_mass("chemical_formula")
    ).drop("chemical_formula")
    metabolites = materialize(
        metabolites.withColumn("band", expr(_mass_bin_expr("mass", tolerance)))
    )
    peaks = _BinnedPeaks(alignments.filter(~is_confident()), tolerance)

    confident_names = (
        get_named_peaks(alignments).select("experiment_id", "folded_name").distinct()
    )
    seeds = many_to_many_skew_join(
        confident_names, with_normalized_name(metabolites, "node_name"), "folded_name"
    )
    participants = get_participants(graph, "edge_role").filter(
        f"{IS_SUBSTRATE} OR {IS_PRODUCT}"
    )
    participants = participants.withColumn("is_product", expr(IS_PRODUCT)).drop(
        "edge_role"
    )
    reaction_sides = materialize(
        skew_join(
            participants, metabolites.select(*_METABOLITE_MASS_COLUMNS), "metabolite_id"
        )
    )
    discovered = _propagate_annotations(
        seeds.select("experiment_id", *_METABOLITE_MASS_COLUMNS),
        *_build_adjacency_lists(reaction_sides),
        peaks,
    )

    matches = many_to_many_skew_join(
        peaks.rows, discovered.filter("band IS NOT NULL"), _EXPERIMENT_BIN_KEY
    ).filter(peaks.fits)
    matches = materialize(
        matches.select("row_id", *_EXPERIMENT_METABOLITE_KEY, "found_round", "via_id")
    )
    return skew_join(
        matches,
        matches.groupBy("row_id").agg(*named_columns(n_candidates="count(*)")),
        "row_id",
    )


def _mass_bin_expr(mass_expr: str, tolerance: float) -> str:
    """Return SQL for the bin index of a neutral mass. Bins are logarithmic because the tolerance is relative."""
    return f"floor(ln({mass_expr} + {2 * PROTON_MASS}D) / {_TOLERANCES_PER_BIN * tolerance}D)"


class _BinnedPeaks:
    """Peaks exploded to one row per mass bin (``band``) they could match.

    ``fits`` is the exact SQL predicate for whether a peak matches a ``mass``.
    """

    def __init__(self, peaks: DataFrame, tolerance: float):
        self.fits = (
            f"abs(average_mz - (mass + adduct)) <= {tolerance}D * (mass + adduct)"
        )
        adduct_expr = f"CASE ion_mode WHEN 'Positive' THEN {PROTON_MASS}D WHEN 'Negative' THEN -{PROTON_MASS}D END"
        # Pad the range slightly so that rounding errors can't drop a mass at its boundaries.
        bin_bounds = (
            _mass_bin_expr(
                f"average_mz / {1 + factor * tolerance}D - adduct", tolerance
            )
            for factor in (1.01, -1.01)
        )
        binned_peaks = (
            peaks.filter(is_valid_intensity("average_mz"))
            .select(
                "row_id",
                "experiment_id",
                "average_mz",
                *named_columns(adduct=adduct_expr),
            )
            .selectExpr("*", f"explode(sequence({', '.join(bin_bounds)})) AS band")
        )
        self.rows, self.sieve = KeySieve.over(binned_peaks, _EXPERIMENT_BIN_KEY)
        self.counts = materialize_join_side(
            self.rows.groupBy("experiment_id").agg(*named_columns(n_peaks="count(*)"))
        )

    def fitted(self, candidates: DataFrame, bin_filter: KeySieve) -> DataFrame:
        """Return the candidates that match a peak in their experiment. ``bin_filter`` must cover their mass bins."""
        nearby_peaks = bin_filter.narrow(self.rows).selectExpr(
            "experiment_id AS seen_in", "band AS seen_at", "average_mz", "adduct"
        )
        condition = expr(f"experiment_id = seen_in AND band = seen_at AND {self.fits}")
        return candidates.join(nearby_peaks, condition, "left_semi")


def _build_adjacency_lists(reaction_sides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each metabolite's adjacency lists (``list_id``, ``n_members``) and the list members with a known mass.

    Small reaction sides opposite a metabolite are merged into one list for that metabolite. A large side is stored
    once and shared by all metabolites opposite it, so both tables grow linearly with the number of participants
    rather than with the cross product of a reaction's sides.
    """
    large_sides = (
        reaction_sides.groupBy(*_REACTION_SIDE_KEY)
        .count()
        .filter(f"count > {_MAX_PAIRWISE_SIDE_SIZE}")
    )
    large_sides = materialize_join_side(
        large_sides.select(
            *_REACTION_SIDE_KEY,
            *named_columns(list_id="IF(is_product, 'p', 's') || reaction_id"),
        )
    )
    opposite_sides = reaction_sides.select(
        "reaction_id",
        *named_columns(is_product="NOT is_product", via_id="metabolite_id"),
    )
    sides_with_mass = reaction_sides.filter("mass IS NOT NULL")
    pairs = skew_join(
        opposite_sides,
        skew_join(sides_with_mass, large_sides, _REACTION_SIDE_KEY, "left_anti"),
        _REACTION_SIDE_KEY,
    )
    pairwise_members = pairs.select(
        *named_columns(list_id="'m' || via_id"), *_METABOLITE_MASS_COLUMNS
    ).distinct()
    members = materialize(
        pairwise_members.union(
            skew_join(sides_with_mass, large_sides, _REACTION_SIDE_KEY).select(
                pairwise_members.columns
            )
        )
    )

    list_sizes = materialize(
        members.groupBy("list_id").agg(*named_columns(n_members="count(*)"))
    )
    pairwise_lists = list_sizes.filter("startswith(list_id, 'm')").selectExpr(
        "substr(list_id, 2) AS via_id", "*"
    )
    shared_lists = skew_join(
        opposite_sides,
        materialize_join_side(large_sides.join(list_sizes, "list_id")),
        _REACTION_SIDE_KEY,
    ).select(pairwise_lists.columns)
    return (
        materialize(
            pairwise_lists.union(shared_lists).withColumnRenamed(
                "via_id", "metabolite_id"
            )
        ),
        members,
    )


def _propagate_annotations(
    seeds: DataFrame,
    adjacency_lists: DataFrame,
    members: DataFrame,
    peaks: _BinnedPeaks,
) -> DataFrame:
    """Run a breadth-first search for all experiments at once. Each round shuffles only rows near its frontier."""
    frontier = seeds.withColumn("via_id", lit(None).cast("string"))
    frontiers = []
    visit_state = IterationState()
    candidate_state = IterationState()
    for round_no in count():
        frontier, metrics = materialize_observed(
            frontier.withColumn("found_round", lit(round_no)), n_rows="count(*)"
        )
        frontiers.append(frontier)
        if not metrics["n_rows"]:
            return union_all(frontiers)
        frontier_filter = KeySieve(frontier.select("metabolite_id"), metrics["n_rows"])
        frontier_lists = skew_join(
            frontier.select(*_EXPERIMENT_METABOLITE_KEY),
            frontier_filter.narrow(adjacency_lists),
            "metabolite_id",
        )
        visits = frontier_lists.groupBy("experiment_id", "list_id", "n_members").agg(
            *named_columns(via_id="min(metabolite_id)")
        )
        visits = skew_join(visits, peaks.counts, "experiment_id")
        candidates, metrics = candidate_state.advance(
            _candidates(visits, members, peaks, visit_state), n_rows="count(*)"
        )
        if not metrics["n_rows"]:
            return union_all(frontiers)
        bin_filter = KeySieve(
            candidates.select(*_EXPERIMENT_BIN_KEY), metrics["n_rows"]
        )
        frontier = (
            peaks.fitted(candidates, bin_filter)
            .groupBy("experiment_id", *_METABOLITE_MASS_COLUMNS)
            .agg(*named_columns(via_id="min(via_id)"))
        )
        frontier = frontier.join(
            bin_filter.narrow(union_all(frontiers)).select(*_EXPERIMENT_METABOLITE_KEY),
            _EXPERIMENT_METABOLITE_KEY,
            "left_anti",
        )


def _candidates(
    visits: DataFrame, members: DataFrame, peaks: _BinnedPeaks, state: IterationState
) -> DataFrame:
    """Return candidates from the adjacency lists each experiment visits: a superset of the members matching its peaks.

    The cost of a visit is the smaller of the list size and the peak count: short lists are expanded in full, while
    long lists are probed by the peaks' mass bins. This avoids expanding the neighbours of a hub such as water for
    every experiment that finds it.
    """
    is_short = "n_members <= n_peaks"
    visits, metrics = state.advance(
        visits,
        n_visits="count(*)",
        n_long=f"count_if(NOT {is_short})",
        n_steps=f"coalesce(sum(IF({is_short}, n_members, 0)), 0)",
    )
    short_lists, long_lists = visits.filter(is_short), visits.filter(f"NOT {is_short}")
    short_lists, long_lists = (
        df.select("experiment_id", "list_id", "via_id")
        for df in (short_lists, long_lists)
    )
    short_list_members = KeySieve(
        short_lists.select("list_id"), metrics["n_visits"] - metrics["n_long"]
    ).narrow(members)
    expanded_members = many_to_many_skew_join(
        short_lists, short_list_members, "list_id"
    ).drop("list_id")
    if metrics["n_steps"] > peaks.sieve.n_keys:
        expanded_members = peaks.sieve.narrow(expanded_members)
    if not metrics["n_long"]:
        return expanded_members
    probes, probe_filter = KeySieve.over(
        skew_join(peaks.rows.drop("row_id"), long_lists, "experiment_id"),
        ["list_id", "band"],
    )
    probed_members = skew_join(
        probes, probe_filter.narrow(members), ["list_id", "band"]
    ).filter(peaks.fits)
    return expanded_members.union(probed_members.select(expanded_members.columns))
