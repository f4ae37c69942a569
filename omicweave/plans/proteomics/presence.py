"""Protein presence probabilities, based on Nesvizhskii et al. (Anal. Chem. 2003).

A protein is absent only if all its peptide matches are incorrect or belong to other proteins. Shared peptides are
apportioned among their proteins in proportion to the protein probabilities, which are then recomputed, so weight
shifts towards proteins with unique evidence. This is iterated to convergence, independently for each connected
component of the shared-evidence graph.

Each protein's weight is its probability plus a small constant. Without the constant, a protein that loses its peptides
would converge sublinearly and need thousands of iterations; with it, each iteration shrinks the error by a fixed factor.
"""

import logging
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product

from omicweave.functions.expressions import named_columns
from omicweave.operators.components import cluster_items
from omicweave.operators.joins import skew_join
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_groups,
    columns_to_numpy,
)
from omicweave.operators.reshape import union_all
from omicweave.operators.small_parts import split_by_size
from omicweave.plans.proteomics.bundles import (
    BUNDLE_KEYS,
    IS_VALID_MATCH,
    bundle_peptides,
)
from omicweave.plans.proteomics.groups import DECOY_PREFIX
from omicweave.plans.proteomics.identification import PEPTIDE_KEYS, PROTEIN_KEYS
from omicweave.sources.scratch import IterationState, materialize

logger = logging.getLogger(__name__)

# Correct matches concentrate on a few peptides while incorrect ones spread across many, so a peptide's error odds
# are a multiple of those of its best match.
ODDS_INFLATION = 10
# Even high-confidence matches may come from a protein that is not listed in any group.
MAX_PEPTIDE_PROBABILITY = 0.99
BASE_CLAIM_WEIGHT = 0.1

_BELIEF_SCHEMA = "experiment_id STRING, uniprot_id STRING, belief DOUBLE"


def compute_protein_probabilities(
    groups: DataFrame, matches: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Compute ``n_peptides``, ``n_unique_peptides``, ``is_decoy`` and ``probability`` per experiment and protein.

    A peptide's evidence is the lowest valid ``error_probability`` of its ``matches``; names do not affect it.

    A connected component has converged once an iteration changes none of its probabilities by more than ``tolerance``.
    Components known to be small iterate locally within a task; the rest run the same iterations as distributed joins.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be above 0")
    evidence = materialize(_compute_bundle_evidence(groups, matches))
    proteins = materialize(
        evidence.groupBy(*PROTEIN_KEYS).agg(
            *named_columns(
                n_peptides="sum(n_peptides)",
                n_unique_peptides="sum(IF(n_proteins = 1, n_peptides, 0))",
                log_unique_wrong="sum(IF(n_proteins = 1, log1p(-correct), 0D))",
                even_split="0 - expm1(sum(log1p(-correct / n_proteins)))",
            )
        )
    )

    # Only proteins with shared evidence can change between iterations.
    shared_evidence = evidence.where("n_proteins > 1 AND correct > 0").drop(
        "n_proteins", "n_peptides"
    )
    components = cluster_items(
        shared_evidence.selectExpr(
            f"xxhash64({', '.join(BUNDLE_KEYS)}) AS holder", *PROTEIN_KEYS
        )
    )
    initial_beliefs = proteins.join(components, PROTEIN_KEYS).selectExpr(
        *PROTEIN_KEYS, "cluster AS part", "log_unique_wrong", "even_split AS belief"
    )
    small_components, large_components = split_by_size(
        materialize(skew_join(shared_evidence, initial_beliefs, PROTEIN_KEYS)), "part"
    )
    beliefs = map_groups(
        small_components,
        ["part"],
        partial(_propagate_beliefs_local, tolerance),
        _BELIEF_SCHEMA,
    )
    if large_components is not None:
        beliefs = beliefs.unionByName(
            _propagate_beliefs_distributed(large_components, tolerance)
        )
    return proteins.join(beliefs, PROTEIN_KEYS, "left").selectExpr(
        *PROTEIN_KEYS,
        "n_peptides",
        "n_unique_peptides",
        f"startswith(uniprot_id, '{DECOY_PREFIX}') AS is_decoy",
        "coalesce(belief, even_split) AS probability",
    )


def _compute_bundle_evidence(groups: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each protein's bundles with ``n_peptides``, ``n_proteins`` and the probability of being ``correct``."""
    peptides, bundle_proteins = bundle_peptides(groups)
    best_matches = (
        matches.where(IS_VALID_MATCH)
        .groupBy(*PEPTIDE_KEYS)
        .agg(*named_columns(error="min(error_probability)"))
    )
    peptide_error = expr(
        f"coalesce({ODDS_INFLATION} * error / (1 + {ODDS_INFLATION - 1} * error), 1D)"
    )
    scored_bundles = (
        peptides.join(best_matches, PEPTIDE_KEYS, "left")
        .groupBy(*BUNDLE_KEYS)
        .agg(
            *named_columns(n_peptides="count(*)"),
            (MAX_PEPTIDE_PROBABILITY * (1 - product(peptide_error))).alias("correct"),
        )
    )
    return skew_join(
        bundle_proteins,
        scored_bundles.join(
            bundle_proteins.groupBy(*BUNDLE_KEYS).agg(
                *named_columns(n_proteins="count(*)")
            ),
            BUNDLE_KEYS,
        ),
        BUNDLE_KEYS,
    )


def _propagate_beliefs_distributed(edges: DataFrame, tolerance: float) -> DataFrame:
    state_columns = [*PROTEIN_KEYS, "part", "log_unique_wrong"]
    beliefs = edges.select(*state_columns, "belief").distinct()
    edges = edges.drop("part", "log_unique_wrong", "belief")
    update_expr = f"-expm1(log_unique_wrong + sum(log1p(-correct * (belief + {BASE_CLAIM_WEIGHT}D) / all_claims)))"
    belief_state = IterationState()
    component_state = IterationState()
    converged_dfs = []
    for n_iterations in count(1):
        edge_beliefs = skew_join(edges, beliefs, PROTEIN_KEYS)
        bundle_totals = edge_beliefs.groupBy(*BUNDLE_KEYS).agg(
            *named_columns(all_claims=f"sum(belief + {BASE_CLAIM_WEIGHT}D)")
        )
        beliefs, _ = belief_state.advance(
            skew_join(edge_beliefs, bundle_totals, BUNDLE_KEYS)
            .groupBy(*state_columns)
            .agg(
                *named_columns(
                    belief=update_expr,
                    is_moving=f"abs({update_expr} - max(belief)) > {tolerance}D",
                )
            )
        )
        components, change_metrics = component_state.advance(
            beliefs.groupBy("part").agg(*named_columns(is_moving="bool_or(is_moving)")),
            some="bool_or(is_moving)",
            every="bool_and(is_moving)",
        )
        if not change_metrics["every"]:
            converged_dfs.append(
                materialize(
                    skew_join(
                        beliefs, components.where("is_moving"), "part", "left_anti"
                    )
                )
            )
            beliefs = skew_join(
                beliefs, components.where("is_moving"), "part", "left_semi"
            )
        if not change_metrics["some"]:
            logger.info("The large parts settled in %d rounds", n_iterations)
            return union_all(converged_dfs).select(*PROTEIN_KEYS, "belief")


def _propagate_beliefs_local(tolerance: float, batches: Batches) -> KernelResults:
    for batch in batches:
        protein_codes = _factorize_keys(batch, PROTEIN_KEYS)
        bundle_codes = _factorize_keys(batch, BUNDLE_KEYS)
        protein_rows = batch.take(np.unique(protein_codes, return_index=True)[1])
        component_ids, log_unique_wrong, beliefs = map(
            np.array,
            columns_to_numpy(protein_rows, "group", "log_unique_wrong", "belief"),
        )
        edge_arrays = [protein_codes, bundle_codes, *columns_to_numpy(batch, "correct")]
        while len(edge_arrays[0]):
            (active_proteins, protein_idx), (_, bundle_idx) = (
                np.unique(codes, return_inverse=True) for codes in edge_arrays[:2]
            )
            p_correct, (_, component_idx) = edge_arrays[2], np.unique(
                component_ids[active_proteins], return_inverse=True
            )
            current, is_unconverged = beliefs[active_proteins], np.ones(1, bool)
            while is_unconverged.all():
                weights = current[protein_idx] + BASE_CLAIM_WEIGHT
                shares = weights / np.bincount(bundle_idx, weights)[bundle_idx]
                log_p_absent = log_unique_wrong[active_proteins] + np.bincount(
                    protein_idx, np.log1p(-p_correct * shares)
                )
                previous = current
                current = -np.expm1(log_p_absent)
                is_unconverged = (
                    np.bincount(component_idx, np.abs(current - previous) > tolerance)
                    > 0
                )
            beliefs[active_proteins] = current
            edge_arrays = [
                column[is_unconverged[component_idx[protein_idx]]]
                for column in edge_arrays
            ]
        yield columns(protein_rows) | {"belief": beliefs}


def _factorize_keys(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    return batch.select(keys).to_pandas().groupby(keys, sort=False).ngroup().to_numpy()
