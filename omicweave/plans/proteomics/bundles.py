"""Bundle peptides by the protein groups that list them, to avoid expanding every protein-peptide pair.

The peptides in a bundle belong to exactly the same groups of one experiment, so a protein has all of them or none.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.plans.proteomics.edges import filter_groups_with_evidence
from omicweave.plans.proteomics.identification import PEPTIDE_KEYS
from omicweave.sources.scratch import materialize

BUNDLE_KEYS = ["first_row", "rows_hash"]
IS_VALID_MATCH = "coalesce(error_probability BETWEEN 0 AND 1, false)"


class PeptideBundles(NamedTuple):
    """Per-experiment peptide-to-bundle mapping (``peptides``) and distinct protein-bundle pairs (``holders``)."""

    peptides: DataFrame
    holders: DataFrame


def bundle_peptides(groups: DataFrame) -> PeptideBundles:
    """Bundle the non-empty peptide tokens of the groups that have a non-empty protein token."""
    groups = filter_groups_with_evidence(groups)
    occurrences = groups.selectExpr(
        "row_id", "experiment_id", "explode(peptides) AS peptide_sequence"
    )
    # Excluding the first row makes the hash 0 for most bundles, so the column compresses well.
    other_rows_hash = "bit_xor(xxhash64(row_id)) ^ xxhash64(min(row_id))"
    bundle_aggs = named_columns(
        first_row="min(row_id)", rows_hash=other_rows_hash, n_rows="count(*)"
    )
    peptides = materialize(occurrences.groupBy(*PEPTIDE_KEYS).agg(*bundle_aggs))
    # Only shared peptides need the join: most peptides have a single group, already identified by first_row.
    shared_occurrences = skew_join(
        occurrences, materialize_join_side(peptides.filter("n_rows > 1")), PEPTIDE_KEYS
    ).select("row_id", *BUNDLE_KEYS)
    group_bundles = (
        peptides.selectExpr("first_row AS row_id", *BUNDLE_KEYS)
        .union(shared_occurrences)
        .distinct()
    )
    protein_bundles = group_bundles.join(groups, "row_id").selectExpr(
        "experiment_id", "explode(proteins) AS uniprot_id", *BUNDLE_KEYS
    )
    return PeptideBundles(
        peptides.drop("n_rows"), materialize(protein_bundles.distinct())
    )
