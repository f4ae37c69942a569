"""Protein identification: target-decoy FDR estimation and protein inference from shared peptides."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_agg, lit

from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import is_finite
from omicweave.functions.text import is_present
from omicweave.operators.components import cluster_items
from omicweave.operators.joins import skew_join
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.operators.set_cover import greedy_set_cover
from omicweave.operators.similarity import find_similar_sets
from omicweave.plans.proteomics.edges import (
    filter_groups_with_evidence,
    build_peptide_protein_pairs,
    with_token_sets,
)
from omicweave.plans.proteomics.groups import DECOY_PREFIX

PEPTIDE_KEYS = ["experiment_id", "peptide_sequence"]
PROTEIN_KEYS = ["experiment_id", "uniprot_id"]
_SCORE_KEYS = ["experiment_id", "score"]

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LG_K = 14


def filter_scored_groups(groups: DataFrame) -> DataFrame:
    """Keep the groups that have protein IDs and a finite score, and add an ``is_decoy`` column."""
    valid_groups = groups.filter(is_finite("score") & is_present("protein_ids"))
    return valid_groups.withColumn(
        "is_decoy", col("protein_ids").startswith(DECOY_PREFIX)
    )


def compute_decoy_q_values(groups: DataFrame) -> DataFrame:
    """Compute each group's q-value: the lowest false discovery rate (FDR) at which its experiment accepts it.

    The FDR at a score is the ratio of decoys to targets with that score or higher, capped at 1.
    """
    scored_groups = filter_scored_groups(groups).select(
        "row_id", *_SCORE_KEYS, "is_decoy"
    )
    return skew_join(
        scored_groups, compute_q_values_by_score(scored_groups), _SCORE_KEYS
    ).select(*scored_groups.columns, "q_value")


def compute_q_values_by_score(scored_df: DataFrame) -> DataFrame:
    """Compute the ``q_value`` per ``experiment_id`` and ``score`` from rows with an ``is_decoy`` flag."""
    counts = scored_df.groupBy(*_SCORE_KEYS).agg(
        *named_columns(
            n_decoys="count_if(is_decoy)", n_targets="count_if(NOT is_decoy)"
        )
    )
    q_values = (
        SlicedGroups.of(counts, ["experiment_id"], ["score"])
        .with_totals(
            decoys=WindowAggregate("sum", "n_decoys", "from_row"),
            targets=WindowAggregate("sum", "n_targets", "from_row"),
        )
        .with_totals(
            q_value=WindowAggregate("min", "least(try_divide(decoys, targets), 1D)")
        )
        .rows()
    )
    return q_values.select(*_SCORE_KEYS, "q_value")


def assign_razor_peptides(groups: DataFrame) -> DataFrame:
    """Count the groups and proteins that share each peptide, and assign it to the group with the most peptides."""
    assignments = (
        filter_groups_with_evidence(groups)
        .selectExpr(
            "experiment_id",
            "struct(-size(peptides) AS deficit, row_id, proteins[0] AS leader) AS claim",
            "peptides",
        )
        .selectExpr("experiment_id", "claim", "explode(peptides) AS peptide_sequence")
        .groupBy(*PEPTIDE_KEYS)
        .agg(*named_columns(n_groups="count(*)", razor="min(claim)"))
    )
    protein_counts = (
        build_peptide_protein_pairs(groups)
        .groupBy(*PEPTIDE_KEYS)
        .agg(*named_columns(n_proteins="count(DISTINCT uniprot_id)"))
    )
    return assignments.join(protein_counts.hint("merge"), PEPTIDE_KEYS).selectExpr(
        *PEPTIDE_KEYS,
        "n_groups",
        "n_proteins",
        "razor.row_id AS razor_row_id",
        "razor.leader AS leading_protein",
    )


def cluster_proteins(groups: DataFrame) -> DataFrame:
    """Cluster each experiment's proteins into connected components linked by shared peptides.

    Proteins and peptides are both linked through their group, so the cost scales with the sum of the two list
    lengths rather than their product.
    """
    clustered_items = cluster_items(
        filter_groups_with_evidence(groups)
        .selectExpr(
            "row_id",
            "experiment_id",
            "stack(2, proteins, true, peptides, false) AS (names, is_protein)",
        )
        .selectExpr(
            "row_id AS holder", "explode(names) AS name", "experiment_id", "is_protein"
        )
    )
    proteins = clustered_items.filter("is_protein").selectExpr(
        "cluster", "experiment_id", "name AS uniprot_id"
    )
    cluster_stats = proteins.groupBy("cluster").agg(
        *named_columns(cluster_id="min(uniprot_id)", n_proteins="count(*)")
    )
    peptide_counts = (
        clustered_items.filter("NOT is_protein")
        .groupBy("cluster")
        .agg(*named_columns(n_peptides="count(*)"))
    )
    return skew_join(
        proteins, cluster_stats.join(peptide_counts, "cluster"), "cluster"
    ).drop("cluster")


def select_parsimonious_proteins(groups: DataFrame) -> DataFrame:
    """Select a small set of proteins that explains all peptides of each experiment, using greedy set cover."""
    candidate_sets = filter_groups_with_evidence(groups).selectExpr(
        "experiment_id AS problem", "proteins AS set_ids", "peptides AS items"
    )
    return greedy_set_cover(candidate_sets).toDF(
        *PROTEIN_KEYS, "n_peptides", "n_explained"
    )


def find_similar_proteins(
    groups: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all protein pairs whose peptide sets, pooled across experiments, meet the similarity ``threshold``."""
    memberships = build_peptide_protein_pairs(groups).selectExpr(
        "uniprot_id AS set_id", "peptide_sequence AS item"
    )
    return find_similar_sets(memberships.distinct(), threshold).withColumnsRenamed(
        {"set_a": "protein_a", "set_b": "protein_b"}
    )


def estimate_distinct_tokens(groups: DataFrame) -> DataFrame:
    """Estimate distinct peptide and protein counts, per experiment and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The overall row merges the per-experiment sketches.
    """
    tokenized_groups = with_token_sets(groups)
    sketches = groups.groupBy("experiment_id").agg(*named_columns(n_rows="count(*)"))
    for token_column in ("peptides", "proteins"):
        exploded = tokenized_groups.selectExpr(
            "experiment_id", f"explode({token_column}) AS token"
        )
        token_sketches = exploded.groupBy("experiment_id").agg(
            hll_sketch_agg("token", _SKETCH_LG_K).alias(token_column)
        )
        sketches = sketches.join(token_sketches.hint("merge"), "experiment_id", "left")

    def estimate_expr(sketch_column: str) -> str:
        # Merging a sketch with itself makes the estimate independent of row order.
        return f"coalesce(hll_sketch_estimate(hll_union({sketch_column}, {sketch_column})), 0)"

    overall = sketches.agg(
        *named_columns(
            experiment_id="CAST(NULL AS STRING)",
            n_rows="coalesce(sum(n_rows), 0)",
            peptides="hll_union_agg(peptides)",
            proteins="hll_union_agg(proteins)",
            scope="'all'",
        )
    )
    return overall.unionByName(sketches.withColumn("scope", lit("experiment"))).select(
        "scope",
        "experiment_id",
        "n_rows",
        *named_columns(
            n_peptides=estimate_expr("peptides"), n_proteins=estimate_expr("proteins")
        ),
    )
