"""Join proteins and metabolites of the same experiment through the reaction graph.

Very common metabolites occur in most reactions and most experiments. To avoid a join explosion between
the two, the joins start from the proteins and only then look up metabolites by experiment and key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from omicweave.functions.across import array_of, valid_intensity
from omicweave.functions.expressions import named_columns
from omicweave.functions.text import distinct_tokens, split_list
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.statistics import pearson_corr_expr
from omicweave.plans.integration.names import get_named_peaks, with_normalized_name
from omicweave.plans.metabolomics.annotations import HEIGHT_PREFIX
from omicweave.plans.proteomics.groups import (
    sample_name_at,
    get_sample_names,
    measured_intensity_exprs,
)
from omicweave.plans.reactions.tables import get_catalysts, get_pathway_reactions

_EXPERIMENT_NAME_KEY = ["experiment_id", "folded_name"]


def pathway_abundance(groups: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Sum measured protein intensities per sample and pathway, counting each protein group once per pathway."""
    protein_pathways = (
        skew_join(get_catalysts(graph), get_pathway_reactions(graph), "reaction_id")
        .drop("reaction_id")
        .distinct()
    )
    group_proteins = groups.select(
        "row_id", explode(distinct_tokens("protein_ids")).alias("protein_id")
    )
    group_pathways = (
        skew_join(group_proteins, materialize_join_side(protein_pathways), "protein_id")
        .drop("protein_id")
        .distinct()
    )
    intensities = groups.select(
        "row_id",
        "experiment_id",
        *named_columns(signals=array_of(measured_intensity_exprs(groups))),
    )
    return (
        skew_join(group_pathways, intensities, "row_id")
        .selectExpr(
            "experiment_id", "pathway_id", "posexplode(signals) AS (position, signal)"
        )
        .filter("signal IS NOT NULL")
        .groupBy("experiment_id", "position", "pathway_id")
        .agg(*named_columns(n_groups="count(*)", total_intensity="sum(signal)"))
        .withColumn("position", sample_name_at(groups, "position"))
        .withColumnRenamed("position", "sample_name")
    )


def reaction_evidence(
    groups: DataFrame, alignments: DataFrame, graph: PropertyGraph
) -> DataFrame:
    """Return reactions with both an enzyme and a metabolite detected in one experiment, with the detected IDs."""
    evidence_key = ["experiment_id", "reaction_id"]
    proteins = groups.select(
        "experiment_id", explode(distinct_tokens("protein_ids")).alias("protein_id")
    ).distinct()
    enzyme_evidence = (
        skew_join(proteins, materialize_join_side(get_catalysts(graph)), "protein_id")
        .groupBy(*evidence_key)
        .agg(*named_columns(protein_ids="sort_array(collect_list(protein_id))"))
    )
    candidates = skew_join(
        enzyme_evidence.select(*evidence_key),
        _get_named_participants(graph),
        "reaction_id",
    )
    detected = skew_join(
        candidates,
        get_named_peaks(alignments).select(*_EXPERIMENT_NAME_KEY).distinct(),
        _EXPERIMENT_NAME_KEY,
        "left_semi",
    )
    metabolite_evidence = detected.groupBy(*evidence_key).agg(
        *named_columns(metabolite_ids="sort_array(collect_list(metabolite_id))")
    )
    return enzyme_evidence.join(metabolite_evidence, evidence_key)


def enzyme_metabolite_correlation(
    groups: DataFrame, alignments: DataFrame, graph: PropertyGraph, min_samples: int = 4
) -> DataFrame:
    """Correlate each enzyme with each metabolite of its reactions, across an experiment's samples.

    Protein values come from the first group that lists the protein, and metabolite values from the first
    confident peak with a matching name. The correlation uses log2 values from samples where both are measured.
    """
    group_proteins = groups.select(
        "row_id",
        "experiment_id",
        "protein_ids",
        *named_columns(amounts=array_of(measured_intensity_exprs(groups))),
    )
    group_proteins = group_proteins.withColumn(
        "protein_id", explode(split_list("protein_ids"))
    )
    intensities = first_per_key(
        group_proteins, ["experiment_id", "protein_id"], "row_id", ["amounts"]
    )
    aligned_heights_expr = array_of(
        valid_intensity(HEIGHT_PREFIX + sample) for sample in get_sample_names(groups)
    )
    peaks = get_named_peaks(alignments).withColumn(
        "heights", expr(aligned_heights_expr)
    )
    heights = first_per_key(peaks, _EXPERIMENT_NAME_KEY, "row_id", ["heights"])

    enzyme_metabolite_pairs = (
        skew_join(get_catalysts(graph), _get_named_participants(graph), "reaction_id")
        .drop("reaction_id")
        .distinct()
    )
    return (
        skew_join(
            skew_join(
                intensities,
                materialize_join_side(enzyme_metabolite_pairs),
                "protein_id",
            ),
            heights,
            _EXPERIMENT_NAME_KEY,
        )
        .selectExpr("*", "posexplode(amounts) AS (position, amount)")
        .select("*", *named_columns(x="log2(amount)", y="log2(heights[position])"))
        .filter("amount IS NOT NULL AND heights[position] IS NOT NULL")
        .groupBy("experiment_id", "protein_id", "metabolite_id")
        .agg(
            *named_columns(
                n_samples="int(count(*))", correlation=pearson_corr_expr("x", "y")
            )
        )
        .filter(f"n_samples >= {min_samples}")
    )


def _get_named_participants(graph: PropertyGraph) -> DataFrame:
    participants = graph.targets(
        "CONTAINS", "reaction_id", "metabolite_id", "node_name"
    )
    return with_normalized_name(participants, "node_name").drop("node_name")
