"""Pathway-level aggregations: metabolites, enzyme coverage and links between reactions."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.graph.model import PropertyGraph
from omicweave.graph.search import Hop, traverse
from omicweave.operators.joins import flag_matches, many_to_many_skew_join, skew_join
from omicweave.plans.reactions.tables import (
    IS_PRODUCT,
    IS_SUBSTRATE,
    get_catalysts,
    get_participants,
    get_pathway_reactions,
)
from omicweave.sources.scratch import materialize


def summarize_pathway_metabolites(graph: PropertyGraph) -> DataFrame:
    """Count, per pathway and metabolite, the pathway's reactions that involve the metabolite."""
    hops = [Hop("INCLUDES", "reaction_id"), Hop("CONTAINS", "metabolite_id")]
    paths = traverse(graph, "Pathway", "pathway_id", hops)
    return paths.groupBy("pathway_id", "metabolite_id").agg(
        *named_columns(n_reactions="count(*)")
    )


def compute_enzyme_coverage(graph: PropertyGraph) -> DataFrame:
    """Compute each pathway's fraction of catalysed reactions, and list those without an enzyme in ``holes``."""
    pathway_reactions = get_pathway_reactions(graph)
    enzymes = get_catalysts(graph)
    reaction_stats = (
        flag_matches(pathway_reactions, enzymes, "reaction_id", "is_catalysed")
        .groupBy("pathway_id")
        .agg(
            *named_columns(
                n_reactions="count(*)",
                n_catalysed="count_if(is_catalysed)",
                holes="sort_array(collect_list(IF(is_catalysed, NULL, reaction_id)))",
            )
        )
    )
    protein_counts = (
        skew_join(pathway_reactions, enzymes, "reaction_id")
        .groupBy("pathway_id")
        .agg(*named_columns(n_proteins="count(DISTINCT protein_id)"))
    )
    count_columns = ["n_reactions", "n_catalysed", "n_proteins"]
    return (
        graph.nodes("Pathway", "pathway_id")
        .join(reaction_stats, "pathway_id", "left")
        .join(protein_counts, "pathway_id", "left")
        .fillna(0, count_columns)
        .select(
            "pathway_id",
            *count_columns,
            *named_columns(
                coverage="try_divide(n_catalysed, n_reactions)",
                holes="coalesce(holes, array())",
            ),
        )
    )


def build_reaction_links(graph: PropertyGraph) -> DataFrame:
    """Return pairs of reactions within a pathway where a product of the first is a substrate of the second.

    The join key includes both pathway and metabolite, so even a very common metabolite
    only pairs reactions from the same pathway.
    """
    participants = materialize(
        skew_join(
            get_pathway_reactions(graph),
            get_participants(graph, "edge_role"),
            "reaction_id",
        )
    )
    join_keys = ["pathway_id", "metabolite_id"]
    products = participants.filter(IS_PRODUCT).selectExpr(
        *join_keys, "reaction_id AS from_reaction_id"
    )
    substrates = participants.filter(IS_SUBSTRATE).selectExpr(
        *join_keys, "reaction_id AS to_reaction_id"
    )
    return (
        many_to_many_skew_join(products, substrates, join_keys)
        .groupBy("pathway_id", "from_reaction_id", "to_reaction_id")
        .agg(*named_columns(metabolite_ids="sort_array(collect_list(metabolite_id))"))
    )
