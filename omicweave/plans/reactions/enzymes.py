"""Gene-metabolite summaries and candidate enzyme prediction for reactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from omicweave.functions.expressions import named_columns
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import skew_join
from omicweave.operators.ordered import add_row_numbers
from omicweave.plans.reactions.tables import (
    IS_PRODUCT,
    IS_SUBSTRATE,
    get_catalysts,
    get_participants,
)
from omicweave.sources.scratch import materialize

# Smoothing term added to each context's reaction count, so that a single observation can't give a score of 1.
_PRIOR_REACTIONS = 2


def summarize_gene_metabolites(graph: PropertyGraph) -> DataFrame:
    """Count, per gene and metabolite, the gene's reactions that involve, consume and produce the metabolite."""
    genes = graph.nodes("Protein", "protein_id", "gene_name").filter("gene_name != ''")
    gene_reactions = (
        skew_join(get_catalysts(graph), genes, "protein_id")
        .select("gene_name", "reaction_id")
        .distinct()
    )
    return (
        skew_join(gene_reactions, get_participants(graph, "edge_role"), "reaction_id")
        .groupBy("gene_name", "metabolite_id")
        .agg(
            *named_columns(
                n_reactions="count(*)",
                n_consuming=f"count_if({IS_SUBSTRATE})",
                n_producing=f"count_if({IS_PRODUCT})",
            )
        )
    )


def suggest_enzymes(
    graph: PropertyGraph, n_candidates: int = 10, hidden: Column | None = None
) -> DataFrame:
    """Rank the proteins most likely to catalyse each reaction, excluding its known enzymes.

    Enzymes tend to stay within a pathway and to act on the same metabolites. A reaction's *contexts* are
    its pathways and metabolites. A protein's score is the maximum, over those contexts, of the smoothed
    fraction of the context's reactions that it catalyses.

    ``hidden`` is a predicate on ``row_id`` that selects known edges to hold out from training;
    ``is_hidden_edge`` flags the held-out edges that were recovered.
    """
    is_hidden = lit(False) if hidden is None else hidden
    known_edges = materialize(
        get_catalysts(graph, "row_id")
        .withColumn("is_hidden_edge", is_hidden)
        .drop("row_id")
    )
    rank_window = Window.partitionBy("reaction_id").orderBy(desc("score"), "protein_id")
    return (
        _score_candidates(
            _build_reaction_contexts(graph),
            known_edges.filter("NOT is_hidden_edge"),
            n_candidates,
        )
        .groupBy("reaction_id", "protein_id")
        .agg(*named_columns(score="max(score)"))
        .join(known_edges, ["reaction_id", "protein_id"], "left")
        .filter("is_hidden_edge IS NOT FALSE")
        .withColumn("candidate_rank", row_number().over(rank_window))
        .filter(f"candidate_rank <= {n_candidates}")
        .selectExpr(
            "reaction_id",
            "candidate_rank",
            "protein_id",
            "score",
            "is_hidden_edge IS TRUE AS is_hidden_edge",
        )
    )


def _build_reaction_contexts(graph: PropertyGraph) -> DataFrame:
    includes = graph.schema.edge("INCLUDES")
    contains = graph.schema.edge("CONTAINS")
    is_pathway_edge = f"file_name = '{includes.file_name}'"
    return materialize(
        graph.stacked_edges([includes, contains]).selectExpr(
            f"IF({is_pathway_edge}, dst_key, src_key) AS reaction_id",
            f"IF({is_pathway_edge}, concat('pathway ', src_key), concat('metabolite ', dst_key)) AS context",
        )
    )


def _score_candidates(
    contexts: DataFrame, enzymes: DataFrame, n_candidates: int
) -> DataFrame:
    """Return scored (reaction, protein) rows that are guaranteed to include each reaction's top candidates.

    A context such as water covers most proteins, so joining its reactions to all of them would be
    quadratic. A protein ranked below ``n_candidates`` other candidates in its best context can't make
    the top N, so each reaction joins only the top ``n_candidates`` rows per context, plus one more row
    for each of its known enzymes.
    """
    context_sizes = contexts.groupBy("context").agg(
        *named_columns(n_reactions="count(*)")
    )
    negated_counts = (
        skew_join(contexts, enzymes, "reaction_id")
        .groupBy("context", "protein_id")
        .agg(*named_columns(deficit="-count(*)"))
    )
    scored = skew_join(negated_counts, context_sizes, "context").select(
        "*", *named_columns(score=f"-deficit / (n_reactions + {_PRIOR_REACTIONS})")
    )
    rankings = add_row_numbers(
        scored, ["context"], ["deficit", "protein_id"], "place", start=1
    )

    ranking_sizes = rankings.groupBy("context").agg(*named_columns(n_ranked="count(*)"))
    enzyme_counts = enzymes.groupBy("reaction_id").agg(*named_columns(n_own="count(*)"))
    max_rank_expr = f"least(n_ranked, {n_candidates} + coalesce(n_own, 0))"
    rank_keys = skew_join(
        skew_join(contexts, ranking_sizes, "context"),
        enzyme_counts,
        "reaction_id",
        "left",
    ).selectExpr(
        "reaction_id", "context", f"explode(sequence(1L, {max_rank_expr})) AS place"
    )
    return skew_join(rank_keys, rankings, ["context", "place"])
