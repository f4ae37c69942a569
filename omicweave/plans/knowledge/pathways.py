"""Pathway profiles and similarity based on metabolite membership."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from omicweave.functions.expressions import named_columns
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.similarity import find_similar_sets
from omicweave.plans.knowledge.metabolites import get_super_classes


def get_pathway_members(graph: PropertyGraph, *properties: str) -> DataFrame:
    """Return the (``pathway_id``, ``metabolite_id``) membership pairs with the requested edge ``properties``."""
    return graph.edges(
        "CONTAINS_METABOLITE", "pathway_id", "metabolite_id", *properties
    )


def count_pathway_members(members: DataFrame) -> DataFrame:
    """Return ``n_members`` per ``pathway_id``. Empty pathways are omitted."""
    return members.groupBy("pathway_id").agg(*named_columns(n_members="count(*)"))


def feature_pathways(graph: PropertyGraph) -> DataFrame:
    """Map each known feature to the pathways of its matched metabolites, with the sources of those memberships."""
    matches = graph.edges("matches_to", "feature_id", "metabolite_id")
    mappings = (
        many_to_many_skew_join(
            matches, get_pathway_members(graph, "edge_source"), "metabolite_id"
        )
        .groupBy("feature_id", "pathway_id")
        .agg(
            *named_columns(
                n_metabolites="count(*)",
                edge_sources="sort_array(collect_set(edge_source))",
            )
        )
    )
    mappings = skew_join(
        mappings, graph.nodes("features", "feature_id", "feature_name"), "feature_id"
    )
    mappings = skew_join(
        mappings, graph.nodes("Pathway", "pathway_id", "pathway_name"), "pathway_id"
    )
    return mappings.selectExpr(
        "feature_id",
        "pathway_id",
        "feature_name",
        "pathway_name",
        "n_metabolites",
        "edge_sources",
    )


def class_composition(graph: PropertyGraph) -> DataFrame:
    """Compute the share of each pathway's metabolites in each chemical super class."""
    members = get_pathway_members(graph)
    counts = (
        skew_join(members, get_super_classes(graph), "metabolite_id")
        .groupBy("pathway_id", "class_id", "class_name")
        .agg(*named_columns(n_metabolites="count(*)"))
    )
    return skew_join(counts, count_pathway_members(members), "pathway_id").selectExpr(
        *counts.columns, "n_metabolites / n_members AS share"
    )


def ontology_profile(graph: PropertyGraph) -> DataFrame:
    """Return each pathway's ontology terms with their ``lift``: in-pathway frequency divided by overall frequency."""
    members = get_pathway_members(graph)
    ontology_edges = graph.edges("HAS_ONTOLOGY", "metabolite_id", "ontology_id")
    total_metabolites = (
        graph.nodes("Metabolite", "metabolite_id").groupBy().count().scalar()
    )
    term_frequencies = (
        ontology_edges.groupBy("ontology_id")
        .agg(*named_columns(n_tagged="count(*)"))
        .withColumn("overall_share", col("n_tagged") / total_metabolites)
        .join(graph.nodes("Ontology", "ontology_id", "ontology_type"), "ontology_id")
    )
    counts = (
        skew_join(members, ontology_edges, "metabolite_id")
        .groupBy("pathway_id", "ontology_id")
        .agg(*named_columns(n_metabolites="count(*)"))
    )
    counts = skew_join(
        skew_join(counts, count_pathway_members(members), "pathway_id"),
        term_frequencies,
        "ontology_id",
    )
    return counts.selectExpr(
        "pathway_id",
        "ontology_id",
        "ontology_type",
        "n_metabolites",
        "n_metabolites / n_members / overall_share AS lift",
    )


def find_redundant_pathways(
    graph: PropertyGraph, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all pathway pairs whose metabolite sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        get_pathway_members(graph).toDF("set_id", "item"), threshold
    )
    return pairs.withColumnsRenamed({"set_a": "pathway_a", "set_b": "pathway_b"})
