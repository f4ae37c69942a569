"""Accessors for the reaction graph's three edge tables, with the column names used by queries."""

from pyspark.sql import DataFrame

from omicweave.graph.model import PropertyGraph

IS_SUBSTRATE = "edge_role = 'substrate'"
IS_PRODUCT = "edge_role = 'product'"
MEMBER_KEYS = ("member_label", "member_key")


def get_participants(graph: PropertyGraph, *properties: str) -> DataFrame:
    """Return a (``reaction_id``, ``metabolite_id``) row for each metabolite that takes part in a reaction."""
    return graph.edges("CONTAINS", "reaction_id", "metabolite_id", *properties)


def get_pathway_reactions(graph: PropertyGraph) -> DataFrame:
    """Return a (``pathway_id``, ``reaction_id``) row for each reaction in a pathway."""
    return graph.edges("INCLUDES", "pathway_id", "reaction_id")


def get_catalysts(graph: PropertyGraph, *properties: str) -> DataFrame:
    """Return a (``protein_id``, ``reaction_id``) row for each reaction that a protein catalyses."""
    return graph.edges("CATALYZES", "protein_id", "reaction_id", *properties)


def get_reaction_members(graph: PropertyGraph) -> DataFrame:
    """Return a (``reaction_id``, ``member_label``, ``member_key``) row for each metabolite and protein of a reaction."""
    metabolites = get_participants(graph).selectExpr(
        "reaction_id", "'Metabolite'", "metabolite_id"
    )
    proteins = get_catalysts(graph).selectExpr("reaction_id", "'Protein'", "protein_id")
    return metabolites.union(proteins).toDF("reaction_id", *MEMBER_KEYS)
