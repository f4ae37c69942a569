"""Queries for the individual tables of both graphs and the intermediate results of a load."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.graph import merge
from omicweave.graph.catalog import CHEM_PROPS
from omicweave.graph.schema import NODE_KEY
from omicweave.operators import keyed
from omicweave.plans.inputs import load_metabolite_graph, load_reaction_graph


def to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the masses in each chemical property row to numbers; unparseable values become null."""
    chem_props_rows = merge.filter_by_tables(
        load_metabolite_graph(spark, data_dir).node_rows, [CHEM_PROPS]
    )
    return merge.cast_numeric_properties(
        chem_props_rows.select("row_id", "node_key", "mw", "monoisotop_mass"),
        [CHEM_PROPS],
    )


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reaction graph's node rows, keeping the entire first row per key."""
    node_rows = load_reaction_graph(spark, data_dir).node_rows.filter(
        "node_key IS NOT NULL"
    )
    return keyed.first_per_key(node_rows, NODE_KEY, "row_id")


def merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reaction graph nodes with their typed properties."""
    view = load_reaction_graph(spark, data_dir)
    return merge.merge_nodes(view.node_rows, view.schema.nodes)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reaction graph's nodes from load 1 unchanged, plus new nodes from the other loads."""
    view = load_reaction_graph(spark, data_dir)
    existing, incoming = (
        merge.merge_nodes(
            view.node_rows.filter(load_filter),
            view.schema.nodes,
            ["load_no", "node_name"],
        )
        for load_filter in ("load_no = 1", "load_no != 1")
    )
    return keyed.insert_if_absent(existing, incoming, NODE_KEY)


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reaction graph's edge rows whose endpoints both exist, including duplicates."""
    view = load_reaction_graph(spark, data_dir)
    return merge.resolve_batch_endpoints(
        view.edge_rows, view.schema.edges, view.node_rows
    )


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reaction graph edges with their properties."""
    view = load_reaction_graph(spark, data_dir)
    return merge.merge_edges(view.edge_rows, view.schema.edges, view.node_rows)


def nodes_metabolite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metabolite nodes of the metabolite graph."""
    return load_metabolite_graph(spark, data_dir).table("Metabolite")


def nodes_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metabolite synonym nodes."""
    return load_metabolite_graph(spark, data_dir).table("Synonym")


def nodes_chem_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chemical property nodes: structure, masses and formula."""
    return load_metabolite_graph(spark, data_dir).table("Chem_Props")


def nodes_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chemical class nodes at all hierarchy levels."""
    return load_metabolite_graph(spark, data_dir).table("Class")


def nodes_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pathway nodes of the metabolite graph."""
    return load_metabolite_graph(spark, data_dir).table("Pathway")


def nodes_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ontology term nodes, which describe metabolite location and function."""
    return load_metabolite_graph(spark, data_dir).table("Ontology")


def nodes_reference_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference feature nodes, measured from known compounds."""
    return load_metabolite_graph(spark, data_dir).table("Reference_Feature")


def nodes_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample nodes with their condition, replicate and ion mode."""
    return load_metabolite_graph(spark, data_dir).table("Sample")


def nodes_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment nodes with their instruments."""
    return load_metabolite_graph(spark, data_dir).table("Experiment")


def nodes_rxn_metabolite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metabolite nodes of the reaction graph."""
    return load_reaction_graph(spark, data_dir).table("Metabolite")


def nodes_rxn_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reaction nodes of the reaction graph."""
    return load_reaction_graph(spark, data_dir).table("Reaction")


def nodes_rxn_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pathway nodes of the reaction graph."""
    return load_reaction_graph(spark, data_dir).table("Pathway")


def nodes_rxn_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protein nodes of the reaction graph with their genes."""
    return load_reaction_graph(spark, data_dir).table("Protein")


def edges_has_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from metabolites to their chemical classes."""
    return load_metabolite_graph(spark, data_dir).table("HAS_CLASS")


def edges_contains_metabolite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from pathways to their metabolites."""
    return load_metabolite_graph(spark, data_dir).table("CONTAINS_METABOLITE")


def edges_has_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from metabolites to their ontology terms."""
    return load_metabolite_graph(spark, data_dir).table("HAS_ONTOLOGY")


def edges_has_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from metabolites to their synonyms."""
    return load_metabolite_graph(spark, data_dir).table("HAS_SYNONYM")


def edges_has_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from metabolites to their chemical properties."""
    return load_metabolite_graph(spark, data_dir).table("HAS_PROPERTIES")


def edges_feature_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from reference features to the metabolites they match."""
    return load_metabolite_graph(spark, data_dir).table("matches_to")


def edges_sample_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from samples to their experiments."""
    return load_metabolite_graph(spark, data_dir).table("part_of")


def edges_rxn_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from reactions to their metabolites, with each metabolite's role."""
    return load_reaction_graph(spark, data_dir).table("CONTAINS")


def edges_rxn_includes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from pathways to their reactions."""
    return load_reaction_graph(spark, data_dir).table("INCLUDES")


def edges_rxn_catalyzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from proteins to the reactions they catalyze."""
    return load_reaction_graph(spark, data_dir).table("CATALYZES")
