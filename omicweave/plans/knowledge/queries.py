"""Query entry points that load the metabolite graph from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.graph.import_files import write_import_folder
from omicweave.plans.inputs import load_metabolite_graph
from omicweave.plans.knowledge import metabolites, models, pathways, studies, subgraph
from omicweave.sources.scratch import new_scratch_path


def export_pathway_subgraph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    category: str = "disease",
) -> DataFrame:
    """Write import files for the subgraph of one pathway category and return the exported elements."""
    pathway_graph = subgraph.extract_pathway_subgraph(
        load_metabolite_graph(spark, data_dir), category
    )
    write_import_folder(
        pathway_graph.schema,
        pathway_graph.node_rows,
        pathway_graph.edge_rows,
        output or new_scratch_path(spark, "subgraph"),
    )
    return pathway_graph.elements()


def metabolite_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized profile row per metabolite."""
    return metabolites.metabolite_profiles(load_metabolite_graph(spark, data_dir))


def ambiguous_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonyms that map to more than one metabolite."""
    return metabolites.ambiguous_synonyms(load_metabolite_graph(spark, data_dir))


def stereoisomer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group metabolites that share an InChIKey skeleton but differ in the full key."""
    return metabolites.stereoisomer_groups(load_metabolite_graph(spark, data_dir))


def formula_mass_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stated masses against the masses computed from formulas."""
    return metabolites.formula_mass_check(load_metabolite_graph(spark, data_dir))


def ontology_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stated member counts of ontology terms with the graph."""
    return metabolites.ontology_count_check(load_metabolite_graph(spark, data_dir))


def feature_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each known feature to the pathways of its matched metabolites."""
    return pathways.feature_pathways(load_metabolite_graph(spark, data_dir))


def pathway_class_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each pathway by the super classes of its metabolites."""
    return pathways.class_composition(load_metabolite_graph(spark, data_dir))


def pathway_ontology_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each pathway by the ontology terms of its metabolites."""
    return pathways.ontology_profile(load_metabolite_graph(spark, data_dir))


def pathway_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pathway pairs whose metabolite sets have a Jaccard similarity of at least 0.5."""
    return pathways.find_redundant_pathways(load_metabolite_graph(spark, data_dir))


def experiment_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each experiment's samples by condition and ion mode."""
    return studies.experiment_design(load_metabolite_graph(spark, data_dir))


def predict_metabolite_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict super classes from formulas, including for unclassified metabolites."""
    return models.predict_super_class(load_metabolite_graph(spark, data_dir))


def graph_node_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for every node, for similarity search and downstream models."""
    return models.node_embeddings(load_metabolite_graph(spark, data_dir))
