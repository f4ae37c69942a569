"""Query entry points for the reaction graph loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from omicweave.graph import neighbourhoods, search
from omicweave.graph.deliveries import list_load_numbers
from omicweave.graph.search import Hop
from omicweave.graph.store import GraphStore
from omicweave.plans.inputs import load_reaction_graph
from omicweave.plans.reactions import changes, enzymes, network, pathways
from omicweave.sources.records import from_records
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import read_table

DEFAULT_GENE = "vuxA"
UNKNOWN_PRODUCT = "protein of unknown function"


def _read_compound_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "library_compounds")
        .select("compound_name")
        .filter("compound_name != ''")
    )


def find_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gene: str = DEFAULT_GENE,
) -> DataFrame:
    """Merge the graph's nodes into a store, then look up the proteins of one gene."""
    graph = load_reaction_graph(spark, data_dir)
    store = GraphStore(spark, output or new_scratch_path(spark, "store"))
    store.merge(graph.schema, graph.node_rows, None)
    proteins = search.find_nodes(
        store.open(graph.schema.name), "Protein", gene_name=gene
    )
    return proteins.selectExpr(
        "node_key AS protein_id", "node_name AS product", "gene_name AS gene"
    )


def find_nodes_by_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the compound names in the spectral libraries against the graph's metabolites."""
    compound_names = _read_compound_names(spark, data_dir)
    matches = search.find_nodes_by_values(
        load_reaction_graph(spark, data_dir), "Metabolite", "node_name", compound_names
    )
    return matches.selectExpr(
        "node_name AS compound_name",
        "node_key AS metabolite_id",
        "chemical_formula",
        "molecular_weight",
    )


def search_neighbourhoods(
    spark: SparkSession, data_dir: str, output: str | None = None, radius: int = 2
) -> DataFrame:
    """Store the graph, then return the neighbourhoods of the default gene, unknown products and library compounds."""
    graph = load_reaction_graph(spark, data_dir)
    store = GraphStore(spark, output or new_scratch_path(spark, "store"))
    store.merge(graph.schema, graph.node_rows, graph.edge_rows)
    default_terms = from_records(
        spark, [{"term": DEFAULT_GENE}, {"term": UNKNOWN_PRODUCT}], "term STRING"
    )
    terms = default_terms.union(_read_compound_names(spark, data_dir))
    return neighbourhoods.search_neighbourhoods(
        store.open(graph.schema.name), terms, radius, "node_name"
    )


def publish_pathway_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the loads to a store sequentially and return the pathway membership change log."""
    graph = load_reaction_graph(spark, data_dir)
    store = GraphStore(spark, output or new_scratch_path(spark, "store"))
    for load_no in list_load_numbers(graph):
        load_dfs = (
            df.filter(f"load_no = {load_no}")
            for df in (graph.node_rows, graph.edge_rows)
        )
        changes.publish_load(store, load_no, *load_dfs)
    return changes.read_pathway_changes(store)


def traverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pathway-to-pathway walk through a shared enzyme."""
    hops = [
        Hop("INCLUDES", "reaction_id"),
        Hop("CATALYZES", "protein_id", backwards=True),
        Hop("CATALYZES", "next_reaction_id"),
        Hop("INCLUDES", "next_pathway_id", backwards=True),
    ]
    return search.traverse(
        load_reaction_graph(spark, data_dir), "Pathway", "pathway_id", hops
    )


def downstream_metabolites(
    spark: SparkSession, data_dir: str, gene: str = DEFAULT_GENE
) -> DataFrame:
    """Return the metabolites downstream of one gene's enzymes, with their distance in reactions."""
    return network.find_downstream_metabolites(
        load_reaction_graph(spark, data_dir), gene
    )


def predict_missing_enzymes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict candidate enzymes for every reaction, holding out 10% of the known edges for validation."""
    return enzymes.suggest_enzymes(
        load_reaction_graph(spark, data_dir), hidden=expr("row_id % 10 = 0")
    )


def pathway_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pathway's metabolites with their reaction counts."""
    return pathways.summarize_pathway_metabolites(load_reaction_graph(spark, data_dir))


def pathway_enzyme_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pathway's enzyme coverage and the reactions that have no known enzyme."""
    return pathways.compute_enzyme_coverage(load_reaction_graph(spark, data_dir))


def pathway_reaction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-to-substrate links between reactions within each pathway."""
    return pathways.build_reaction_links(load_reaction_graph(spark, data_dir))


def gene_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metabolites that each gene's enzymes consume and produce."""
    return enzymes.summarize_gene_metabolites(load_reaction_graph(spark, data_dir))


def dead_end_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metabolites that are never produced or never consumed."""
    return network.find_dead_ends(load_reaction_graph(spark, data_dir))


def metabolite_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each metabolite."""
    return network.compute_centrality(load_reaction_graph(spark, data_dir))


def producible_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first round, if any, in which each metabolite can be produced from the network's nutrients."""
    return network.find_producible_metabolites(load_reaction_graph(spark, data_dir))


def interconvertible_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group metabolites into pools whose members can all be converted into one another."""
    return network.find_interconvertible_pools(load_reaction_graph(spark, data_dir))


def network_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the metabolite network into densely connected modules."""
    return network.detect_modules(load_reaction_graph(spark, data_dir))
