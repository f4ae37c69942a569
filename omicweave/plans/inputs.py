"""Load graphs and lookup tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.functions.expressions import is_in
from omicweave.graph.catalog import METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.model import ImportView
from omicweave.plans.metabolomics.crosswalk import extract_crosswalk
from omicweave.plans.metabolomics.libraries import ION_MODES
from omicweave.sources.tables import read_table


def load_metabolite_graph(spark: SparkSession, data_dir: str) -> ImportView:
    """Return a view of the metabolite graph over all loads in ``met_nodes`` and ``met_edges``."""
    nodes = read_table(spark, data_dir, "met_nodes")
    edges = read_table(spark, data_dir, "met_edges")
    return ImportView(METABOLITE_GRAPH, nodes, edges)


def load_reaction_graph(spark: SparkSession, data_dir: str) -> ImportView:
    """Return a view of the reaction graph over all loads in ``rxn_nodes`` and ``rxn_edges``."""
    nodes = read_table(spark, data_dir, "rxn_nodes")
    edges = read_table(spark, data_dir, "rxn_edges")
    return ImportView(REACTION_GRAPH, nodes, edges)


def load_compound_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the compound crosswalk from the ``structures`` table."""
    return extract_crosswalk(read_table(spark, data_dir, "structures"))


def load_library_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entries of the positive and negative ion mode spectral libraries."""
    return read_table(spark, data_dir, "library_compounds").filter(
        is_in("library_file", ION_MODES)
    )
