"""Queries that combine the experimental tables and the graphs of a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from omicweave.graph.store import GraphStore
from omicweave.plans.inputs import (
    load_compound_crosswalk,
    load_library_entries,
    load_metabolite_graph,
    load_reaction_graph,
)
from omicweave.plans.integration import (
    features,
    identifications,
    measurements,
    multiomics,
    names,
    response,
    spreading,
)
from omicweave.session import run_concurrently
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import read_table, write_table


def _read_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alignments")


def _read_protein_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_groups")


def load_annotations_into_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the required graph tables, then link experiments to the metabolites they identified."""
    graph = load_metabolite_graph(spark, data_dir)
    output = output or new_scratch_path(spark, "annotated")
    store = GraphStore(spark, output)
    store.merge(
        graph.schema.part(*identifications.REQUIRED_TABLES),
        graph.node_rows,
        graph.edge_rows,
    )
    result = identifications.load_annotations(
        _read_alignments(spark, data_dir),
        load_compound_crosswalk(spark, data_dir),
        store,
    )
    write_table(
        result.unlinked,
        output,
        f"unlinked_annotations/graph_version={result.graph_version}",
        if_exists="ignore",
    )
    return result.edges


def link_measurements_to_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the required graph tables, then link samples to the proteins and metabolites measured in them."""
    store = GraphStore(spark, output or new_scratch_path(spark, "measured"))
    merge_tasks = []
    for graph in (
        load_metabolite_graph(spark, data_dir),
        load_reaction_graph(spark, data_dir),
    ):
        required_schema = graph.schema.part(
            *measurements.TABLES_NEEDED[graph.schema.name]
        )
        merge_tasks.append(
            partial(
                store.merge,
                required_schema,
                graph.node_rows,
                graph.edge_rows if required_schema.edges else None,
            )
        )
    run_concurrently(spark, merge_tasks)
    result = measurements.link_measurements(
        _read_protein_groups(spark, data_dir), _read_alignments(spark, data_dir), store
    )
    write_table(
        result.unlinked,
        store.path,
        f"unlinked_samples/graph_version={result.graph_version}",
        if_exists="ignore",
    )
    return result.edges


def export_reference_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the spectral libraries as import files of reference features and their matches, and read them back."""
    output = output or new_scratch_path(spark, "features")
    features.export_features(
        load_library_entries(spark, data_dir),
        load_metabolite_graph(spark, data_dir),
        output,
    )
    return features.read_features(spark, output)


def experiment_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each experiment's identified metabolites by chemical class."""
    return identifications.class_profile(
        _read_alignments(spark, data_dir), load_metabolite_graph(spark, data_dir)
    )


def pathway_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pathways for over-representation of each experiment's identified metabolites."""
    return identifications.pathway_enrichment(
        _read_alignments(spark, data_dir), load_metabolite_graph(spark, data_dir)
    )


def resolve_names_by_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve annotation names to metabolites through their synonyms."""
    return names.resolve_by_synonym(
        _read_alignments(spark, data_dir), load_metabolite_graph(spark, data_dir)
    )


def approx_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match misspelled annotation names to known synonyms."""
    return names.suggest_spellings(
        _read_alignments(spark, data_dir), load_metabolite_graph(spark, data_dir)
    )


def link_graph_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the metabolites of the two graphs by name, and flag whether their formulas agree."""
    return names.link_graphs(
        load_reaction_graph(spark, data_dir), load_metabolite_graph(spark, data_dir)
    )


def pathway_protein_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate protein intensities by sample and pathway."""
    return multiomics.pathway_abundance(
        _read_protein_groups(spark, data_dir), load_reaction_graph(spark, data_dir)
    )


def reaction_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactions with both an enzyme and a metabolite detected in the same experiment."""
    graph = load_reaction_graph(spark, data_dir)
    return multiomics.reaction_evidence(
        _read_protein_groups(spark, data_dir), _read_alignments(spark, data_dir), graph
    )


def enzyme_metabolite_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each enzyme's abundance with that of the metabolites in its reactions."""
    graph = load_reaction_graph(spark, data_dir)
    return multiomics.enzyme_metabolite_correlation(
        _read_protein_groups(spark, data_dir), _read_alignments(spark, data_dir), graph
    )


def joint_pathway_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pathway's response to each experiment's treatment, combining enzyme and metabolite evidence."""
    graph = load_reaction_graph(spark, data_dir)
    return response.compute_joint_response(
        _read_protein_groups(spark, data_dir), _read_alignments(spark, data_dir), graph
    )


def annotate_peaks_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate unidentified peaks by propagating along reactions from each experiment's identified metabolites."""
    return spreading.annotate_by_network(
        _read_alignments(spark, data_dir), load_reaction_graph(spark, data_dir)
    )
