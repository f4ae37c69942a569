"""Proteomics queries over the ``protein_groups`` and ``peptide_matches`` tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from omicweave.graph.catalog import PROTEOMICS_GRAPH
from omicweave.graph.store import GraphStore
from omicweave.plans.proteomics import (
    abundance,
    edges,
    export,
    identification,
    imputation,
    presence,
    profiles,
    spectra,
)
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import read_table, write_table


def _read_protein_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_groups")


def export_proteomics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four graph import files of each experiment and return a summary of their contents."""
    groups = _read_protein_groups(spark, data_dir)
    output = output or new_scratch_path(spark, "export")
    return export.summarize_export(
        spark, output, export.export_experiments(groups, output)
    )


def load_proteomics_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all experiments into a stored proteomics graph and return its edges."""
    store = GraphStore(spark, output or new_scratch_path(spark, "store"))
    edges.load_proteomics_graph(_read_protein_groups(spark, data_dir), store)
    stored_edges = store.open(PROTEOMICS_GRAPH.name).edge_rows
    return stored_edges.selectExpr(
        "file_name AS edge_type", "src_key", "dst_key", "lfq_intensity"
    )


def peptide_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the registry table that maps each peptide to a stable ID across all experiments."""
    return write_table(
        edges.build_peptide_registry(_read_protein_groups(spark, data_dir)),
        output,
        "peptide_registry",
    )


def expand_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the protein and peptide lists into one row per token, with its source position."""
    return edges.explode_list_columns(_read_protein_groups(spark, data_dir))


def peptide_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's peptides, numbered in order of first appearance."""
    return edges.build_peptide_catalog(_read_protein_groups(spark, data_dir))


def experiment_peptides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge from each experiment to each peptide identified in it."""
    return edges.build_experiment_peptide_edges(_read_protein_groups(spark, data_dir))


def protein_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw inference edges: the cross product of each group's proteins and peptides."""
    return edges.build_inference_edges(_read_protein_groups(spark, data_dir))


def protein_quantification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quantification edge for each protein and each sample in which it was detected."""
    return edges.build_quantification_edges(_read_protein_groups(spark, data_dir))


def sample_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize depth, missing values and contamination per sample."""
    return abundance.summarize_sample_quality(_read_protein_groups(spark, data_dir))


def normalize_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale intensities to a common median within each experiment."""
    return abundance.normalize_intensities(_read_protein_groups(spark, data_dir))


def differential_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treated-versus-control differential abundance for each protein group, with q-values."""
    return abundance.compute_differential_abundance(
        _read_protein_groups(spark, data_dir)
    )


def sample_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the samples of each experiment."""
    return abundance.compute_sample_correlation(_read_protein_groups(spark, data_dir))


def top_proteins_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most abundant protein groups per sample."""
    return abundance.get_top_proteins(_read_protein_groups(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five intensity percentiles per sample."""
    return abundance.estimate_intensity_quantiles(_read_protein_groups(spark, data_dir))


def decoy_q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein group's q-value from the target-decoy false discovery rate."""
    return identification.compute_decoy_q_values(_read_protein_groups(spark, data_dir))


def razor_peptides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each peptide to the matching protein group with the most peptides."""
    return identification.assign_razor_peptides(_read_protein_groups(spark, data_dir))


def protein_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each experiment's proteins by shared peptides."""
    return identification.cluster_proteins(_read_protein_groups(spark, data_dir))


def parsimonious_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of proteins that explains each experiment's peptides."""
    return identification.select_parsimonious_proteins(
        _read_protein_groups(spark, data_dir)
    )


def approx_similar_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find protein pairs that share at least 80% of their peptides."""
    return identification.find_similar_proteins(_read_protein_groups(spark, data_dir))


def approx_distinct_peptides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct peptide and protein counts."""
    return identification.estimate_distinct_tokens(
        _read_protein_groups(spark, data_dir)
    )


def probabilistic_protein_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each protein is present in each experiment."""
    return presence.compute_protein_probabilities(
        _read_protein_groups(spark, data_dir),
        read_table(spark, data_dir, "peptide_matches"),
    )


def quantify_proteins_from_spectra(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return spectral counts per sample and indistinguishable protein group, and write them as quantification edges."""
    matches = read_table(spark, data_dir, "peptide_matches")
    output = output or new_scratch_path(spark, "export")
    return spectra.quantify_from_spectra(
        matches, _read_protein_groups(spark, data_dir), output
    ).counts


def coregulated_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to ten proteins whose abundance correlates with each protein's across all experiments."""
    return profiles.find_coregulated_proteins(_read_protein_groups(spark, data_dir))


def impute_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing intensities, holding out ``treat_2`` in 20% of the rows for validation."""
    holdout = imputation.Holdout("treat_2", expr("row_id % 5 = 0"))
    return imputation.impute_intensities(_read_protein_groups(spark, data_dir), holdout)


def cluster_protein_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign protein groups to six k-means clusters by response profile."""
    return profiles.cluster_profiles(_read_protein_groups(spark, data_dir))


def sample_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first two principal components of each experiment's samples."""
    return profiles.compute_sample_pca(_read_protein_groups(spark, data_dir))
