"""Metabolomics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.plans.inputs import (
    load_compound_crosswalk,
    load_library_entries,
    load_metabolite_graph,
)
from omicweave.plans.metabolomics import (
    annotations,
    consensus,
    crosswalk,
    libraries,
    peaks,
    retention,
)
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import read_table


def _read_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alignments")


def chebi_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (compound ID, InChIKey) pairs in the structures table."""
    return load_compound_crosswalk(spark, data_dir)


def compound_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster compound IDs that share InChIKeys."""
    return crosswalk.cluster_compounds(load_compound_crosswalk(spark, data_dir))


def confident_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned peaks that have an InChIKey and fragment evidence."""
    return annotations.filter_confident_annotations(_read_alignments(spark, data_dir))


def combined_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the crosswalk, then use it to add compound IDs to the annotations of both ion modes."""
    crosswalk_path = crosswalk.write_crosswalk(
        load_compound_crosswalk(spark, data_dir),
        output or new_scratch_path(spark, "crosswalk"),
    )
    alignments = _read_alignments(spark, data_dir)
    is_positive = f"ion_mode = '{annotations.POSITIVE}'"
    positive = alignments.filter(is_positive)
    non_positive = alignments.filter(f"NOT {is_positive}")
    return annotations.combine_annotations(
        positive, non_positive, crosswalk.read_crosswalk(spark, crosswalk_path)
    ).rows


def annotation_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped peaks by experiment, ion mode and drop reason."""
    return annotations.build_filter_report(
        _read_alignments(spark, data_dir), load_compound_crosswalk(spark, data_dir)
    )


def unmatched_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identified compounds that have no compound ID, each with a suggested match."""
    return annotations.find_unmatched_keys(
        _read_alignments(spark, data_dir), load_compound_crosswalk(spark, data_dir)
    )


def library_to_chebi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spectral library compounds to ChEBI IDs."""
    return libraries.map_library_to_chebi(
        load_library_entries(spark, data_dir), load_compound_crosswalk(spark, data_dir)
    )


def library_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which library compounds are dropped in the conversion to ChEBI IDs, and why."""
    return libraries.build_conversion_report(
        load_library_entries(spark, data_dir), load_compound_crosswalk(spark, data_dir)
    )


def library_entry_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank library entries by ID within each compound."""
    entries = read_table(spark, data_dir, "library_compounds")
    return libraries.rank_entries(entries.select("row_id", "inchikey", "entry_id"))


def match_peaks_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match aligned peaks to the closest known feature within the mass and retention time tolerances."""
    features = load_metabolite_graph(spark, data_dir).nodes(
        "features", "feature_id", "precursor_mz", "retention_time"
    )
    return peaks.match_to_features(_read_alignments(spark, data_dir), features)


def consensus_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align peaks across experiments into consensus features, each with its most frequent identification."""
    return consensus.build_consensus_features(_read_alignments(spark, data_dir))


def ion_mode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's compounds across ion modes and against the libraries."""
    return peaks.compute_ion_mode_agreement(
        _read_alignments(spark, data_dir),
        read_table(spark, data_dir, "library_compounds"),
    )


def metabolite_fold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treated/control fold change of each identified compound's highest peak."""
    return peaks.compute_fold_changes(_read_alignments(spark, data_dir))


def predict_retention_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict retention times from molecular formulas, including for library entries that lack one."""
    return retention.predict_retention_time(
        read_table(spark, data_dir, "library_compounds")
    )
