"""Intermediate results of annotation and library conversion, for validating each step separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from omicweave.functions.expressions import map_literal_values
from omicweave.functions.text import is_present
from omicweave.operators import ordered, reshape
from omicweave.operators.joins import skew_join
from omicweave.plans.inputs import load_compound_crosswalk, load_library_entries
from omicweave.plans.metabolomics import annotations, libraries
from omicweave.plans.metabolomics.crosswalk import INCHIKEY_TYPE
from omicweave.sources.tables import read_table


def _read_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alignments").select(
        "row_id", "metabolite_name", "inchikey"
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the structures table to InChIKey rows."""
    return read_table(spark, data_dir, "structures").filter(
        col("structure_type") == INCHIKEY_TYPE
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns of the InChIKey rows to match the crosswalk schema."""
    return filter_equals(spark, data_dir).withColumnsRenamed(
        {"compound_id": "chebi_id", "structure_text": "inchikey"}
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the annotation columns of every peak, as exported."""
    return read_table(spark, data_dir, "alignments").select(
        *annotations.ANNOTATION_COLUMNS
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peaks that have an InChIKey."""
    return _read_peaks(spark, data_dir).filter(is_present("inchikey"))


def string_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the peaks whose name is marked as lacking fragment evidence."""
    return _read_peaks(spark, data_dir).withColumn(
        "lacks_fragments", annotations.lacks_fragments()
    )


def filter_not_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named peaks that aren't marked as lacking fragment evidence."""
    return _read_peaks(spark, data_dir).filter(
        is_present("metabolite_name") & ~annotations.lacks_fragments()
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the confident annotations of the positive and negative modes, without an ion mode column."""
    alignments = read_table(spark, data_dir, "alignments")
    mode_dfs = (
        alignments.filter(col("ion_mode") == mode)
        for mode in (annotations.POSITIVE, annotations.NEGATIVE)
    )
    return annotations.select_annotation_columns(
        reshape.union_all(mode_dfs), "experiment_id"
    )


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the peaks that have an InChIKey to their compound IDs."""
    return annotations.attach_compound_ids(
        filter_not_null(spark, data_dir), load_compound_crosswalk(spark, data_dir)
    )


def tag_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag library entries with the ion mode of their source file."""
    ion_mode = map_literal_values("library_file", libraries.ION_MODES).alias("ion_mode")
    return load_library_entries(spark, data_dir).select(
        "row_id", "entry_id", "inchikey", ion_mode
    )


def union_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both libraries by column name. Only the positive library has ``cross_section``."""
    entries = load_library_entries(spark, data_dir)
    positive = entries.filter("library_file = 'pos'")
    negative = entries.filter("library_file = 'neg'")
    return reshape.union_aligned(positive, negative.drop("cross_section"))


def filter_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop library entries with a placeholder InChIKey. Null keys are kept."""
    return libraries.drop_placeholders(tag_constant(spark, data_dir))


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-placeholder entries by ID within each InChIKey. Ties get their average rank."""
    return ordered.average_rank(
        filter_sentinels(spark, data_dir), "inchikey", "entry_id"
    )


def filter_rank_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry with the lowest ID for each library compound, excluding ties."""
    return average_rank(spark, data_dir).filter("average_rank = 1").drop("average_rank")


def join_inner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each library compound's representative entry to its compound IDs."""
    return skew_join(
        filter_rank_one(spark, data_dir),
        load_compound_crosswalk(spark, data_dir),
        "inchikey",
    )
