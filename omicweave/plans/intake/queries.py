"""Intake queries over the ``inbox_lines`` table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.graph.catalog import CHEM_PROPS, METABOLITE_CLASS
from omicweave.plans.inputs import load_compound_crosswalk
from omicweave.plans.intake import curation, files, ingest
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_lines")


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of every input file."""
    return files.validate_files(_lines(spark, data_dir))


def discover_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples declared in each protein group file."""
    return files.discover_samples(_lines(spark, data_dir))


def ingest_protein_group_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the protein group files into one quantification table."""
    return ingest.ingest_protein_groups(
        _lines(spark, data_dir), output or new_scratch_path(spark, "intake")
    )


def ingest_alignment_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the alignment files into confident annotations with compound IDs."""
    crosswalk = load_compound_crosswalk(spark, data_dir)
    return ingest.ingest_alignments(
        _lines(spark, data_dir), crosswalk, output or new_scratch_path(spark, "intake")
    )


def curate_protein_group_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every protein group at a 1% false discovery rate, and write the accepted groups with all columns."""
    return curation.curate_protein_groups(
        _lines(spark, data_dir), output or new_scratch_path(spark, "intake")
    )


def ingest_alignment_heights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the confident peaks of the alignment files with all columns, and return their heights per sample."""
    peaks = curation.ingest_heights(
        _lines(spark, data_dir), output or new_scratch_path(spark, "intake")
    )
    id_columns = [
        "experiment_id AS folder",
        "ion_mode",
        "line_no",
        "inchikey",
        "metabolite_name",
    ]
    return peaks.selectExpr(*id_columns, "inline(heights)")


def load_chem_props_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the chemical property files into typed nodes."""
    return ingest.ingest_node_files(
        _lines(spark, data_dir), CHEM_PROPS, output or new_scratch_path(spark, "intake")
    )


def load_class_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the class files into nodes, accepting any known alias of the key column."""
    return ingest.ingest_node_files(
        _lines(spark, data_dir),
        METABOLITE_CLASS,
        output or new_scratch_path(spark, "intake"),
    )
