"""Intermediate results of the proteomics export, exposed so that each step can be validated separately."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.operators import reshape
from omicweave.operators.ordered import assign_first_seen_ids
from omicweave.plans.proteomics import edges, groups
from omicweave.sources.csv_files import read_csv_text, write_csv
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import read_table


def _read_protein_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_groups")


def _explode_tokens(df: DataFrame, column: str, output_column: str) -> DataFrame:
    return reshape.explode_delimited(
        df.select("row_id", column), column
    ).withColumnRenamed("token", output_column)


def explode_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each group's protein list into one row per protein, with its position in the list."""
    return _explode_tokens(
        _read_protein_groups(spark, data_dir), "protein_ids", "uniprot_id"
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct peptides across all experiments."""
    peptides = _explode_tokens(
        _read_protein_groups(spark, data_dir), "peptide_sequences", "peptide_sequence"
    )
    return peptides.select("peptide_sequence").distinct()


def first_seen_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct proteins across all experiments, numbered in order of first appearance."""
    proteins = explode_delimited(spark, data_dir)
    return assign_first_seen_ids(
        proteins, [], "uniprot_id", ["row_id", "token_position"], "protein_no"
    )


def unpivot_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the intensity matrix into one row per group and sample."""
    return groups.unpivot_samples(_read_protein_groups(spark, data_dir), "row_id")


def filter_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out zero intensities, keeping missing and negative values."""
    return groups.unpivot_detected_intensities(
        _read_protein_groups(spark, data_dir), "row_id"
    )


def join_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inference edges with the ``row_id`` of their source group."""
    return edges.build_inference_edges(
        _read_protein_groups(spark, data_dir), origin="row_id"
    )


def join_on_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quantification edges with the ``row_id`` of their source group."""
    return edges.build_quantification_edges(
        _read_protein_groups(spark, data_dir), origin="row_id"
    )


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quantification edges of all experiments as one CSV output, and read it back."""
    return _round_trip_csv(
        edges.build_quantification_edges(_read_protein_groups(spark, data_dir)),
        output,
        "QUANTIFICATION",
    )


def sink_csv_with_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the peptide nodes of all experiments as one CSV output with the ID column first, and read it back."""
    catalog = edges.build_peptide_catalog(_read_protein_groups(spark, data_dir))
    return _round_trip_csv(
        catalog.select("peptide_id", "peptide_sequence", "experiment_id"),
        output,
        "peptide_nodes",
    )


def _round_trip_csv(df: DataFrame, output: str | None, name: str) -> DataFrame:
    path = f"{output or new_scratch_path(df.sparkSession, 'csv')}/{name}.csv"
    write_csv(df, path)
    return read_csv_text(df.sparkSession, path, schema=df.schema)
