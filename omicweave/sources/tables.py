"""Read Parquet input tables from a data directory and write Parquet outputs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from omicweave.graph.catalog import METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.sources.scratch import new_scratch_path

# An explicit schema avoids a schema inference job. The sample columns of protein_groups and
# alignments differ between installations, so those two schemas are inferred from the files.
TABLE_SCHEMAS = {
    "protein_groups": None,
    "alignments": None,
    "library_compounds": (
        "row_id BIGINT, library_file STRING, entry_id BIGINT, inchikey STRING, compound_name STRING,"
        " formula STRING, precursor_mz DOUBLE, retention_time DOUBLE, cross_section DOUBLE,"
        " collision_energy STRING"
    ),
    "structures": (
        "structure_id BIGINT, compound_id BIGINT, structure_text STRING, structure_type STRING,"
        " dimensions STRING"
    ),
    "met_nodes": METABOLITE_GRAPH.node_layout(typed=False),
    "met_edges": METABOLITE_GRAPH.edge_layout(typed=False),
    "rxn_nodes": REACTION_GRAPH.node_layout(typed=False),
    "rxn_edges": REACTION_GRAPH.edge_layout(typed=False),
    "peptide_matches": (
        "row_id BIGINT, experiment_id STRING, sample_name STRING, peptide_sequence STRING, error_probability DOUBLE"
    ),
    "inbox_lines": "row_id BIGINT, folder STRING, file_name STRING, line_no BIGINT, line_text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    frame: DataFrame,
    folder: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    if_exists: Literal["error", "ignore", "overwrite"] = "error",
) -> DataFrame:
    """Write a Parquet table to ``<folder>/<name>`` and read it back. By default, fail if it already exists.

    If no folder is given, the table is written to scratch storage. Partition columns must be non-null strings.
    """
    path = f"{folder or new_scratch_path(frame.sparkSession, 'output')}/{name}"
    frame.write.parquet(path, if_exists, partitionBy=list(partition_by))
    written_df = (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .selectExpr(*frame.columns)
    )
    # Partition directory names don't distinguish empty strings from nulls, so restore the empty strings.
    return written_df.fillna("", list(partition_by)) if partition_by else written_df
