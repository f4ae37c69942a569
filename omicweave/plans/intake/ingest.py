"""Ingest input files into tables.

Each run requires a new output folder, and writes rejected files and lines to its ``quarantine`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from omicweave.functions.cells import cell_at
from omicweave.functions.expressions import prevent_inlining, map_literal_values
from omicweave.functions.numbers import parse_double
from omicweave.functions.text import split_list
from omicweave.graph.merge import cast_numeric_properties
from omicweave.graph.schema import NodeSpec
from omicweave.operators.keyed import first_per_key
from omicweave.plans.intake.files import ParsedFiles, read_directory_lines
from omicweave.plans.intake.formats import (
    ALIGNMENTS,
    ION_MODE_BY_FILE,
    PROTEIN_GROUPS,
    build_node_format,
)
from omicweave.plans.metabolomics import annotations
from omicweave.plans.metabolomics.crosswalk import read_crosswalk
from omicweave.plans.proteomics.groups import PROTEINS_HEADER
from omicweave.session import run_concurrently
from omicweave.sources.tables import write_table


def ingest_protein_group_tree(
    spark: SparkSession, root: str, output_folder: str
) -> DataFrame:
    """Run ``ingest_protein_groups`` on all protein group files under ``root``."""
    return ingest_protein_groups(
        read_directory_lines(spark, root, PROTEIN_GROUPS.file_names), output_folder
    )


def ingest_protein_groups(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write the proteins detected in each sample to ``<output_folder>/quantification``, partitioned by folder.

    Only an intensity of 0 means "not detected"; missing or unparseable intensities are kept as null.
    """
    files = ParsedFiles(lines, PROTEIN_GROUPS, {"protein_ids": [PROTEINS_HEADER]})
    quantification = (
        files.rows()
        .select(
            "folder",
            "line_no",
            "cells",
            "samples",
            split_list("protein_ids").alias("proteins"),
        )
        .hint("rebalance", "folder")
        .selectExpr("*", "inline(samples)")
        .withColumn(
            "lfq_intensity",
            prevent_inlining(parse_double(cell_at("cells", "intensity_position"))),
        )
        .filter("lfq_intensity IS DISTINCT FROM 0")
        .selectExpr(
            "folder",
            "line_no",
            "posexplode(proteins) AS (protein_position, uniprot_id)",
            "sample_name",
            "lfq_intensity",
        )
    )
    write_output = partial(
        write_table, quantification, output_folder, "quantification", ["folder"]
    )
    return run_concurrently(
        lines.sparkSession,
        [write_output, partial(files.write_quarantine, output_folder)],
    )[0]


def ingest_alignment_tree(
    spark: SparkSession, root: str, crosswalk_path: str, output_folder: str
) -> DataFrame:
    """Run ``ingest_alignments`` on all alignment files under ``root``, using a published crosswalk."""
    lines = read_directory_lines(spark, root, ALIGNMENTS.file_names)
    return ingest_alignments(
        lines, read_crosswalk(spark, crosswalk_path), output_folder
    )


def ingest_alignments(
    lines: DataFrame, crosswalk: DataFrame, output_folder: str
) -> DataFrame:
    """Return the confident annotations of all alignment files, with their compound IDs."""
    columns = {
        name: [annotations.HEADERS[name]] for name in annotations.ANNOTATION_COLUMNS
    }
    files = ParsedFiles(lines, ALIGNMENTS, columns)
    files.write_quarantine(output_folder)
    numeric_columns = {name: parse_double(name) for name in annotations.NUMERIC_COLUMNS}
    peaks = files.rows().withColumns(
        {
            **numeric_columns,
            "ion_mode": map_literal_values("file_name", ION_MODE_BY_FILE),
        }
    )
    confident_annotations = annotations.select_annotation_columns(
        peaks, "folder", "ion_mode", "line_no"
    )
    return annotations.attach_compound_ids(confident_annotations, crosswalk)


def ingest_node_files(
    lines: DataFrame, spec: NodeSpec, output_folder: str
) -> DataFrame:
    """Merge all input files of one node table and write the nodes to ``<output_folder>/<file name>``.

    Nodes are deduplicated by key, keeping the first line ordered by folder and then line number.
    """
    key = spec.key_headers[0]
    properties = {prop.name: [prop.header] for prop in spec.properties}
    files = ParsedFiles(
        lines, build_node_format(spec), {key: spec.key_headers, **properties}
    )
    files.reject(f"{key} IS NULL", "null_key")
    nodes = cast_numeric_properties(
        first_per_key(files.rows(), [key], "struct(folder, line_no)", list(properties)),
        [spec],
    )
    write_output = partial(write_table, nodes, output_folder, spec.file_name)
    return run_concurrently(
        lines.sparkSession,
        [write_output, partial(files.write_quarantine, output_folder)],
    )[0]
