"""Ingest incoming files, preserving all their columns.

Each run requires a new output directory and writes rejected input to ``quarantine`` under it. Schemas vary by file,
so each output row stores its cells in ``columns``, a map from header to value. For duplicate headers the first
occurrence is kept, and columns without a header are dropped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    map_from_entries,
    size,
    struct,
    transform,
    when,
)

from omicweave.functions.cells import cell_at
from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.functions.numbers import parse_double
from omicweave.functions.text import null_if_missing
from omicweave.operators.joins import skew_join
from omicweave.plans.intake.files import (
    FILE_KEY,
    ParsedFiles,
    read_preambles,
    read_directory_lines,
)
from omicweave.plans.intake.formats import ALIGNMENTS, ION_MODE_BY_FILE, PROTEIN_GROUPS
from omicweave.plans.metabolomics.annotations import HEADERS, NEGATIVE, is_confident
from omicweave.plans.proteomics.groups import (
    CONTAMINANT_PREFIX,
    DECOY_PREFIX,
    PROTEINS_HEADER,
    SCORE_HEADER,
)
from omicweave.plans.proteomics.identification import compute_q_values_by_score
from omicweave.session import run_concurrently
from omicweave.sources.scratch import materialize
from omicweave.sources.tables import write_table

# Per-sample metadata fields in the lines before an alignment export's header.
PREAMBLE_FIELDS = ("sample_class", "file_type", "injection_order", "batch_id")


def curate_protein_group_tree(
    spark: SparkSession, root: str, output_dir: str
) -> DataFrame:
    """Run ``curate_protein_groups`` on all protein group files under ``root``."""
    return curate_protein_groups(
        read_directory_lines(spark, root, PROTEIN_GROUPS.file_names), output_dir
    )


def curate_protein_groups(
    lines: DataFrame, output_dir: str, max_fdr: float = 0.01
) -> DataFrame:
    """Return every protein group with its ``status`` and write the accepted ones to ``<output_dir>/accepted``.

    A group is accepted if it is neither a decoy nor a contaminant and its q-value (the minimum false discovery
    rate in its file at its score or any lower one) is at most ``max_fdr``. The output is partitioned by ``folder``.
    """
    files = ParsedFiles(
        lines,
        PROTEIN_GROUPS,
        {"protein_ids": [PROTEINS_HEADER], "score": [SCORE_HEADER]},
    )
    typed_cols = {
        "protein_ids": null_if_missing("protein_ids"),
        "score": parse_double("score"),
        "columns": _all_columns_map(),
    }
    groups = materialize(
        files.rows().withColumns(typed_cols).select("folder", "line_no", *typed_cols)
    )
    is_decoy = f"startswith(protein_ids, '{DECOY_PREFIX}')"
    scores = groups.selectExpr(
        "folder AS experiment_id", "score", f"{is_decoy} AS is_decoy"
    ).dropna()
    status_expr = (
        f"CASE WHEN protein_ids IS NULL OR score IS NULL THEN 'unranked' WHEN {is_decoy} THEN 'decoy'"
        f" WHEN startswith(protein_ids, '{CONTAMINANT_PREFIX}') THEN 'contaminant'"
        f" WHEN q_value <= {max_fdr}D THEN 'accepted' ELSE 'uncertain' END"
    )
    with_q_values = skew_join(
        groups,
        compute_q_values_by_score(scores).toDF("folder", "score", "q_value"),
        ["folder", "score"],
        "left",
    )
    classified = with_q_values.select(
        *groups.columns, *named_columns(status=status_expr)
    )
    accepted = (
        classified.filter("status = 'accepted'")
        .drop("status")
        .hint("rebalance", "folder")
    )
    write_accepted = partial(write_table, accepted, output_dir, "accepted", ["folder"])
    run_concurrently(
        lines.sparkSession,
        [write_accepted, partial(files.write_quarantine, output_dir)],
    )

    is_other_cell = f"cell.value IS NOT NULL AND cell.key NOT IN ('{PROTEINS_HEADER}', '{SCORE_HEADER}')"
    other_cells_expr = f"transform(filter(map_entries(columns), cell -> {is_other_cell}), cell -> concat(cell.key, '=', cell.value))"
    return classified.selectExpr(
        "* EXCEPT (columns, status)",
        f"sort_array({other_cells_expr}) AS other_cells",
        "status",
    )


def ingest_height_tree(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Run ``ingest_heights`` on all alignment files under ``root``."""
    return ingest_heights(
        read_directory_lines(spark, root, ALIGNMENTS.file_names), output_dir
    )


def ingest_heights(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write confidently annotated peaks, with per-sample ``heights`` and metadata, to ``<output_dir>/peaks``.

    Each folder is one experiment, and the result can be passed directly to ``compute_fold_changes``. A column other
    than the required ones is a sample if it has an injection order, or if it is the first column, where the preamble
    holds its row labels.
    """
    files = ParsedFiles(
        lines,
        ALIGNMENTS,
        {name: [HEADERS[name]] for name in ("inchikey", "metabolite_name")},
    )
    with_preambles = files.accepted().join(
        read_preambles(lines, ALIGNMENTS), FILE_KEY, "left"
    )
    injections = materialize(
        with_preambles.select(*FILE_KEY, _parse_injections().alias("injections"))
    )

    def with_height(sample: Column) -> Column:
        return sample.withField(
            "height", parse_double(cell_at("cells", sample["position"]))
        ).dropFields("position")

    peaks = skew_join(files.rows().filter(is_confident()), injections, FILE_KEY).select(
        *named_columns(experiment_id="folder"),
        map_literal_values("file_name", ION_MODE_BY_FILE).alias("ion_mode"),
        "line_no",
        "inchikey",
        "metabolite_name",
        transform("injections", with_height).alias("heights"),
        _all_columns_map().alias("columns"),
    )
    with_row_ids = peaks.selectExpr(
        "*", f"2 * line_no + int(ion_mode = '{NEGATIVE}') AS row_id"
    )
    write_peaks = partial(write_table, with_row_ids, output_dir, "peaks")
    return run_concurrently(
        lines.sparkSession, [write_peaks, partial(files.write_quarantine, output_dir)]
    )[0]


def _all_columns_map() -> Column:
    def to_map_entry(column: Column) -> Column:
        return struct(
            column["name"], null_if_missing(cell_at("cells", column["position"]))
        )

    return map_from_entries(transform("named_positions", to_map_entry))


def _parse_injections() -> Column:
    """Parse a file's samples from its header and ``preamble``, ignoring lines with more cells than the header."""

    def to_sample_struct(column: Column) -> Column:
        position, fields = column["position"], []
        for line_index, field_name in enumerate(PREAMBLE_FIELDS):
            line = get("preamble", line_index)
            is_valid_cell = (position > 0) & (size(line) <= col("width"))
            fields.append(
                when(is_valid_cell, null_if_missing(cell_at(line, position))).alias(
                    field_name
                )
            )
        return struct(
            position.alias("position"), column["name"].alias("sample_name"), *fields
        )

    def is_sample(column: Column) -> Column:
        is_injected = (column["position"] == 0) | parse_double(
            column["injection_order"]
        ).isNotNull()
        return is_injected & ~column["sample_name"].isin(*HEADERS.values())

    return F.filter(transform("named_positions", to_sample_struct), is_sample)
