"""Export the four graph import datasets for each experiment.

Each is a directory of CSV part files with headers at ``<output folder>/<output name>/experiment=<id>``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, bool_or, explode, expr, lit, size, when

from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import is_finite
from omicweave.functions.text import is_present
from omicweave.operators.gather import repartition_by_key_size
from omicweave.operators.reshape import union_all
from omicweave.plans.proteomics.edges import (
    build_inference_edges,
    build_peptide_catalog,
    build_quantification_edges,
)
from omicweave.plans.proteomics.groups import (
    LIST_COLUMNS,
    intensity_array,
    read_protein_groups,
    get_sample_names,
)
from omicweave.session import run_concurrently
from omicweave.sources.csv_files import read_csv_text, write_csv
from omicweave.sources.records import from_records
from omicweave.sources.scratch import materialize, materialize_observed

# Schema of each output, with columns in file order.
OUTPUT_SCHEMAS = {
    "peptide_nodes": {"peptide_id": "BIGINT", "peptide_sequence": "STRING"},
    "MAXQUANT": {"peptide_sequence": "STRING", "experiment_id": "STRING"},
    "INFERENCE": {"uniprot_id": "STRING", "peptide_sequence": "STRING"},
    "QUANTIFICATION": {
        "uniprot_id": "STRING",
        "lfq_intensity": "DOUBLE",
        "sample_name": "STRING",
    },
}

# Each group explodes into about 20 edges, so repartition before exploding and keep the partitions small.
_GROUPS_PER_FILE = 20_000


def export_experiment(
    spark: SparkSession, path: str, experiment_id: str, output_folder: str
) -> None:
    """Write the four outputs for one tab-separated protein group file."""
    # A placeholder group with null lists adds no output rows, but ensures outputs are written for an empty file.
    placeholder_group = from_records(
        spark, [{"experiment_id": experiment_id}], "experiment_id STRING"
    )
    groups = read_protein_groups(spark, path, experiment_id, all_columns=False)
    export_experiments(union_all([groups, placeholder_group]), output_folder)


def export_experiments(groups: DataFrame, output_folder: str) -> DataFrame:
    """Write the four outputs for all experiments in ``groups``, using one partitioned write per output.

    Only the partitions of these experiments are overwritten. Returns the exported experiment IDs.
    """
    get_sample_names(groups, *LIST_COLUMNS)

    def write_output(name: str, df: DataFrame) -> None:
        output = df.selectExpr(*OUTPUT_SCHEMAS[name], "experiment_id AS experiment")
        write_csv(
            output, f"{output_folder}/{name}", partition_by="experiment", replace=True
        )

    def write_concurrently(**outputs: DataFrame) -> None:
        run_concurrently(
            groups.sparkSession,
            [partial(write_output, *output) for output in outputs.items()],
        )

    def write_peptides() -> None:
        # ID assignment already partitions the peptides by experiment.
        catalog = materialize(build_peptide_catalog(groups))
        write_concurrently(peptide_nodes=catalog, MAXQUANT=catalog)

    def write_edges() -> tuple[DataFrame, dict[str, int]]:
        experiments, empty_counts = _compute_experiment_stats(groups)
        repartitioned = repartition_by_key_size(
            groups, "experiment_id", "row_id", _GROUPS_PER_FILE, experiments
        )
        write_concurrently(
            INFERENCE=build_inference_edges(repartitioned),
            QUANTIFICATION=build_quantification_edges(repartitioned),
        )
        return experiments, empty_counts

    _, (experiments, empty_counts) = run_concurrently(
        groups.sparkSession, [write_peptides, write_edges]
    )
    # Write a header-only file where an experiment has no rows, so that any stale output is overwritten.
    for name in (name for name in OUTPUT_SCHEMAS if empty_counts[name]):
        header_columns = named_columns(
            **{column: f"'{column}'" for column in OUTPUT_SCHEMAS[name]},
            experiment="experiment_id",
        )
        header_rows = experiments.filter(f"NOT {name}").select(*header_columns)
        write_csv(
            header_rows,
            f"{output_folder}/{name}",
            partition_by="experiment",
            header=False,
            replace=True,
        )
    return experiments.select("experiment_id")


def read_output(spark: SparkSession, output_folder: str, name: str) -> DataFrame:
    """Read one output for all exported experiments, including the ``experiment`` partition column."""
    schema_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in OUTPUT_SCHEMAS[name].items()
    )
    df = read_csv_text(
        spark, f"{output_folder}/{name}", schema=f"{schema_ddl}, experiment STRING"
    )
    return df.fillna("", "experiment")


def summarize_export(
    spark: SparkSession, output_folder: str, experiments: DataFrame
) -> DataFrame:
    """Compute the row count, distinct row count and total intensity of each output for the given experiments."""
    outputs = run_concurrently(
        spark,
        [partial(read_output, spark, output_folder, name) for name in OUTPUT_SCHEMAS],
    )
    exported_rows = union_all(
        df.withColumn("output_name", lit(name))
        for name, df in zip(OUTPUT_SCHEMAS, outputs)
    )
    intensity = when(is_finite("lfq_intensity"), expr("lfq_intensity * n_copies"))
    totals = (
        exported_rows.groupBy(*exported_rows.columns)
        .agg(*named_columns(n_copies="count(*)"))
        .groupBy(*named_columns(experiment_id="experiment"), "output_name")
        .agg(
            *named_columns(n_rows="sum(n_copies)", n_distinct="count(*)"),
            F.sum(intensity).alias("intensity_sum"),
        )
    )
    expected_outputs = experiments.withColumn(
        "output_name", explode(lit(list(OUTPUT_SCHEMAS)))
    )
    return expected_outputs.join(
        totals, ["experiment_id", "output_name"], "left"
    ).fillna(0, ["n_rows", "n_distinct"])


def _compute_experiment_stats(groups: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return per-experiment ``n_rows`` and non-empty output flags, and the number of empty experiments per output."""
    has_proteins, has_peptides = map(is_present, LIST_COLUMNS)
    output_conditions = {
        "peptide_nodes": has_peptides,
        "MAXQUANT": has_peptides,
        "INFERENCE": has_proteins & has_peptides,
        "QUANTIFICATION": has_proteins
        & (size(array_remove(intensity_array(groups), 0.0)) > 0),
    }
    non_empty_flags = [
        bool_or(condition).alias(name) for name, condition in output_conditions.items()
    ]
    return materialize_observed(
        groups.groupBy("experiment_id").agg(
            *named_columns(n_rows="count(*)"), *non_empty_flags
        ),
        **{name: f"count_if(NOT {name})" for name in OUTPUT_SCHEMAS},
    )
