"""Design summaries for the experiments recorded in the graph."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import skew_join


def experiment_design(graph: PropertyGraph) -> DataFrame:
    """Count samples and replicates per experiment, condition and ion mode.

    An experiment without samples yields a single row with zero counts.
    """
    samples = graph.nodes(
        "Sample", "sample_id", "sample_condition", "ion_mode", "replicate"
    )
    sample_counts = (
        skew_join(
            graph.edges("part_of", "sample_id", "experiment_id"), samples, "sample_id"
        )
        .groupBy("experiment_id", "sample_condition", "ion_mode")
        .agg(
            *named_columns(
                n_samples="count(*)", n_replicates="count(DISTINCT replicate)"
            )
        )
    )
    experiments = graph.nodes("Experiment", "experiment_id", "mass_spec")
    return experiments.join(sample_counts, "experiment_id", "left").fillna(
        0, ["n_samples", "n_replicates"]
    )
