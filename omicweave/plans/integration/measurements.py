"""Link sample nodes to the proteins and metabolites measured in them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, get, lit

from omicweave.functions.across import array_of, valid_intensity
from omicweave.functions.expressions import literal_column, map_literal_values
from omicweave.functions.text import split_list
from omicweave.graph.catalog import MEASUREMENT_GRAPH, METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.model import PropertyGraph
from omicweave.graph.store import GraphStore
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.reshape import union_all
from omicweave.plans.integration.identifications import get_metabolite_inchikeys
from omicweave.plans.metabolomics.annotations import HEIGHT_PREFIX, is_confident
from omicweave.plans.proteomics.groups import (
    parse_sample_names,
    unpivot_measured_intensities,
)
from omicweave.sources.scratch import materialize, materialize_observed

logger = logging.getLogger(__name__)

# The tables that ``link_measurements`` reads from each stored graph.
TABLES_NEEDED = {
    METABOLITE_GRAPH.name: (
        "Sample",
        "Experiment",
        "part_of",
        "Metabolite",
        "Chem_Props",
        "HAS_PROPERTIES",
    ),
    REACTION_GRAPH.name: ("Protein",),
}
# Sample name prefixes used in instrument results, keyed by the sample node's condition.
SAMPLE_PREFIXES = {"control": "ctrl_", "treated": "treat_"}

_SAMPLE_KEY = ["experiment_id", "sample_name"]


class MeasurementLoadResult(NamedTuple):
    """All stored measurement edges, and the ``sample_id`` of each sample node without a measurement."""

    edges: DataFrame
    unlinked: DataFrame
    graph_version: int


def link_measurements(
    groups: DataFrame, alignments: DataFrame, store: GraphStore
) -> MeasurementLoadResult:
    """Store edges from samples to the reaction graph's proteins and the metabolite graph's metabolites.

    A sample node is matched by condition and replicate within each of its experiments; metabolite measurements
    must also match its ion mode. Edge properties come from the first matching row. The load is idempotent.
    """
    metabolite_graph = store.open(METABOLITE_GRAPH.name)
    reaction_graph = store.open(REACTION_GRAPH.name)
    sample_nodes = metabolite_graph.nodes(
        "Sample", "src_key", "sample_condition", "replicate", "ion_mode"
    )
    named_samples = sample_nodes.withColumn(
        "sample_name",
        concat(map_literal_values("sample_condition", SAMPLE_PREFIXES), "replicate"),
    )
    samples = materialize(
        skew_join(
            metabolite_graph.edges("part_of", "src_key", "experiment_id"),
            named_samples,
            "src_key",
        )
    )
    measurement_dfs = (
        many_to_many_skew_join(
            _get_protein_measurements(groups, reaction_graph), samples, _SAMPLE_KEY
        ),
        many_to_many_skew_join(
            _get_metabolite_measurements(alignments, metabolite_graph),
            samples,
            [*_SAMPLE_KEY, "ion_mode"],
        ),
    )
    edge_specs = MEASUREMENT_GRAPH.edges
    edge_rows = union_all(
        df.withColumn("file_name", lit(spec.file_name))
        for spec, df in zip(edge_specs, measurement_dfs)
    )
    merge_result = store.merge(MEASUREMENT_GRAPH, None, edge_rows, check_ends=False)

    stored_edges = store.view(merge_result.manifest).edge_rows
    edges = stored_edges.withColumn(
        "edge_type",
        map_literal_values(
            "file_name", {spec.file_name: spec.label for spec in edge_specs}
        ),
    )
    edges = edges.selectExpr(
        "edge_type",
        "src_key AS sample_id",
        "dst_key AS target_id",
        "experiment_id",
        "abundance",
    )
    unlinked = metabolite_graph.nodes("Sample", "sample_id").join(
        edges.select("sample_id").distinct(), "sample_id", "anti"
    )
    unlinked, metrics = materialize_observed(unlinked, n_samples="count(*)")
    if metrics["n_samples"]:
        logger.warning("%d samples have no measurement", metrics["n_samples"])
    return MeasurementLoadResult(edges, unlinked, merge_result.manifest.version)


def _get_protein_measurements(
    groups: DataFrame, reaction_graph: PropertyGraph
) -> DataFrame:
    intensities = unpivot_measured_intensities(
        groups, "row_id", "experiment_id", "protein_ids"
    ).withColumns(
        {
            "dst_key": explode(split_list("protein_ids")),
            "abundance": col("lfq_intensity"),
        }
    )
    matched = skew_join(
        intensities, reaction_graph.nodes("Protein", "dst_key"), "dst_key", "left_semi"
    )
    return materialize(
        first_per_key(
            matched, [*_SAMPLE_KEY, "dst_key"], "row_id", ["row_id", "abundance"]
        )
    )


def _get_metabolite_measurements(
    alignments: DataFrame, metabolite_graph: PropertyGraph
) -> DataFrame:
    sample_names = parse_sample_names(alignments.columns, HEIGHT_PREFIX)
    heights_expr = array_of(
        valid_intensity(HEIGHT_PREFIX + name) for name in sample_names
    )
    peaks = (
        alignments.filter(is_confident())
        .selectExpr("*", f"posexplode({heights_expr}) AS (position, abundance)")
        .filter("abundance IS NOT NULL")
        .withColumn(
            "sample_name",
            get(literal_column(sample_names).cast("array<string>"), "position"),
        )
    )
    first_peaks = first_per_key(
        peaks, [*_SAMPLE_KEY, "ion_mode", "inchikey"], "row_id", ["row_id", "abundance"]
    )
    return materialize(
        skew_join(
            first_peaks,
            get_metabolite_inchikeys(metabolite_graph).toDF("dst_key", "inchikey"),
            "inchikey",
        )
    )
