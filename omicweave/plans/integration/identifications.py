"""Link identified compounds to the metabolite graph by InChIKey."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.graph.catalog import IDENTIFIED, METABOLITE_GRAPH
from omicweave.graph.model import PropertyGraph
from omicweave.graph.store import GraphStore
from omicweave.operators.joins import flag_matches, many_to_many_skew_join, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.statistics import benjamini_hochberg, hypergeometric_test
from omicweave.plans.knowledge.metabolites import get_chemical_records, classes
from omicweave.plans.knowledge.pathways import (
    get_pathway_members,
    count_pathway_members,
)
from omicweave.plans.metabolomics.annotations import (
    filter_confident_annotations,
    is_confident,
)
from omicweave.sources.scratch import materialize, materialize_observed

logger = logging.getLogger(__name__)

# The tables that ``load_annotations`` reads from the store.
REQUIRED_TABLES = ("Experiment", "Metabolite", "Chem_Props", "HAS_PROPERTIES")

_PROBLEM_CONDITIONS = {
    "no_compound_id": "chebi_id IS NULL",
    "no_metabolite": "metabolite_id IS NULL",
    "no_experiment": "NOT has_experiment",
}


class AnnotationLoadResult(NamedTuple):
    """The stored ``IDENTIFIED`` edges, and each experiment's unlinked InChIKeys with the reason in ``problem``."""

    edges: DataFrame
    unlinked: DataFrame
    graph_version: int


def get_metabolite_inchikeys(graph: PropertyGraph) -> DataFrame:
    """Return the distinct (``metabolite_id``, ``inchikey``) pairs from the graph's chemical records."""
    return (
        get_chemical_records(graph, "inchi_key")
        .selectExpr("metabolite_id", "inchi_key AS inchikey")
        .distinct()
    )


def identified_metabolites(alignments: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Return the distinct (``experiment_id``, ``metabolite_id``) pairs with a confidently identified InChIKey."""
    identified_keys = (
        alignments.filter(is_confident()).select("experiment_id", "inchikey").distinct()
    )
    return (
        skew_join(identified_keys, get_metabolite_inchikeys(graph), "inchikey")
        .drop("inchikey")
        .distinct()
    )


def load_annotations(
    alignments: DataFrame, crosswalk: DataFrame, store: GraphStore
) -> AnnotationLoadResult:
    """Link experiments to the metabolites they identified, in the stored metabolite graph.

    Edge properties come from the first identifying peak. The load is idempotent.
    """
    graph = store.open(METABOLITE_GRAPH.name)
    peaks = filter_confident_annotations(alignments)
    identifications = first_per_key(
        peaks,
        ["experiment_id", "inchikey"],
        "row_id",
        ["row_id", "ion_mode", "average_mz"],
    )
    compound_ids = crosswalk.groupBy("inchikey").agg(
        *named_columns(chebi_id="min(chebi_id)")
    )
    identifications = skew_join(identifications, compound_ids, "inchikey", "left")
    identifications = flag_matches(
        identifications,
        graph.nodes("Experiment", "experiment_id"),
        "experiment_id",
        "has_experiment",
    )
    problem_expr = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in _PROBLEM_CONDITIONS.items()
        )
        + " END"
    )
    link_results, problem_counts = materialize_observed(
        skew_join(
            identifications, get_metabolite_inchikeys(graph), "inchikey", "left"
        ).select("*", *named_columns(problem=problem_expr)),
        **{name: f"count_if(problem = '{name}')" for name in _PROBLEM_CONDITIONS},
    )
    if any(problem_counts.values()):
        logger.warning(
            "Identified compounds that weren't linked to the graph: %s", problem_counts
        )

    edge_rows = link_results.filter("problem IS NULL").selectExpr(
        f"'{IDENTIFIED.file_name}' AS file_name",
        "experiment_id AS src_key",
        "metabolite_id AS dst_key",
        "string(chebi_id) AS chebi_id",
        "row_id",
        "inchikey",
        "ion_mode",
        "average_mz",
    )
    merge_result = store.merge(
        replace(graph.schema, edges=(IDENTIFIED,)), None, edge_rows
    )
    edges = (
        store.view(merge_result.manifest)
        .table(IDENTIFIED.label)
        .selectExpr(
            "src_key AS experiment_id",
            "dst_key AS metabolite_id",
            "inchikey",
            "bigint(chebi_id) AS chebi_id",
            "ion_mode",
            "average_mz",
        )
    )
    unlinked = (
        link_results.filter("problem IS NOT NULL")
        .select("experiment_id", "inchikey", "problem")
        .distinct()
    )
    return AnnotationLoadResult(edges, unlinked, merge_result.manifest.version)


def class_profile(alignments: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Count each experiment's identified metabolites by chemical class, at every class level."""
    hits = identified_metabolites(alignments, graph)
    class_counts = (
        skew_join(hits, classes(graph), "metabolite_id")
        .groupBy("experiment_id", "class_id", "class_level_name", "class_name")
        .agg(*named_columns(n_metabolites="count(*)"))
    )
    return skew_join(class_counts, _count_hits(hits), "experiment_id").selectExpr(
        *class_counts.columns, "n_metabolites / n_hits AS share"
    )


def pathway_enrichment(alignments: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Test pathways for over-representation of each experiment's identified metabolites.

    Uses a one-sided hypergeometric test with all metabolites in any pathway as the background, and applies
    Benjamini-Hochberg correction per experiment.
    """
    members = materialize(get_pathway_members(graph))
    background = members.select("metabolite_id").distinct()
    hits = materialize(
        skew_join(
            identified_metabolites(alignments, graph),
            background,
            "metabolite_id",
            "left_semi",
        )
    )
    overlaps = (
        many_to_many_skew_join(hits, members, "metabolite_id")
        .groupBy("experiment_id", "pathway_id")
        .agg(*named_columns(n_overlap="count(*)"))
    )
    overlaps = skew_join(
        skew_join(overlaps, count_pathway_members(members), "pathway_id"),
        _count_hits(hits),
        "experiment_id",
    )
    test_results = hypergeometric_test(
        overlaps, "n_overlap", "n_members", "n_hits", str(background.count())
    )
    return benjamini_hochberg(test_results, ["experiment_id"], "pathway_id")


def _count_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("experiment_id").agg(*named_columns(n_hits="count(*)"))
