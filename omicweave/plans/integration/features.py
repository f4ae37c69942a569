"""Export spectral library entries as reference features of the metabolite graph."""

import logging

from pyspark.sql import DataFrame, SparkSession

from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import null_if_nan
from omicweave.graph.catalog import METABOLITE_GRAPH
from omicweave.graph.import_files import read_import_folder, write_import_folder
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.plans.integration.identifications import get_metabolite_inchikeys
from omicweave.plans.metabolomics.libraries import drop_placeholders
from omicweave.sources.scratch import materialize
from omicweave.sources.tables import write_table

logger = logging.getLogger(__name__)

_FEATURE_GRAPH_SPEC = METABOLITE_GRAPH.part("features", "matches_to")


def export_features(
    entries: DataFrame, graph: PropertyGraph, output_folder: str
) -> DataFrame:
    """Write the import files ``features.csv`` and ``matches_to.csv`` for spectral library entries.

    Features are deduplicated by ``library_file`` and ``entry_id``, keeping the first row, and joined to
    metabolites on InChIKey. Entries without an ID and unmatched features are written to
    ``<output_folder>/problems`` and returned. Rerunning overwrites all three outputs.
    """
    entries = entries.withColumns(
        {name: null_if_nan(name) for name in ("precursor_mz", "retention_time")}
    ).select(
        "*",
        *named_columns(
            file_name="'features'",
            node_key="library_file || ':' || entry_id",
            feature_name="compound_name",
        ),
    )
    features = materialize(
        first_per_key(entries.filter("node_key IS NOT NULL"), ["node_key"], "row_id")
    )
    feature_keys = drop_placeholders(features).selectExpr(
        "'matches_to' AS file_name", "node_key AS src_key", "inchikey"
    )
    matches = materialize(
        many_to_many_skew_join(
            feature_keys,
            materialize(get_metabolite_inchikeys(graph)).toDF("dst_key", "inchikey"),
            "inchikey",
        )
    )
    write_import_folder(
        _FEATURE_GRAPH_SPEC, features, matches, output_folder, replace=True
    )

    unmatched = features.join(
        matches.selectExpr("src_key AS node_key").distinct(), "node_key", "left_anti"
    )
    unlinked = entries.filter("node_key IS NULL").unionByName(unmatched)
    problem_expr = "IF(node_key IS NULL, 'no_id', 'no_match') AS problem"
    problems = unlinked.selectExpr("row_id", "node_key", "inchikey", problem_expr)
    problems = write_table(problems, output_folder, "problems", if_exists="overwrite")
    if counts := dict(problems.groupBy("problem").count().collect()):
        logger.warning("Library entries that weren't linked to the graph: %s", counts)
    return problems


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported files as a graph load would, and left join features to their matched metabolites."""
    features, matches = read_import_folder(spark, _FEATURE_GRAPH_SPEC, folder)
    return skew_join(
        features,
        matches.selectExpr("src_key AS node_key", "dst_key"),
        "node_key",
        "left",
    ).selectExpr(
        "node_key AS reference_feature_id",
        "dst_key AS metabolite_id",
        "feature_name",
        "formula",
        "double(precursor_mz) AS precursor_mz",
        "inchikey",
        "double(retention_time) AS retention_time",
    )
