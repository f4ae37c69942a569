"""Machine learning models trained on the metabolite graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from omicweave.functions.chemistry import formula_features, is_plain_formula
from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.graph.merge import ENDPOINTS, get_endpoint_files
from omicweave.graph.model import PropertyGraph
from omicweave.operators.classification import fit_classifier
from omicweave.operators.embedding import embed_nodes
from omicweave.operators.keyed import first_per_key
from omicweave.plans.knowledge.metabolites import (
    get_chemical_records,
    get_super_classes,
)
from omicweave.sources.scratch import materialize


def predict_super_class(graph: PropertyGraph) -> DataFrame:
    """Predict a super class (``predicted_class_id``) for every metabolite with a plain formula.

    Uses multinomial regression. Metabolites with exactly one super class form the labelled set; those
    whose id ends in 0 or 5 are held out as the ``test`` split.
    """
    records = get_chemical_records(graph, "mol_formula").filter(
        is_plain_formula("mol_formula")
    )
    formulas = first_per_key(
        records, ["metabolite_id"], "record_id", ["mol_formula"]
    ).toDF("metabolite_id", "formula")
    labels = (
        get_super_classes(graph)
        .groupBy("metabolite_id")
        .agg(*named_columns(known_class_id="IF(count(*) = 1, min(class_id), NULL)"))
    )
    split_expr = (
        "CASE WHEN known_class_id IS NULL THEN 'unlabelled'"
        " WHEN right(metabolite_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
    )
    dataset = materialize(
        formulas.join(labels, "metabolite_id", "left").select(
            "*", *named_columns(split=split_expr)
        )
    )
    features = formula_features("formula")
    training_groups = dataset.filter("split = 'train'").groupBy(
        "formula", *named_columns(label="known_class_id")
    )
    prediction = fit_classifier(
        training_groups.agg(*named_columns(weight="count(*)")).withColumn(
            "features", features
        )
    )
    return dataset.withColumn("features", features).select(
        *dataset.columns, prediction.alias("predicted_class_id")
    )


def node_embeddings(graph: PropertyGraph, dimensions: int = 24) -> DataFrame:
    """Compute a unit-length embedding for every node. Dot products measure neighbourhood similarity."""
    schema = graph.schema
    endpoint_columns = [
        struct(
            map_literal_values(
                "file_name", get_endpoint_files(schema.edges, endpoint)
            ).alias("file_name"),
            *named_columns(node_key=f"{endpoint}_key"),
        ).alias(endpoint)
        for endpoint in ENDPOINTS
    ]
    nodes = graph.stacked_nodes(schema.nodes).selectExpr(
        "struct(file_name, node_key) AS node"
    )
    return embed_nodes(
        nodes, graph.stacked_edges(schema.edges).select(*endpoint_columns), dimensions
    ).select("node.*", "embedding")
