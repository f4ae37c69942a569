"""Predict retention time from a molecular formula."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from omicweave.functions.chemistry import (
    formula_features,
    is_inchikey,
    is_plain_formula,
)
from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import is_valid_intensity
from omicweave.sources.scratch import materialize_observed

_RIDGE_PENALTY = 0.01


def predict_retention_time(entries: DataFrame) -> DataFrame:
    """Return ``predicted_rt`` for every library entry with a plain formula and a well-formed InChIKey.

    Entries whose key starts with A to E are held out as the ``test`` split. The key is a hash of the
    structure, so a compound never appears in both ``train`` and ``test``. The model is a ridge regression,
    fitted in one pass over the ``train`` split.
    """
    split = "CASE WHEN retention_time IS NULL THEN 'unlabelled' WHEN inchikey < 'F' THEN 'test' ELSE 'train' END"
    features = array_to_vector(formula_features("formula"))
    examples, counts = materialize_observed(
        entries.filter(is_plain_formula("formula") & is_inchikey("inchikey"))
        .withColumn(
            "retention_time",
            when(is_valid_intensity("retention_time"), col("retention_time")),
        )
        .select(
            "row_id",
            *named_columns(split=split),
            "retention_time",
            features.alias("features")
        ),
        n_train="count_if(split = 'train')",
    )
    if not counts["n_train"]:
        return examples.withColumn("predicted_rt", lit(None).cast("double")).drop(
            "features"
        )
    regression = LinearRegression(
        labelCol="retention_time",
        predictionCol="predicted_rt",
        solver="normal",
        regParam=_RIDGE_PENALTY,
    )
    return (
        regression.fit(examples.filter("split = 'train'"))
        .transform(examples)
        .drop("features")
    )
