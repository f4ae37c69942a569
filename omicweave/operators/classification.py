"""A linear classifier whose predictions are plain column expressions."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

from omicweave.functions.expressions import literal_column
from omicweave.sources.scratch import materialize_observed

logger = logging.getLogger(__name__)


def fit_classifier(
    train_df: DataFrame, tolerance: float = 1e-4, max_rounds: int = 1_000
) -> Column:
    """Fit a multinomial logistic regression of a string ``label`` on a ``features`` array, weighted by ``weight``.

    Returns an expression that predicts the most likely label for any row with ``features``, or null if there are no
    labelled examples. The fitted model is never sent to tasks, as its summary can hold a reference to the session.
    Training stops on convergence within ``tolerance``; a warning is logged if it reaches ``max_rounds`` instead.
    """
    train_df, label_range = materialize_observed(
        train_df, first="min(label)", last="max(label)"
    )
    if label_range["first"] == label_range["last"]:
        return lit(label_range["first"]).cast("string")

    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train_df)
    regression = LogisticRegression(
        labelCol="class",
        weightCol="weight",
        family="multinomial",
        regParam=0.001,
        maxIter=max_rounds,
        tol=tolerance,
    )
    model = regression.fit(
        indexer.transform(train_df).withColumn("features", array_to_vector("features"))
    )
    if model.summary.totalIterations >= max_rounds:
        logger.warning("The classifier had not converged after %d rounds", max_rounds)

    score_exprs = []
    for class_index, (weights, intercept) in enumerate(
        zip(model.coefficientMatrix.toArray(), model.interceptVector)
    ):
        terms = (
            f"{weight}D * features[{feature_index}]"
            for feature_index, weight in enumerate(weights)
        )
        score_exprs.append(
            f"struct({intercept}D + {' + '.join(terms)} AS score, {class_index} AS number)"
        )
    return get(
        literal_column(indexer.labels),
        expr(f"greatest({', '.join(score_exprs)}).number"),
    )
