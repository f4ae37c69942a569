"""Clustering, co-regulation and PCA of protein group response profiles.

A group's *profile* is its mean-centred log2 intensities across samples. It is defined only for groups
measured in every sample.
"""

import logging
import sys
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, get, lit, pandas_udf, posexplode

from omicweave.functions.across import array_of, count_of, mean_of, sum_of
from omicweave.functions.expressions import named_columns
from omicweave.functions.text import split_list
from omicweave.operators.joins import skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.neighbours import NeighbourSearch, nearest_neighbours
from omicweave.operators.ordered import add_row_numbers
from omicweave.plans.proteomics.groups import (
    CONTAMINANT_PREFIX,
    DECOY_PREFIX,
    log_intensity_exprs,
    sample_name_at,
    get_sample_names,
    measured_intensity_exprs,
)
from omicweave.sources.scratch import materialize, materialize_observed

# Pickle this module by value so executors can run its UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

_MIN_GROUPS_FOR_COMPONENTS = 4
_MIN_TOTAL_VARIANCE = 1e-9
_MIN_VECTOR_NORM = 1e-6


def build_response_profiles(groups: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``row_id``, ``experiment_id``, ``keep_columns`` and the ``profile`` of each fully measured group."""
    log_exprs = log_intensity_exprs(groups)
    keep_columns = ("row_id", "experiment_id", *keep_columns)
    return (
        groups.where(f"{count_of(measured_intensity_exprs(groups))} = {len(log_exprs)}")
        .select(*keep_columns, *named_columns(**log_exprs))
        .select("*", *named_columns(level=mean_of(list(log_exprs))))
        .select(
            *keep_columns,
            *named_columns(
                profile=array_of(f"{column} - level" for column in log_exprs)
            ),
        )
    )


def cluster_profiles(
    groups: DataFrame,
    n_clusters: int = 6,
    seed: int = 7,
    tolerance: float = 0.01,
    max_rounds: int = 1_000,
) -> DataFrame:
    """Cluster the profiles of all experiments with k-means, and add each one's squared distance to its centroid.

    The fit converges when no centroid moves by more than ``tolerance``. Logs a warning if it reaches ``max_rounds``.
    """
    profiles, metrics = materialize_observed(
        build_response_profiles(groups), n_rows="count(*)"
    )
    if metrics["n_rows"]:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            tol=tolerance,
            maxIter=max_rounds,
            predictionCol="cluster_no",
        )
        model = k_means.fit(features_df)
        if model.summary.numIter >= max_rounds:
            logger.warning("k-means had not converged after %d rounds", max_rounds)
        assignments = model.transform(features_df)
    else:
        assignments = profiles.withColumn("cluster_no", lit(0))

    mean_exprs = ", ".join(
        f"avg(profile[{position}])" for position in range(len(get_sample_names(groups)))
    )
    centroids = assignments.groupBy("cluster_no").agg(
        *named_columns(mean=f"array({mean_exprs})")
    )
    distance_expr = "aggregate(zip_with(profile, mean, (x, m) -> x - m), 0D, (sum, gap) -> sum + gap * gap)"
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "row_id",
        "experiment_id",
        "cluster_no",
        *named_columns(squared_distance=distance_expr),
    )


def find_coregulated_proteins(
    groups: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Find the nearest neighbours (``partner_id``) of each ``uniprot_id`` by response across all experiments.

    Each group is represented by its leading protein, and skipped if that is a decoy or contaminant. A protein's vector
    concatenates its first profile from each experiment, minus that experiment's mean profile. Proteins with fewer than
    two profiles or a near-zero vector are dropped. ``similarity`` is the exact cosine similarity of two vectors, and
    ``n_experiments`` is the number of experiments in which both proteins have a profile.
    """
    leading_proteins = groups.withColumn(
        "item", get(split_list("protein_ids"), 0)
    ).where(
        f"item != '' AND NOT startswith(item, '{DECOY_PREFIX}') AND NOT startswith(item, '{CONTAMINANT_PREFIX}')"
    )
    profiles = first_per_key(
        build_response_profiles(leading_proteins, "item"),
        ["experiment_id", "item"],
        "row_id",
        ["profile"],
    )
    profiles = materialize(profiles)
    positions = range(len(get_sample_names(groups)))
    mean_profiles = profiles.groupBy("experiment_id").agg(
        *named_columns(average=array_of(f"avg(profile[{i}])" for i in positions))
    )
    centred = skew_join(
        profiles,
        add_row_numbers(mean_profiles, [], ["experiment_id"], "block"),
        "experiment_id",
    ).select(
        "item",
        "block",
        *named_columns(
            values=array_of(f"profile[{i}] - average[{i}]" for i in positions)
        ),
    )
    norm_expr = f"sqrt(sum({sum_of(f'values[{i}] * values[{i}]' for i in positions)}))"
    vectors = (
        centred.groupBy("item")
        .agg(
            *named_columns(
                parts="sort_array(collect_list(struct(block, values)))",
                length=norm_expr,
            )
        )
        .where(f"size(parts) >= 2 AND length > {_MIN_VECTOR_NORM}")
        .select(
            "item",
            *named_columns(
                blocks="parts.block",
                values="transform(flatten(parts.values), x -> x / length)",
            ),
        )
    )
    return nearest_neighbours(vectors, search).toDF(
        "uniprot_id", "partner_id", "similarity", "n_experiments"
    )


def compute_sample_pca(groups: DataFrame, n_components: int = 2) -> DataFrame:
    """Compute the top principal components of each experiment's samples, with every sample's loading.

    Spark aggregates an experiment of any size into its sample covariance matrix, and only that matrix is decomposed.
    """
    n_samples = len(get_sample_names(groups))
    covariance_exprs = [
        f"covar_samp(profile[{i}], profile[{j}])"
        for i, j in combinations_with_replacement(range(n_samples), 2)
    ]
    trace_expr = " + ".join(
        f"covar_samp(profile[{i}], profile[{i}])" for i in range(n_samples)
    )

    @pandas_udf("array<struct<cumulative_share: double, loadings: array<double>>>")
    def principal_axes_udf(upper_triangles: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _compute_principal_axes(upper_triangle, n_samples, n_components)
                for upper_triangle in upper_triangles
            ]
        )

    return (
        build_response_profiles(groups)
        .groupBy("experiment_id")
        .agg(
            *named_columns(
                n_groups="count(*)",
                trace=trace_expr,
                triangle=f"array({', '.join(covariance_exprs)})",
            )
        )
        .where(
            f"n_groups >= {_MIN_GROUPS_FOR_COMPONENTS} AND trace >= {_MIN_TOTAL_VARIANCE}"
        )
        .select(
            "experiment_id",
            "n_groups",
            posexplode(principal_axes_udf("triangle")).alias("rank", "axis"),
        )
        .selectExpr("*", "posexplode(axis.loadings) AS (position, loading)")
        .select(
            "experiment_id",
            *named_columns(component="rank + 1"),
            sample_name_at(groups, "position").alias("sample_name"),
            "n_groups",
            "axis.cumulative_share",
            "loading",
        )
    )


def _compute_principal_axes(
    upper_triangle: np.ndarray, n_samples: int, n_components: int
) -> list[dict]:
    covariance = np.zeros((n_samples, n_samples))
    covariance[np.triu_indices(n_samples)] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    cumulative_variance_ratios = np.cumsum(eigenvalues[::-1]) / np.trace(covariance)
    # An eigenvector's sign is arbitrary; make its largest-magnitude entry positive so results are deterministic.
    return [
        {
            "cumulative_share": ratio,
            "loadings": vector * np.sign(vector[np.abs(vector).argmax()]),
        }
        for ratio, vector in zip(
            cumulative_variance_ratios[:n_components], eigenvectors.T[::-1]
        )
    ]
