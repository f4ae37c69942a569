"""Imputation of a protein group's missing intensities from its observed samples.

Each log2 intensity is modelled as the group mean, plus a per-experiment sample offset (sample loading), plus a
residual. Residuals are correlated between samples of the same condition or batch. Spark estimates their covariance
across all groups, and each missing value is imputed with its conditional mean given the group's observed samples
(ordinary kriging, with samples in place of locations).
"""

import sys
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf, posexplode, when

from omicweave.functions.across import array_of, count_of, mean_of
from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import skew_join
from omicweave.plans.proteomics.groups import (
    log_intensity_exprs,
    sample_name_at,
    get_sample_names,
    measured_intensity_exprs,
)

# Pickle this module by value so executors can run its UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Floor on the covariance eigenvalues, as a fraction of their mean. Stabilizes the estimate on small inputs.
_MIN_RELATIVE_VARIANCE = 0.05


class Holdout(NamedTuple):
    """Measured values to mask and impute for model validation: one sample in the selected rows."""

    sample: str
    rows: Column


def impute_intensities(
    groups: DataFrame, holdout: Holdout | None = None, min_measured: int = 4
) -> DataFrame:
    """Impute a ``log2_estimate`` for each missing or held-out value in groups with at least ``min_measured`` values.

    Held-out values do not affect any estimate and are returned as ``log2_actual``.
    """
    if min_measured < (2 if holdout else 1):
        raise ValueError("min_measured must leave every group a visible value")
    samples = get_sample_names(groups)
    log_exprs = log_intensity_exprs(groups)
    holdout_position = (
        when(holdout.rows, samples.index(holdout.sample))
        if holdout
        else lit(None).cast("int")
    )
    masked_exprs = {
        column: f"IF(hidden = {position}, NULL, {column})"
        for position, column in enumerate(log_exprs)
    }
    intensities = (
        groups.where(f"{count_of(measured_intensity_exprs(groups))} >= {min_measured}")
        .select(
            "row_id",
            "experiment_id",
            *named_columns(**log_exprs),
            holdout_position.alias("hidden"),
        )
        .select(
            "row_id",
            "experiment_id",
            "hidden",
            *named_columns(**masked_exprs, withheld=f"{array_of(log_exprs)}[hidden]"),
        )
    )
    adjusted_expr = array_of(
        f"{column} - loadings[{position}]" for position, column in enumerate(log_exprs)
    )
    intensities = skew_join(
        intensities,
        _estimate_sample_offsets(intensities, list(log_exprs)),
        "experiment_id",
    ).select("*", *named_columns(values=adjusted_expr))
    precision = _estimate_precision_matrix(
        _compute_mean_squared_differences(intensities, len(samples))
    )

    @pandas_udf("array<double>")
    def impute_udf(values: pd.Series) -> pd.Series:
        return pd.Series(
            list(_impute_conditional_means(np.stack(values).astype(float), precision))
        )

    return (
        intensities.where(f"{count_of(log_exprs)} < {len(log_exprs)}")
        .select("*", posexplode(impute_udf("values")).alias("position", "estimate"))
        .where("values[position] IS NULL")
        .select(
            "row_id",
            sample_name_at(groups, "position").alias("sample_name"),
            *named_columns(
                is_hidden="position <=> hidden AND withheld IS NOT NULL",
                log2_actual="IF(position = hidden, withheld, NULL)",
                log2_estimate="loadings[position] + estimate",
            ),
        )
    )


def _estimate_sample_offsets(intensities: DataFrame, columns: list[str]) -> DataFrame:
    """Estimate each sample's mean offset from the group means per experiment, with slight shrinkage towards 0."""
    offset_exprs = (
        f"coalesce(sum({column} - level), 0D) / (count({column}) + 1)"
        for column in columns
    )
    with_group_means = intensities.select("*", *named_columns(level=mean_of(columns)))
    return with_group_means.groupBy("experiment_id").agg(
        *named_columns(loadings=array_of(offset_exprs))
    )


def _compute_mean_squared_differences(
    intensities: DataFrame, n_samples: int
) -> np.ndarray:
    """Compute the mean squared difference of each sample pair, smoothed with one pseudo-observation of 1."""
    diff_exprs = (
        f"(values[{i}] - values[{j}])" for i, j in combinations(range(n_samples), 2)
    )
    means_expr = array_of(
        f"(coalesce(sum({diff} * {diff}), 0D) + 1) / (count({diff}) + 1)"
        for diff in diff_exprs
    )
    squared_differences = np.zeros((n_samples, n_samples))
    squared_differences[np.triu_indices(n_samples, 1)] = intensities.selectExpr(
        means_expr
    ).first()[0]
    return squared_differences + squared_differences.T


def _estimate_precision_matrix(squared_differences: np.ndarray) -> np.ndarray:
    """Estimate the inverse covariance of the residuals, centred so that it is invariant to the group mean."""
    centring_matrix = np.eye(len(squared_differences)) - 1 / len(squared_differences)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -centring_matrix @ squared_differences @ centring_matrix / 2
    )
    eigenvalues = np.maximum(eigenvalues, _MIN_RELATIVE_VARIANCE * eigenvalues.mean())
    return (
        centring_matrix
        @ (eigenvectors / eigenvalues)
        @ eigenvectors.T
        @ centring_matrix
    )


def _impute_conditional_means(values: np.ndarray, precision: np.ndarray) -> np.ndarray:
    """Replace each NaN with its conditional mean, solving one small linear system per missingness pattern."""
    patterns, row_pattern_ids = np.unique(np.isnan(values), axis=0, return_inverse=True)
    for pattern_id, is_missing in enumerate(patterns):
        row_mask = row_pattern_ids == pattern_id
        weights = -np.linalg.solve(
            precision[np.ix_(is_missing, is_missing)],
            precision[np.ix_(is_missing, ~is_missing)],
        )
        values[np.ix_(row_mask, is_missing)] = (
            values[np.ix_(row_mask, ~is_missing)] @ weights.T
        )
    return values
