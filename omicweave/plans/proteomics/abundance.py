"""Quality control, normalisation and comparison of protein intensities.

An intensity is *measured* if it is finite and positive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    when,
)

from omicweave.functions.across import array_of
from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import is_valid_intensity
from omicweave.functions.text import is_present
from omicweave.operators.joins import skew_join
from omicweave.operators.statistics import (
    benjamini_hochberg,
    exact_median,
    pearson_corr_expr,
    welch_test,
)
from omicweave.plans.proteomics.groups import (
    CONTAMINANT_PREFIX,
    DECOY_PREFIX,
    log_intensity_exprs,
    unpivot_measured_intensities,
    sample_name_at,
    get_sample_names,
    unpivot_samples,
)

SAMPLE_KEYS = ["experiment_id", "sample_name"]
_QUANTILE_ACCURACY = 1000


def summarize_sample_quality(groups: DataFrame) -> DataFrame:
    """Compute per-sample measured, zero and invalid counts, median intensity and contaminant share to detect failed runs."""
    flagged_groups = groups.withColumn(
        "is_contaminant", col("protein_ids").startswith(CONTAMINANT_PREFIX)
    )
    intensities = unpivot_samples(
        flagged_groups, "experiment_id", "is_contaminant"
    ).withColumn(
        "signal", when(is_valid_intensity("lfq_intensity"), col("lfq_intensity"))
    )
    sample_stats = intensities.groupBy(*SAMPLE_KEYS).agg(
        *named_columns(
            n_measured="count(signal)",
            n_zero="count_if(lfq_intensity = 0)",
            n_invalid="count(*) - count(signal) - count_if(lfq_intensity = 0)",
            contaminant_share="sum(IF(is_contaminant, coalesce(signal, 0D), 0D)) / sum(signal)",
        )
    )
    return sample_stats.join(
        _compute_sample_medians(groups), SAMPLE_KEYS, "left"
    ).selectExpr(
        *SAMPLE_KEYS,
        "n_measured",
        "n_zero",
        "n_invalid",
        "median AS median_intensity",
        "contaminant_share",
    )


def normalize_intensities(groups: DataFrame) -> DataFrame:
    """Scale measured intensities so that each sample's median equals its experiment's median of medians."""
    # The window is small: it has only one row per sample.
    medians = _compute_sample_medians(groups).select(
        "*", *named_columns(target="median(median) OVER (PARTITION BY experiment_id)")
    )
    return skew_join(
        unpivot_measured_intensities(groups, "row_id", "experiment_id"),
        medians,
        SAMPLE_KEYS,
    ).selectExpr(
        "row_id",
        *SAMPLE_KEYS,
        "lfq_intensity",
        "lfq_intensity * (target / median) AS normalized_intensity",
    )


def compute_differential_abundance(
    groups: DataFrame, control: str = "ctrl_", treated: str = "treat_"
) -> DataFrame:
    """Run Welch's t-test on each group's log2 intensities, with Benjamini-Hochberg correction per experiment.

    Samples are assigned to a condition by name prefix. A group needs at least two measured samples per condition.
    """
    log_exprs = log_intensity_exprs(groups)
    control_columns, treated_columns = (
        [
            column
            for column, sample in zip(log_exprs, get_sample_names(groups))
            if sample.startswith(prefix)
        ]
        for prefix in (control, treated)
    )
    test_results = welch_test(
        groups.select("row_id", "experiment_id", *named_columns(**log_exprs)),
        control_columns,
        treated_columns,
    ).selectExpr(
        "row_id",
        "experiment_id",
        "n_first AS n_ctrl",
        "n_second AS n_treat",
        "pow(2, mean_difference) AS fold_change",
        "p_value",
    )
    return benjamini_hochberg(test_results, ["experiment_id"], "row_id")


def compute_sample_correlation(groups: DataFrame, min_groups: int = 3) -> DataFrame:
    """Correlate log2 intensities for each sample pair in an experiment, using the groups measured in both."""
    pairs = (
        groups.select(
            "experiment_id",
            *named_columns(logs=array_of(log_intensity_exprs(groups).values())),
        )
        .selectExpr("*", "posexplode(logs) AS (first, x)")
        .selectExpr("*", "posexplode(logs) AS (second, y)")
        .filter("first < second")
        .selectExpr(
            "experiment_id",
            "first",
            "second",
            "nvl2(y, x, NULL) AS x",
            "nvl2(x, y, NULL) AS y",
        )
    )
    correlations = pairs.groupBy("experiment_id", "first", "second").agg(
        *named_columns(
            n_groups="count(x)",
            correlation=f"IF(count(x) >= {min_groups}, {pearson_corr_expr('x', 'y')}, NULL)",
        )
    )
    sample_names = sample_name_at(groups, "first"), sample_name_at(groups, "second")
    return correlations.select(
        "experiment_id",
        least(*sample_names).alias("sample_a"),
        greatest(*sample_names).alias("sample_b"),
        "n_groups",
        "correlation",
    )


def get_top_proteins(groups: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most abundant groups per sample, excluding decoys and contaminants."""
    protein_ids = col("protein_ids")
    is_decoy_or_contaminant = protein_ids.startswith(
        DECOY_PREFIX
    ) | protein_ids.startswith(CONTAMINANT_PREFIX)
    valid_groups = groups.filter(is_present(protein_ids) & ~is_decoy_or_contaminant)
    intensities = unpivot_measured_intensities(
        valid_groups, "experiment_id", "row_id", "protein_ids"
    )
    # Spark applies the row_number limit in each task before the shuffle, so window partitions stay small.
    rank_window = Window.partitionBy(*SAMPLE_KEYS).orderBy(
        desc("lfq_intensity"), "row_id"
    )
    top_groups = intensities.withColumn(
        "abundance_rank", row_number().over(rank_window)
    ).filter(f"abundance_rank <= {n}")
    totals = intensities.groupBy(*SAMPLE_KEYS).agg(
        *named_columns(total="sum(lfq_intensity)")
    )
    return top_groups.join(totals, SAMPLE_KEYS).selectExpr(
        *SAMPLE_KEYS,
        "abundance_rank",
        "row_id",
        "protein_ids",
        "lfq_intensity",
        "lfq_intensity / total AS share",
    )


def estimate_intensity_quantiles(
    groups: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each sample's measured intensities, with a rank error of at most 0.1%."""
    approx_percentiles = percentile_approx(
        "lfq_intensity", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        unpivot_measured_intensities(groups, "experiment_id")
        .groupBy(*SAMPLE_KEYS)
        .agg(
            *named_columns(n_values="count(*)"),
            map_from_arrays(lit(list(percentiles)), approx_percentiles).alias("levels"),
        )
        .selectExpr("*", "explode(levels) AS (percentile, intensity)")
        .select(*SAMPLE_KEYS, "percentile", "n_values", "intensity")
    )


def _compute_sample_medians(groups: DataFrame) -> DataFrame:
    return exact_median(
        unpivot_measured_intensities(groups, "experiment_id"),
        SAMPLE_KEYS,
        "lfq_intensity",
    )
