"""Exact medians, significance tests and false discovery rate (FDR) control."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from omicweave.functions.across import count_of, max_of, mean_of, min_of, sum_of
from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import skew_join
from omicweave.operators.ordered import SlicedGroups, WindowAggregate

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / _SKETCH_ACCURACY

# Special functions from Commons Math, which ships with Spark; calling them keeps rows in the JVM.
_BETA_CLASS = "org.apache.commons.math3.special.Beta"
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of a finite, non-null column per group. Keys must not be null.

    Spark's ``median`` holds all of a group's values in one task's memory. This instead uses a quantile
    sketch to bound the median. Values outside the bounds are only counted, and those inside (less
    than 0.1%) are ranked.
    """
    bounds_expr = f"percentile_approx({value_col}, array({0.5 - _QUANTILE_MARGIN}D, {0.5 + _QUANTILE_MARGIN}D), {_SKETCH_ACCURACY})"
    bounds = df.groupBy(*keys).agg(*named_columns(bracket=bounds_expr))
    clamped_expr = (
        f"CASE WHEN {value_col} < bracket[0] THEN double('-inf')"
        f" WHEN {value_col} > bracket[1] THEN double('inf') ELSE {value_col} END"
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return (
        skew_join(df.select(*keys, value_col), bounds, keys)
        .groupBy(*keys, *named_columns(level=clamped_expr))
        .agg(*named_columns(n="count(*)"))
        .select(
            "*",
            *named_columns(
                n_up_to=f"sum(n) OVER ({partition_by} ORDER BY level)",
                n_all=f"sum(n) OVER ({partition_by})",
            ),
        )
        .filter("2 * n_up_to >= n_all AND 2 * (n_up_to - n) <= n_all")
        .groupBy(*keys)
        .agg(expr("min(level) + (max(level) / 2 - min(level) / 2)").alias(output_col))
    )


def welch_test(
    df: DataFrame, first_cols: list[str], second_cols: list[str]
) -> DataFrame:
    """Run Welch's unequal-variance t-test per row on the non-null values of two column groups.

    Keeps rows with at least two values in each group. Adds ``n_first``, ``n_second``, ``mean_difference``
    (second minus first) and the two-sided ``p_value``, which is null if both groups have zero variance.
    """

    def variance_of_mean(columns: list[str], mean_col: str, count_col: str) -> str:
        sum_of_squares = sum_of(
            f"({column} - {mean_col}) * ({column} - {mean_col})" for column in columns
        )
        return f"IF({min_of(columns)} = {max_of(columns)}, 0D, {sum_of_squares} / ({count_col} - 1) / {count_col})"

    variances = {
        "_v1": variance_of_mean(first_cols, "_m1", "n_first"),
        "_v2": variance_of_mean(second_cols, "_m2", "n_second"),
    }
    degrees_of_freedom = "try_divide(pow(_v1 + _v2, 2), _v1 * _v1 / (n_first - 1) + _v2 * _v2 / (n_second - 1))"
    t_squared = "pow(_m2 - _m1, 2) / (_v1 + _v2)"
    p_value_expr = f"reflect('{_BETA_CLASS}', 'regularizedBeta', _df / (_df + {t_squared}), _df / 2, 0.5D)"
    return (
        df.select(
            "*",
            *named_columns(
                n_first=count_of(first_cols), n_second=count_of(second_cols)
            ),
        )
        .filter("n_first >= 2 AND n_second >= 2")
        .select("*", *named_columns(_m1=mean_of(first_cols), _m2=mean_of(second_cols)))
        .select("*", *named_columns(**variances))
        .select("*", *named_columns(_df=degrees_of_freedom))
        .select(
            "*",
            *named_columns(
                mean_difference="_m2 - _m1",
                p_value=f"IF(_df IS NULL, NULL, double({p_value_expr}))",
            ),
        )
        .drop("_m1", "_m2", "_v1", "_v2", "_df")
    )


def hypergeometric_test(
    df: DataFrame,
    observed: str,
    population_successes: str,
    sample_size: str,
    population_size: str,
) -> DataFrame:
    """Add ``p_value``, the probability of at least ``observed`` successes in the sample.

    The count arguments are SQL expressions. The tail is always summed away from the mean, so terms
    decay immediately; below the mean, the complement is used. The sum is truncated once terms fall
    below double precision, so the number of terms grows only with the square root of the counts.
    """

    def log_choose(n: str, k: str) -> str:
        return f"(-ln({n} + 1) - double(reflect('{_BETA_CLASS}', 'logBeta', {n} - ({k}) + 1D, {k} + 1D)))"

    log_first_term = (
        f"{log_choose('_marked', '_from')} + {log_choose('_all - _marked', '_drawn - _from')}"
        f" - {log_choose('_all', '_drawn')}"
    )
    term_ratio = (
        "(_marked - k) / (k + 1) * (_drawn - k) / (_all - _marked - _drawn + k + 1)"
    )
    max_k = "least(_marked, _drawn, _from + 40 + ceil(10 * sqrt(_mean)))"
    relative_sum = f"aggregate(sequence({max_k}, _from, -1), 0D, (rest, k) -> 1 + {term_ratio} * rest)"
    tail_probability = f"IF(_from > least(_marked, _drawn), 0D, exp({log_first_term} + ln({relative_sum})))"
    return (
        df.select(
            "*",
            *named_columns(
                _all=f"bigint({population_size})", _drawn=f"bigint({sample_size})"
            ),
        )
        .select("*", *named_columns(_mean=f"_drawn / _all * {population_successes}"))
        .select("*", *named_columns(_upper=f"{observed} > _mean"))
        .select(
            "*",
            *named_columns(
                _from=f"IF(_upper, {observed}, _drawn - {observed} + 1)",
                _marked=f"IF(_upper, {population_successes}, _all - {population_successes})",
            ),
        )
        .select("*", *named_columns(_tail=f"least({tail_probability}, 1D)"))
        .select(*df.columns, *named_columns(p_value="IF(_upper, _tail, 1 - _tail)"))
    )


def chi_square_tail_expr(statistic: str, degrees_of_freedom: str) -> str:
    """Return a SQL expression for the upper-tail probability of a chi-square statistic."""
    return f"double(reflect('{_GAMMA_CLASS}', 'regularizedGammaQ', ({degrees_of_freedom}) / 2D, ({statistic}) / 2D))"


def benjamini_hochberg(
    df: DataFrame, keys: Sequence[str], test_id_col: str
) -> DataFrame:
    """Add ``q_value``, the FDR-adjusted ``p_value`` within each group.

    Rows with a null ``p_value`` are excluded from the test count and get a null ``q_value``.
    """
    flagged = df.withColumn("_untested", isnull("p_value"))
    return (
        SlicedGroups.of(flagged, [*keys, "_untested"], ["p_value", test_id_col])
        .with_totals(
            _place=WindowAggregate("sum", "1"),
            _n_tests=WindowAggregate("sum", "1", "whole_group"),
        )
        .with_totals(
            q_value=WindowAggregate("min", "p_value * (_n_tests / _place)", "from_row")
        )
        .rows()
        .drop("_untested", "_place", "_n_tests")
    )


def pearson_corr_expr(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation of two columns that are null in the same rows.

    Unlike ``corr``, it yields null rather than an error or a rounding artefact when either column is constant.
    """
    return (
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1D, least(1D,"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})))), NULL)"
    )
