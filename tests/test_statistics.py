import math
import random
import statistics
from fractions import Fraction

import pytest

from omicweave.operators.ordered import MIN_SLICE_ROWS
from omicweave.operators.statistics import (
    benjamini_hochberg,
    exact_median,
    hypergeometric_test,
    welch_test,
)
from tests import brute_force
from tests.builders import frame
from tests.comparison import assert_rows_equal


def test_exact_median_of_small_groups(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(1, 12)) for _ in range(size)] for size in range(1, 40)
    }
    df = frame(
        spark,
        "size BIGINT, x DOUBLE",
        [(size, x) for size, values in groups.items() for x in values],
    )
    assert_rows_equal(
        exact_median(df, ["size"], "x"),
        [(size, statistics.median(xs)) for size, xs in groups.items()],
    )


def test_exact_median_of_groups_exceeding_quantile_sketch_accuracy(spark):
    sizes = [1_666, 3_334, 10_000, 60_001, 400_000]
    df = frame(spark, "size BIGINT", [(size,) for size in sizes]).selectExpr(
        "size", "explode(sequence(1, size)) AS n"
    )
    medians_df = exact_median(
        df.repartition(5).selectExpr("size", "double(n) AS x"), ["size"], "x"
    )
    assert_rows_equal(
        medians_df, [(size, (size + 1) / 2) for size in sizes], tolerance=0
    )


def test_hypergeometric_p_values_match_exact_tail_probabilities(spark):
    small_cases = [
        (k, successes, draws, 9)
        for successes in range(1, 10)
        for draws in range(1, 10)
        for k in range(1, 10)
    ]
    large_cases = [(k, 400, 900, 5_000) for k in (1, 60, 72, 73, 90, 200, 330)] + [
        (2, 30, 40, 10**9),
        (700, 2_900, 720, 3_000),
    ]
    cases = [
        (k, successes, draws, n)
        for k, successes, draws, n in small_cases + large_cases
        if successes + draws - n <= k <= min(successes, draws)
    ]
    df = frame(spark, "k BIGINT, marked BIGINT, drawn BIGINT, n BIGINT", cases)
    for k, successes, draws, n, p_value in hypergeometric_test(
        df, "k", "marked", "drawn", "n"
    ).collect():
        tail_count = sum(
            math.comb(successes, i) * math.comb(n - successes, draws - i)
            for i in range(k, draws + 1)
        )
        assert p_value == pytest.approx(
            float(Fraction(tail_count, math.comb(n, draws))), rel=1e-9, abs=0
        )


def test_welch_requires_two_values_per_group_and_nonzero_variance(spark):
    rows = [
        (1, 0.1, 0.1, 0.1, 5.0, 5.0),
        (2, 1.0, None, None, 2.0, 3.0),
        (3, 0.0, None, 0.0, 1.0, 3.0),
    ]
    result_df = welch_test(
        frame(spark, "id INT, a DOUBLE, b DOUBLE, c DOUBLE, x DOUBLE, y DOUBLE", rows),
        list("abc"),
        list("xy"),
    )
    # With one degree of freedom, t follows the Cauchy distribution.
    assert_rows_equal(
        result_df.select("id", "p_value"),
        [(1, None), (3, 1 - 2 * math.atan(2) / math.pi)],
    )


def test_benjamini_hochberg_handles_ties_and_nulls(spark, configure):
    configure(MIN_SLICE_ROWS.key, 10)
    rng = random.Random(3)
    groups = {
        key: rng.choices(
            [None, 0.0, 1.0, 0.01, *(rng.random() ** 3 for _ in range(20))], k=150
        )
        for key in "ab"
    }
    expected = [
        (key, test_id, p, q)
        for key, p_values in groups.items()
        for test_id, (p, q) in enumerate(zip(p_values, brute_force.q_values(p_values)))
    ]
    p_values_df = frame(spark, "key STRING, test BIGINT, p_value DOUBLE", expected)
    assert_rows_equal(benjamini_hochberg(p_values_df, ["key"], "test"), expected)
