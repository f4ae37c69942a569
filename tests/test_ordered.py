import math
import random
from itertools import accumulate

import pytest

from omicweave.operators.ordered import (
    MIN_SLICE_ROWS,
    SlicedGroups,
    WindowAggregate,
    average_rank,
    assign_first_seen_ids,
    add_row_numbers,
)
from tests.builders import frame
from tests.comparison import assert_rows_equal


@pytest.fixture(params=[10, 1_000_000], ids=["sliced", "unsliced"])
def any_slicing(request, configure):
    configure(MIN_SLICE_ROWS.key, request.param)


def make_skewed_rows(n):
    rng = random.Random(5)
    keys = ["hot"] * 30 + [None] * 10 + [str(key) for key in range(30)]
    scores = [-math.inf, -1.5, 0.0, 0.0, 0.0, 1e-300, 7.0, math.inf]
    return [
        (rng.choice(keys), rng.choice(scores), f"é{row}", rng.randint(-9, 9))
        for row in range(n)
    ]


@pytest.mark.usefixtures("any_slicing")
def test_window_aggregates_match_reference(spark):
    rows, expected = make_skewed_rows(600), []
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])
        running_sums = list(accumulate(row[3] for row in group))
        expected += [
            (
                *row,
                running_sums[i],
                max(following[3] for following in group[i:]),
                len(group),
                min(running_sums[i:]),
            )
            for i, row in enumerate(group)
        ]
    aggregated = (
        SlicedGroups.of(
            frame(spark, "key STRING, score DOUBLE, id STRING, n BIGINT", rows),
            ["key"],
            ["score", "id"],
        )
        .with_totals(
            so_far=WindowAggregate("sum", "n"),
            ahead=WindowAggregate("max", "n", "from_row"),
            size=WindowAggregate("sum", "1", "whole_group"),
        )
        .with_totals(lowest_ahead=WindowAggregate("min", "so_far", "from_row"))
    )
    assert_rows_equal(aggregated.rows(), expected)


def test_skewed_group_is_split_into_small_slices(spark, configure):
    configure(MIN_SLICE_ROWS.key, 100)
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS tied", "id"
    )
    slice_sizes = (
        SlicedGroups.of(df, ["key"], ["tied", "id"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes.groupBy().max("count").first()[0] < 2_000


@pytest.mark.usefixtures("any_slicing")
def test_row_numbers_are_contiguous_with_nulls_first_and_nans_last(spark):
    values = [None] * 40 + [1.0] * 40 + [math.nan] * 40
    numbered = add_row_numbers(
        frame(spark, "id BIGINT, value DOUBLE", enumerate(values)),
        [],
        ["value", "id"],
        "number",
    )
    assert_rows_equal(numbered.select("id", "number"), [(n, n) for n in range(120)])


@pytest.mark.usefixtures("any_slicing")
def test_ids_are_assigned_in_first_seen_order(spark):
    words = random.Random(1).choices([str(n) for n in range(80)], k=300)
    ids = assign_first_seen_ids(
        frame(spark, "place BIGINT, word STRING", enumerate(words)),
        [],
        "word",
        ["place"],
        "id",
    )
    assert_rows_equal(ids, enumerate(dict.fromkeys(words)))


def test_tied_rows_get_average_rank(spark):
    ranked = [
        ("a", 3, 1.5),
        ("a", 3, 1.5),
        ("a", 9, 3.0),
        ("a", None, None),
        (None, 1, None),
        ("b", 9, 1.0),
    ]
    assert_rows_equal(
        average_rank(frame(spark, "key STRING, id BIGINT", ranked), "key", "id"), ranked
    )
