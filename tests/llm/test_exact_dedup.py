import hashlib
import random

import pytest

from omicweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_adversarial_text,
    with_conflicting_columns,
)

LONG_TEXT = "long " * 500_000
EDGE_CASE_ROWS = [
    *[
        (1, "Été"),
        (2, "ÉTé"),
        (3, "été"),
        (4, None),
        (5, ""),
        (None, ""),
        (6, " "),
        (7, "twice"),
        (7, "twice"),
    ],
    *[
        (7, "other"),
        (None, "nameless"),
        (None, "NAMELESS"),
        (8, LONG_TEXT + "a"),
        (9, LONG_TEXT + "b"),
        (10, LONG_TEXT + "A"),
    ],
]


@pytest.mark.parametrize("counters", [1, 100])
def test_edge_case_rows_match_on_both_code_paths(spark, counters):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), counters
    )
    expected = [
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 5, 3, False),
            (5, 5, 3, True),
            (None, 5, 3, False),
        ],
        *[
            (6, 6, 1, True),
            (7, 7, 2, False),
            (7, 7, 2, True),
            (7, 7, 1, True),
            (None, None, 2, False),
        ],
        *[(None, None, 2, True), (8, 10, 2, False), (9, 9, 1, True), (10, 10, 2, True)],
    ]
    assert_rows_equal(result_df.drop("digest"), expected)
    assert (
        result_df.filter("doc_id = 1").first().digest
        == hashlib.sha256("Été".encode()).digest()
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_dedup_keeps_one_complete_row_per_text(spark, counters):
    deduped_rows = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), counters
    ).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in deduped_rows],
        [(doc_id,) for doc_id in (2, 3, 5, 6, 7, 7, None, 9, 10)],
    )
    assert all(row[:2] in EDGE_CASE_ROWS for row in deduped_rows)
    assert_columns_preserved(deduped_rows)


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice([str.upper, str.lower, str])(
                random_adversarial_text(rng, rng.randrange(3))
            ),
        )
        for n in range(1_000)
    ]
    expected = brute_force.exact_duplicates(rows)
    assert_rows_equal(find_exact_duplicates(documents(spark, rows), 20), expected)
    assert_rows_equal(
        drop_exact_duplicates(documents(spark, rows), 20),
        [rows[row[0]] for row in expected if row[3]],
    )


def test_hot_key_is_spread_across_partitions(spark):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id DIV 3)) AS text"
    )
    result_df = find_exact_duplicates(docs_df, 16).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert result_df.filter("kept").count() == 10_001
    partition_counts = (
        result_df.filter("group_size = 10000 AND keep_id = 29997")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(n_rows for _, n_rows in partition_counts) == 10_000
        and len(partition_counts) > 1
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
