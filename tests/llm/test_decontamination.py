import random

import pytest

from omicweave.llm.decontamination import (
    BLOCK_BYTES,
    LeakThresholds,
    find_contamination,
    remove_contamination,
)
from tests.builders import get_executed_plan, frame
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize(
    "limits, block_bytes",
    [
        (LeakThresholds(), 1 << 20),
        (LeakThresholds(6, 75), 1 << 20),
        (LeakThresholds(7), 400),
    ],
)
def test_contamination_matches_brute_force(spark, configure, limits, block_bytes):
    configure(BLOCK_BYTES.key, block_bytes)
    rng = random.Random(0)
    items = [
        (item_id, random_text(rng, rng.randrange(4, 20), 3)) for item_id in range(25)
    ]
    items += [(100, items[0][1]), (101, items[1][1][3:]), (102, "w3"), (103, "w0, W3")]
    rows = [
        (doc_id, random_text(rng, rng.randrange(80), 3 + (doc_id % 9 == 0)))
        for doc_id in range(60)
    ]
    rows += [
        (60 + item_id, f"{random_text(rng, 5)} {text.upper()}; {random_text(rng, 5)}")
        for item_id, text in items[:25]
    ]
    actual = find_contamination(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, items), limits
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = brute_force.split_alphanumeric(rows[row.doc_id][1])
        hit_positions, item_ids = brute_force.leaks(
            rows[row.doc_id][1], items, limits.n_words, limits.percent
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert {pos for span in row.spans for pos in range(*span)} == hit_positions
        assert brute_force.split_alphanumeric(row.text) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]


def test_edge_case_rows(spark):
    items_df = frame(
        spark,
        ITEMS_SCHEMA,
        [
            (1, "é b c"),
            (1, "é b c"),
            (1, "q r"),
            (None, "no name"),
            (2, None),
            (3, "?!"),
        ],
    )
    long_text = "filler " * 400_000
    rows = [
        (None, "X é-B, c!"),
        (1, "q r é b c"),
        (1, "q r é b c"),
        (2, None),
        (3, ""),
        (4, "é b"),
        (5, "c É b c"),
    ]
    rows += [(6, f"{long_text}no name")]
    docs_df = with_conflicting_columns(documents(spark, rows).coalesce(1))
    actual = find_contamination(docs_df, items_df).collect()
    expected = [
        (None, "X !", 3, ["1"]),
        (1, "", 5, ["1"]),
        (1, "", 5, ["1"]),
        (2, None, 0, []),
        (3, "", 0, []),
    ]
    expected += [(4, "é b", 0, []), (5, "c É b c", 0, []), (6, long_text, 2, [])]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_hit, row.item_ids) for row in actual], expected
    )
    assert_columns_preserved(actual, replaced=("n_words", "spans"))

    clean_rows = remove_contamination(docs_df, items_df).collect()
    assert_rows_equal(
        [row[:2] for row in clean_rows], [row[:2] for row in expected if row[0] != 1]
    )
    assert_columns_preserved(clean_rows)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_drops_row_when_span_removal_creates_new_match(spark, configure, block_bytes):
    configure(BLOCK_BYTES.key, block_bytes)
    items_df = frame(
        spark, ITEMS_SCHEMA, [(1, "a b c d"), (2, "p q r s"), (3, "x y z")]
    )
    nested_rows = [
        (1, "k a b, p q r s; c d"),
        (2, "k p q x y z r s"),
        (3, "k x a b c d y z"),
        (None, "x a b c d y z"),
    ]
    other_rows = [
        (4, "a b x y z k c d"),
        (5, "a b k c d"),
        (6, None),
        (7, "k x y a b c d p q r s k z"),
    ]
    clean_df = remove_contamination(
        documents(spark, nested_rows + other_rows).coalesce(1), items_df
    )
    assert_rows_equal(
        clean_df, [(4, "a b  k c d"), (5, "a b k c d"), (6, None), (7, "k x y  k z")]
    )


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert_rows_equal(
        remove_contamination(
            documents(spark, [(1, "a")]), frame(spark, ITEMS_SCHEMA, [])
        ),
        [(1, "a")],
    )


def test_scans_corpus_once_without_shuffle(spark):
    plan = get_executed_plan(
        remove_contamination(
            documents(spark, [(1, "a b")]), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
