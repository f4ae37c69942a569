import random
from unittest.mock import Mock

import pytest

from omicweave.llm import set_join
from omicweave.llm.line_dedup import remove_repeated_lines
from omicweave.llm.set_join import TILE_POSTINGS
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("percent, tile_postings", [(80, 2_000), (80, 5), (50, 30)])
def test_removed_lines_match_brute_force(spark, configure, percent, tile_postings):
    configure(TILE_POSTINGS.key, tile_postings)
    rng = random.Random(percent)
    lines = [random_text(rng, rng.randrange(12), 14) for _ in range(300)]
    for size in (10, 40, 600):
        base_text = random_text(rng, size)
        lines += [
            apply_random_edits(rng, base_text, rng.randrange(size // 3))
            for _ in range(60)
        ]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id::40])) for doc_id in rng.sample(range(40), 40)
    ]

    word_sets = brute_force.word_sets_by_line(rows)
    actual = remove_repeated_lines(documents(spark, rows), percent).collect()
    sources = {
        (row.doc_id, line_no): tuple(source)
        for row in actual
        for line_no, *source in row.removed
    }
    assert all(
        source < key
        and brute_force.is_jaccard_similar(word_sets[key], word_sets[source], percent)
        for key, source in sources.items()
    )
    assert set(sources) == {
        key
        for key in word_sets
        if any(
            brute_force.is_jaccard_similar(word_sets[key], word_sets[other], percent)
            for other in word_sets
            if other < key
        )
    }
    assert {row.doc_id: row.text for row in actual} == {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in sources
        )
        for doc_id, text in rows
    }


def test_edge_case_rows(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 100_000)
    rows = [
        (None, "a b c d\nnew"),
        (1, "a b c d\n\n \nD  C B A"),
        (1, "a b c d\n\n \nD  C B A"),
        (2, "a b c d e"),
    ]
    rows += [
        (3, "a b c"),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"{apply_random_edits(rng, long_text, 20)}\n"),
        (8, "x\n" * 20_000),
    ]
    actual = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (None, "new", 2, 1),
        (1, "a b c d\n\n ", 4, 1),
        (1, "a b c d\n\n ", 4, 1),
        (2, "", 1, 1),
    ]
    expected += [
        (3, "a b c", 1, 0),
        (4, None, 0, 0),
        (5, "", 1, 0),
        (6, long_text, 1, 0),
        (7, "", 2, 1),
    ]
    expected += [(8, "x\n", 20_001, 19_999)]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in actual], expected
    )
    assert_columns_preserved(actual, replaced=("n_removed", "removed"))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_large_near_duplicate_group_is_pruned_before_final_pass(
    spark, configure, monkeypatch
):
    configure(TILE_POSTINGS.key, 6)
    monkeypatch.setattr(
        set_join, "deal_tiles", final_pass_spy := Mock(wraps=set_join.deal_tiles)
    )
    common_prefix = " ".join(f"w{n}" for n in range(20))
    result_df = remove_repeated_lines(
        documents(spark, [(n, f"{common_prefix} own{n}") for n in range(2_000)])
    )
    assert [row.doc_id for row in result_df.filter("n_removed = 0").collect()] == [0]
    probes_df = final_pass_spy.call_args.args[0].filter("probes")
    assert 0 < probes_df.select("id").distinct().count() <= 6
