import random

import pytest

from omicweave.llm.passage_dedup import PassageMatcher, remove_repeated_passages
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.work import collect_stage_metrics


def removed_word_positions(rows: list) -> set[tuple[int, int]]:
    return {
        (row.doc_id, position)
        for row in rows
        for span in row.spans
        for position in range(*span)
    }


@pytest.mark.parametrize(
    "n_filler_words", [0, 100_000], ids=["frequent_hashes", "rare_hashes"]
)
def test_removes_duplicates_with_high_recall_and_no_false_positives(
    spark, n_filler_words
):
    rng = random.Random(0)
    matcher = PassageMatcher(n_words=20, shingle_words=2)
    passages = [random_text(rng, size) for size in (12, 20, 21, 35, 300)] + [
        "tick tock " * 15
    ]
    rows = []
    for doc_id in range(30):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 1, 3]))
            for _ in range(rng.randrange(3))
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{random_text(rng, rng.randrange(15))} {part}" for part in parts
                ),
            )
        )
    result = remove_repeated_passages(
        documents(spark, [*rows, (99, random_text(rng, n_filler_words))]), matcher
    ).collect()

    exact_matches, near_matches = (
        brute_force.duplicate_word_positions(rows, 20, *params)
        for params in ((20, 100), (2, 80))
    )
    removed = removed_word_positions(result)
    assert exact_matches < removed <= near_matches and len(removed) >= 0.97 * len(
        near_matches
    )
    for row in (row for row in result if row.doc_id < 30):
        original_words = enumerate(brute_force.split_on_whitespace(rows[row.doc_id][1]))
        assert row.text.split() == [
            word
            for position, word in original_words
            if (row.doc_id, position) not in removed
        ]
        assert bool(row.source_ids) == bool(row.spans) and all(
            source_id < row.doc_id for source_id in row.source_ids
        )


def test_finds_duplicate_when_earlier_fragments_contain_all_its_hashes(spark):
    rng = random.Random(1)
    passage = words(rng, 60)
    # Each fragment repeats one word, so its shingle is the minimum hash of some passage under any hash function.
    fragments = [
        (start, " ".join(passage[start : start + 1] * 60)) for start in range(60)
    ]
    rows = [
        *fragments,
        (100, " ".join(passage)),
        (101, " ".join(passage)),
        (102, apply_random_edits(rng, " ".join(passage), 1)),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), PassageMatcher(shingle_words=1)
    ).filter("n_removed > 0")
    assert_rows_equal(
        result.select("doc_id", "text", "source_ids"),
        [(101, "", [100]), (102, "", [100])],
    )


def test_fully_removes_duplicate_overlapping_boilerplate(spark):
    rows, exact_matches, near_matches = [], set(), set()
    for seed in range(100):
        rng = random.Random(seed)
        boilerplate, body = words(rng, 60), words(rng, 30)
        texts = [boilerplate, boilerplate + body, boilerplate[-40:] + body[:12]]
        case_rows = [(3 * seed + n, " ".join(text)) for n, text in enumerate(texts)]
        rows += case_rows
        exact_matches |= brute_force.duplicate_word_positions(case_rows, 50, 50, 100)
        near_matches |= brute_force.duplicate_word_positions(case_rows, 50, 5, 80)
    removed = removed_word_positions(
        remove_repeated_passages(documents(spark, rows)).collect()
    )
    assert len({doc_id for doc_id, _ in exact_matches - removed}) == 0
    assert removed <= near_matches


def test_removes_near_duplicate_of_removed_passage(spark):
    rows, near_matches = [], set()
    for seed in range(100):
        rng = random.Random(seed)
        first = words(rng, 50)
        second = first[:25] + words(rng, 1) + first[26:]
        third = second[:-1] + words(rng, 1)
        case_rows = [
            (3 * seed + n, " ".join(text))
            for n, text in enumerate([first, second, third])
        ]
        rows += case_rows
        near_matches |= brute_force.duplicate_word_positions(case_rows, 50, 5, 80)
    removed = removed_word_positions(
        remove_repeated_passages(documents(spark, rows)).collect()
    )
    assert len({doc_id for doc_id, _ in near_matches - removed if doc_id % 3 == 2}) == 0
    assert removed <= near_matches


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 51)
    rows = [
        (
            n,
            f"{random_text(rng, 30)} {random_text(rng, 51) if n % 3 else passage} {random_text(rng, 30)}",
        )
        for n in range(600)
    ]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert sorted(row.doc_id for row in result) == list(range(3, 600, 3))
    assert all(row.source_ids == [0] for row in result)
    assert all(
        25 <= row.spans[0].start <= 30 and 81 <= row.spans[0].end <= 86
        for row in result
    )


def test_does_not_shuffle_one_row_per_window_or_token(spark):
    rng = random.Random(4)
    passages = [random_text(rng, 200) for _ in range(100)]
    rows = [
        (n, f"{random_text(rng, 900)} {passages[n % 100]} {random_text(rng, 900)}")
        for n in range(200)
    ]
    with collect_stage_metrics(spark) as metrics:
        result = (
            remove_repeated_passages(documents(spark, rows))
            .filter("n_removed > 0")
            .collect()
        )
    assert sorted(row.doc_id for row in result) == list(range(100, 200))
    assert {tuple(span) for row in result for span in row.spans} == {(895, 1_105)}
    # These texts have about 100,000 windows.
    assert metrics.rows_shuffled < 40_000


def test_edge_case_rows(spark):
    rng = random.Random(3)
    text = random_text(rng, 50)
    short_text = random_text(rng, 49)
    repeated_text = random_text(rng, 80)
    long_text = random_text(rng, 100_000)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"\n{text.upper()} "),
        (3, short_text),
        (4, short_text),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, f"{repeated_text} {repeated_text}"),
        (8, long_text),
        (9, long_text),
        (10, "ha " * 3_000),
        (11, "ha " * 60),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    changed_texts = {None: "", 2: "\n ", 9: "", 11: " "}
    assert_rows_equal(
        [row[:2] for row in result],
        [(doc_id, changed_texts.get(doc_id, text)) for doc_id, text in rows],
    )
    assert all(
        row.n_removed == row.n_words * (row.doc_id in changed_texts) for row in result
    )
    assert_columns_preserved(result, replaced=("n_words", "n_removed", "spans"))


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
