import random
from os.path import commonprefix
from string import ascii_lowercase

import numpy as np
import pytest

from omicweave.llm.suffix_dedup import TILE_PIECES, remove_repeated_bytes
from omicweave.llm.suffix_sort import MODULUS, Suffixes, sort_suffixes
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_adversarial_text,
    random_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows: list[tuple], min_length: int) -> None:
    result = remove_repeated_bytes(documents(spark, rows), min_length).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert sorted(actual) == brute_force.remove_duplicate_bytes(rows, min_length)
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in result)


@pytest.mark.parametrize("modulus, collides", [(MODULUS, False), (1_009, True)])
def test_suffix_sort_is_exact_despite_hash_collisions(monkeypatch, modulus, collides):
    check_results = []
    original_are_ordered = Suffixes.are_ordered
    monkeypatch.setattr(
        Suffixes,
        "are_ordered",
        lambda *args: check_results.append(original_are_ordered(*args))
        or check_results[-1],
    )
    for seed in range(30):
        rng = random.Random(seed)
        data = bytes(rng.choices(b"\x00a\xff", [1, 8, 1], k=rng.randrange(1, 70)))
        starts, groups = np.arange(len(data) + 1), np.sort(
            rng.choices([0, 2], k=len(data) + 1)
        )
        order, lcp_lengths = sort_suffixes(
            Suffixes(np.frombuffer(data, np.uint8), starts, starts[::-1]),
            groups,
            modulus,
        )
        assert order.tolist() == sorted(
            starts, key=lambda start: (groups[start], data[start:])
        )
        for rank, (left, right) in enumerate(zip(order, order[1:]), 1):
            expected_lcp = len(commonprefix([data[left:], data[right:]]))
            assert lcp_lengths[rank] == (
                expected_lcp if groups[left] == groups[right] else -1
            )
    assert (False in check_results) == collides


@pytest.mark.parametrize(
    "length, tile_pieces", [(1, 50), (7, 4), (24, 2_000), (100, 3), (100, 2_000)]
)
def test_removed_bytes_match_brute_force(spark, configure, length, tile_pieces):
    configure(TILE_PIECES.key, tile_pieces)
    rng = random.Random(length)
    passages = [random_text(rng, size) for size in (5, 12, 13, 60)]
    passages += [
        random_adversarial_text(rng, 80),
        "tick tock " * 30,
        "a b c " + "=" * 250,
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 500), 60):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 1, 3]))
            for _ in range(rng.randrange(4))
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    f"{random_text(rng, rng.randrange(9), 3)} {part}" for part in parts
                ),
            )
        )
    rows += [(500 + n, "".join(rng.choices("ab", [30, 1], k=600))) for n in range(5)]
    assert_matches_brute_force(spark, rows, length)


def test_deduplicates_frequent_line_and_frequent_document(spark, configure):
    configure(TILE_PIECES.key, 20)
    rng = random.Random(1)
    line = random_text(rng, 11)
    duplicate_text = random_text(rng, 40)
    texts = [
        (
            duplicate_text,
            f"{random_text(rng, 20, 4)} {line} {random_text(rng, 20, 4)}",
            random_text(rng, 40),
        )[n % 3]
        for n in range(1_500)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100)


def test_finds_duplicates_across_block_boundaries(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 40_000)
    rows = [
        (1, long_text),
        (2, long_text[65_500:65_600]),
        (3, f"{random_text(rng, 9)} {long_text}"),
        (4, "a" * 200_000),
        (5, long_text[:99]),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_removal_of_leading_repeated_line_is_independent_of_preceding_text(spark):
    rng, texts = random.Random(4), []
    for _ in range(400):
        line = "".join(rng.choices(ascii_lowercase, k=67)) + "\n"
        for _ in range(2):
            # The first text has no duplicate content, so it precedes the second only until the shared pieces are fetched.
            texts += ["".join(rng.choices(ascii_lowercase, k=120)), line * 9]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100)


def test_edge_case_rows(spark):
    text = random_text(random.Random(3), 30)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text.upper()),
        (3, None),
        (4, ""),
        (5, "é" * 50),
    ]
    rows += [(6, "é" * 50 + "è"), (7, "©" + "é" * 49 + "è!")]
    result = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [(doc_id, text, (text or "").encode()) for doc_id, text in rows[1:-2]]
    # In the last text, the removed span starts in the middle of the first multi-byte character.
    expected += [(None, "", b""), (6, "è", "è".encode()), (7, "!", b"\xc2!")]
    assert_rows_equal(
        [(row.doc_id, row.text, bytes(row.kept_bytes)) for row in result], expected
    )
    assert_columns_preserved(result, replaced=("n_bytes", "n_removed", "spans"))


def test_empty_input_and_invalid_length(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        remove_repeated_bytes(documents(spark, []), 0)
