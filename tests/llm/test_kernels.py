"""Test the operators' array kernels against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from omicweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    find_covered_ranges,
    group_argsort,
    iter_range_pairs,
    sliding_distinct_count,
)
from omicweave.llm.heavy_hitters import misra_gries
from omicweave.llm.parcels import RecordCodec
from omicweave.llm.passage_dedup import compact_windows
from omicweave.llm.suffix_automaton import SuffixAutomaton
from omicweave.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    hash_shingles,
    split_text_batches,
)
from tests.llm import brute_force
from tests.llm.corpora import random_adversarial_text


def ragged_to_lists(ragged: Ragged) -> list[list]:
    return [part.tolist() for part in np.split(ragged.values, ragged.offsets[1:-1])]


def assert_hashes_one_to_one(hashes: list[list], values: list[list]) -> None:
    assert list(map(len, hashes)) == list(map(len, values))
    pairs = {pair for row in zip(hashes, values) for pair in zip(*row)}
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({value for _, value in pairs})
    )


@pytest.fixture
def texts() -> list[str | None]:
    rng = random.Random(0)
    similar_words = " ".join(
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(45)
        for pos in range(size)
    )
    return [
        None,
        "",
        " ",
        similar_words,
        *(random_adversarial_text(rng, rng.randrange(30)) for _ in range(300)),
        None,
    ]


@pytest.mark.parametrize(
    "word_bytes, split",
    [
        (NON_SPACE, brute_force.split_on_whitespace),
        (ALPHANUMERIC, brute_force.split_alphanumeric),
    ],
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, word_bytes, split):
    sliced = pa.array(["left out", *texts])[1:]
    assert_hashes_one_to_one(
        ragged_to_lists(Words.of(sliced, word_bytes).hashes()), list(map(split, texts))
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingles_do_not_cross_document_boundaries(texts, width):
    word_lists = map(brute_force.split_on_whitespace, texts)
    expected = [
        brute_force.ngrams(words, min(width, len(words))) if words else []
        for words in word_lists
    ]
    assert_hashes_one_to_one(
        ragged_to_lists(hash_shingles(pa.array(texts), width)), expected
    )


def test_split_text_batches_preserves_rows_and_bounds_batch_size(texts):
    batches = list(split_text_batches([pa.record_batch({"text": texts})], 500))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        sum(len((text or "").encode()) for text in batch["text"].to_pylist()[:-1])
        <= 500
        for batch in batches
    )


def test_covered_ranges_merge_intervals_and_apply_min_coverage():
    starts = np.array([0, 2, 5, 9])
    ends = np.array([4, 5, 6, 10])
    assert np.transpose(find_covered_ranges(starts, ends)).tolist() == [[0, 6], [9, 10]]
    assert np.transpose(find_covered_ranges(starts, ends, 2)).tolist() == [[2, 4]]


def test_range_pairs_are_batched_without_splitting_rows():
    batches = [
        list(zip(*batch))
        for batch in iter_range_pairs(np.array([0, 5, 7, 1]), np.array([3, 4, 9, 2]), 2)
    ]
    assert batches == [[(0, 0), (0, 1), (0, 2)], [(2, 7), (2, 8)], [(3, 1)]]


def test_misra_gries_undercounts_within_error_bound():
    stream = np.random.default_rng(0).zipf(1.3, 20_000)
    keys, counts, n_seen = misra_gries(np.array_split(stream, 37), 20)
    estimates = dict(zip(keys, counts))
    assert n_seen == len(stream) and 0 < len(keys) <= 20
    assert all(
        0 <= count - estimates.get(key, 0) <= n_seen / 21
        for key, count in Counter(stream).items()
    )


@pytest.mark.parametrize("n_values", [1, 3, 2**32])
def test_compact_windows_group_starts_by_min_hash(n_values):
    sizes = np.array([0, 6, 7, 900, 3, 262, 263])
    length = 7
    values = np.random.default_rng(0).integers(
        n_values, size=sizes.sum(), dtype=np.uint64
    ) << np.uint64(32)
    hashes = Ragged.of_sizes(values, sizes)
    min_positions, starts, ends = compact_windows(hashes, length)
    assert len(set(min_positions)) == len(min_positions)
    assert [
        (start, min_pos)
        for min_pos, *interval in zip(min_positions, starts, ends)
        for start in range(*interval)
    ] == [
        (start, start + values[start : start + length].argmin())
        for row_start, row_end in zip(hashes.offsets, hashes.offsets[1:])
        for start in range(row_start, row_end - length + 1)
    ]


@pytest.mark.parametrize(
    "step", [1, pow(int(GOLDEN_RATIO_64), -1, 2**64)], ids=["plain", "clashing_hashes"]
)
def test_group_argsort_groups_equal_values_stably(step):
    values = np.random.default_rng(0).integers(
        20, size=300, dtype=np.uint64
    ) * np.uint64(step)
    groups = [
        (value, list(indices))
        for value, indices in groupby(group_argsort(values), values.__getitem__)
    ]
    assert sorted(groups) == [
        (value, np.flatnonzero(values == value).tolist()) for value in np.unique(values)
    ]


def test_record_codec_round_trips_and_maps_each_slot_to_one_bucket():
    codec = RecordCodec(number=np.int32, is_odd=np.bool)
    numbers = np.arange(700_000)
    batches = [
        {"slot": chunk % 1_000 - 500, "number": chunk, "is_odd": chunk % 2 == 1}
        for chunk in np.split(numbers, 7)
    ]
    packed = pa.concat_batches(
        [pa.record_batch(rows) for rows in codec.deal(iter, 16, batches)]
    )
    number, is_odd = map(np.asarray, codec.unpack(packed).columns)
    buckets = packed["bucket"].to_numpy()[codec.owners(packed)]
    assert np.array_equal(np.sort(number), numbers) and np.array_equal(
        is_odd, number % 2 == 1
    )
    assert len(packed) == 32 and len(np.unique(number % 1_000 * 16 + buckets)) == 1_000


def test_sliding_distinct_counts():
    values = np.random.default_rng(0).integers(6, size=200)
    assert sliding_distinct_count(values, 9).tolist() == [
        len(set(values[start : start + 9])) for start in range(200)
    ]


@pytest.mark.parametrize("longest", [3, 100])
def test_suffix_automaton_tracks_longest_match_within_a_single_sequence(longest):
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randrange(12)) for _ in range(15)]
    known_ngrams = {
        ngram
        for sequence in sequences
        for size in range(13)
        for ngram in brute_force.ngrams(sequence, size)
    }
    stream = rng.choices(range(4), [5, 5, 5, 1], k=500)
    expected = [
        max(
            size
            for size in range(min(end, longest) + 1)
            if tuple(stream[end - size : end]) in known_ngrams
        )
        for end in range(1, 501)
    ]
    assert [
        match_length
        for _, match_length in SuffixAutomaton(sequences).stream(stream, longest)
    ] == expected
