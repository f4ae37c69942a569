import random
from collections import Counter

import numpy as np
import pytest

from omicweave.llm import collocations
from omicweave.llm.collocations import (
    CollocationConfig,
    top_collocations,
    find_collocations,
)
from omicweave.llm.phrase_counts import (
    BUCKET_TEXT_BYTES,
    FAN_OUT,
    WordSuffixes,
    count_phrases,
    find_equal_partitions,
)
from tests.builders import frame
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    random_adversarial_text,
    random_text,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "frequency",
    "left_frequency",
    "right_frequency",
    "n_corpus_words",
    "score",
]


def make_corpus_df(spark, rows: list[tuple]):
    rows_with_ids = [(n % 50 or None, *row) for n, row in enumerate(rows)]
    return frame(spark, "doc_id BIGINT, text STRING, lang STRING", rows_with_ids)


def random_clauses(rng: random.Random, count: int) -> str:
    """Generate text with skewed word frequencies, some fixed phrases and every separator type."""
    words = (
        rng.choice([f"w{int(rng.paretovariate(0.5))}"] * 9 + ["New York", "à la Carte"])
        for _ in range(count)
    )
    return "".join(
        word + rng.choice([" "] * 30 + ["  ", "\t", *".,;:!?\n\x0b\x0c\r"])
        for word in words
    )


def test_equal_partition_sizes_match_ngram_counts():
    rng = np.random.default_rng(0)
    words = rng.geometric(0.3, 3_002).astype(np.int32)
    weights = rng.integers(1, 3, 3_000)
    starts = np.arange(3_000)
    lengths = rng.integers(1, 4, 3_000)
    n_spread = (words[:3_000] == 12).astype(int)
    counts = Counter()
    for start in starts:
        for size in range(1, lengths[start] + 1):
            counts[start < 1_000, *words[start : start + size]] += weights[start]
    steps = find_equal_partitions(
        WordSuffixes(words, starts, lengths, n_spread, weights),
        np.array([1_000, 2_000]),
        40,
    )
    actual = [
        ((pos < 1_000, *words[pos : pos + size]), n)
        for step in steps
        for pos, size, n in zip(*step)
    ]
    assert sorted(actual) == sorted(
        (key, n) for key, n in counts.items() if n >= 40 or key[1:] == (12,)
    )


@pytest.mark.parametrize(
    "max_words, min_count, fan_out",
    [(1, 1, 4_096), (3, 1, 100), (3, 10, 4), (5, 3, 4_096)],
)
def test_phrase_counts_are_exact_for_any_fan_out(
    spark, configure, max_words, min_count, fan_out
):
    configure(BUCKET_TEXT_BYTES.key, 3_000)
    configure(FAN_OUT.key, fan_out)
    rng = random.Random(max_words)
    rows = [
        (
            random_clauses(rng, rng.randrange(200)),
            rng.choice(["en", "en", "", "und", None]),
        )
        for _ in range(200)
    ]
    rows += [
        (random_adversarial_text(rng, 500), "xx"),
        ("ha " * 5_000, "en"),
        *[("one and the same", "en")] * 100,
    ]
    counts = brute_force.phrase_counts(rows, max_words).items()
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= min_count
    ]
    assert_rows_equal(
        count_phrases(make_corpus_df(spark, rows), max_words, min_count), expected
    )


@pytest.mark.parametrize("max_words, min_count, limit", [(3, 10, 2_000), (4, 2, 25)])
def test_scores_and_ranks_match_brute_force(
    spark, configure, max_words, min_count, limit
):
    configure("spark.sql.shuffle.partitions", 20)
    rng = random.Random(limit)
    rows = [
        (random_clauses(rng, 150), rng.choice(["en", "fr", None])) for _ in range(200)
    ]
    result_df = top_collocations(
        find_collocations(
            make_corpus_df(spark, rows), CollocationConfig(max_words, min_count)
        ),
        limit,
    )
    assert_rows_equal(
        result_df.select(OUTPUT_COLUMNS),
        brute_force.collocations(rows, max_words, min_count, limit),
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    large_count = 10**15
    counts = [
        ("en", "", 0, 3 * large_count),
        ("en", "a", 1, large_count),
        ("en", "b", 1, large_count + 1),
        ("en", "a b", 2, large_count),
    ]
    counts_df = frame(
        spark, "lang STRING, phrase STRING, n_words INT, frequency BIGINT", counts
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert_rows_equal(
        find_collocations(make_corpus_df(spark, [])).select("phrase", "score"),
        [("a b", 999_999)],
    )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 400_000) + " Ad hoc." * 10
    rows = [
        (None, None),
        ("", "en"),
        (" .\n", "de"),
        (long_text, "en"),
        *[("x y z", None)] * 10,
        *[("x y", "und")] * 11,
    ]
    result_df = top_collocations(
        find_collocations(with_conflicting_columns(make_corpus_df(spark, rows))), 5
    )
    expected = [
        ("en", 1, "ad hoc", 10, 10, 10, 400_020, 1_000_000),
        ("und", 1, "x y", 21, 21, 21, 52, 1_000_000),
        ("und", 2, "x y z", 10, 21, 10, 52, 476_190),
    ]
    assert_rows_equal(result_df.select(OUTPUT_COLUMNS), expected)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_null_input(spark, rows):
    assert (
        top_collocations(find_collocations(make_corpus_df(spark, rows)), 5).collect()
        == []
    )
