import random

import numpy as np
import pyarrow as pa
import pytest

from omicweave.llm.arrays import from_binary
from omicweave.llm.near_dedup import (
    TILE_SHINGLES,
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
    posterior_above,
)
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


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with near duplicates among many near misses, a transitive chain, and pairs around the threshold."""
    rng = random.Random(0)
    base = random_text(rng, 120)
    chain = [random_text(rng, 60)]
    boundary_words = words(rng, 101)
    variants = [apply_random_edits(rng, base, rng.randrange(4, 9)) for _ in range(150)]
    variants += [
        apply_random_edits(rng, text, rng.randrange(8)) for text in variants[:60]
    ]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *variants,
        *chain,
        " ".join(boundary_words),
        " ".join(boundary_words[:81]),
        " ".join(boundary_words[21:]),
        "one",
        "ONE",
        "one two",
        "two",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("width, tile_shingles", [(2, 4_000), (5, 500_000)])
def test_connected_components_match_brute_force(spark, configure, width, tile_shingles):
    configure(TILE_SHINGLES.key, tile_shingles)
    rows = make_near_duplicate_rows()
    result = find_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=width)
    ).collect()
    assert_rows_equal(
        [row[:3] for row in result], brute_force.near_duplicates(rows, width)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


def test_edge_case_rows(spark):
    rng = random.Random(1)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    long_text = random_text(rng, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (None, text),
        (5, text),
        (5, text),
        (6, apply_random_edits(rng, text, 1)),
    ]
    rows += [
        (6, other_text),
        (None, "alone"),
        (7, long_text),
        (8, apply_random_edits(rng, long_text, 50)),
        (9, f"{long_text[:600_000]} {other_text}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (6, 5, False),
    ]
    expected += [
        (6, 6, True),
        (None, None, True),
        (7, 7, True),
        (8, 7, False),
        (9, 9, True),
    ]
    assert_rows_equal(
        find_near_duplicates(docs).select("doc_id", "component_id", "kept"), expected
    )

    deduplicated = drop_near_duplicates(docs).collect()
    assert_rows_equal(
        [row[:2] for row in deduplicated],
        {row for row, (*_, is_kept) in zip(rows, expected) if is_kept},
    )
    assert_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    densities = [grid**matches * (1 - grid) ** (20 - matches) for matches in range(21)]
    assert posterior_above(0.8, 20) == pytest.approx(
        [d[grid > 0.8].sum() / d.sum() for d in densities], rel=1e-4
    )


@pytest.mark.parametrize("n_shared, surviving", [(80, 1), (45, 0)])
def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs(
    n_shared, surviving
):
    rng, minhash, texts = random.Random(2), MinHash(shingle_words=1), []
    for _ in range(500):
        doc_words = words(rng, 100, 10**12)
        texts += [" ".join(doc_words), " ".join(doc_words[:n_shared])]
    sketches = pa.concat_arrays(
        [
            batch["signature"]
            for batch in minhash.sketch([pa.record_batch({"text": texts})])
        ]
    )
    signatures = from_binary(sketches).values.reshape(1000, -1)
    left = np.arange(0, 1000, 2)
    agreement = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert (
        agreement.mean() == pytest.approx(n_shared / 100, abs=0.01)
        and agreement.std() < 0.036
    )
    assert len(minhash.survivors(signatures, left, left + 1)) == 500 * surviving


def test_higher_miss_probability_prunes_earlier():
    aggressive_cutoffs = MinHash(miss_probability=0.05).least_matches
    default_cutoffs = MinHash().least_matches
    assert list(aggressive_cutoffs) == [36, 72, 108, 144, 180, 216, 252]
    assert all(
        default_cutoffs[n] < aggressive_cutoffs[n] < 0.8 * n for n in aggressive_cutoffs
    )
