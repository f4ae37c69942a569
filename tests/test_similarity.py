import random
from fractions import Fraction
from itertools import combinations

import pytest

from omicweave.operators.similarity import find_similar_sets, match_within_two_edits
from tests.brute_force import edit_distance
from tests.builders import frame
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_find_similar_sets_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    sets = {
        n: {0, *rng.sample(range(1, 12), rng.randint(0, 9)), *[100 + n] * (n % 3 == 0)}
        for n in range(150)
    }
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, n_shared, n_union, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared >= threshold * n_union
    ]
    members_df = frame(
        spark,
        "set_id BIGINT, item BIGINT",
        [(n, item) for n in sets for item in sets[n]],
    )
    assert expected
    assert_rows_equal(find_similar_sets(members_df, threshold), expected)


def test_item_common_to_all_sets_generates_no_candidate_pairs(spark):
    # A self-join on the common item would take five billion comparisons.
    members_df = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1L, id)) AS item"
    )
    assert find_similar_sets(members_df, Fraction(1, 2)).count() == 0


def test_match_within_two_edits_matches_brute_force_across_string_lengths(spark):
    rng, alphabet = random.Random(6), "abβ𝒜"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    entries = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 30), 61]
        for _ in range(3)
    }
    probes = {
        apply_random_edits(entry) for entry in sorted(entries) for _ in range(6)
    } - {""}
    pairs = [
        (a, b, edit_distance(a, b))
        for a in probes
        for b in entries
        if abs(len(a) - len(b)) <= 2
    ]
    matches_df = match_within_two_edits(
        frame(spark, "probe STRING", zip(probes)),
        frame(spark, "entry STRING", zip(entries)),
    )
    assert_rows_equal(matches_df, [pair for pair in pairs if pair[2] <= 2])
