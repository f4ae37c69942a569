"""Exact similarity joins that avoid an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.session import SHUFFLE_PARTITIONS
from omicweave.sources.scratch import materialize

# Strings are split into two-character segments, with the segment count clamped to this range.
_MIN_PIECES, _MAX_PIECES = 6, 12


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must contain distinct, non-null (``set_id``, ``item``) rows. The result has ``set_a`` <
    ``set_b``, ``n_shared``, ``n_union`` and ``jaccard``.

    Identical sets are deduplicated and compared through one representative. Candidates come from
    prefix filtering (Xiao et al., WWW 2008): with each set's items sorted by ascending frequency, two
    similar sets must share an item in their prefixes, so very common items generate no candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members)
    set_mapping = materialize(_find_duplicate_sets(members))
    representatives = set_mapping.filter("set_id = original").select("set_id", "size")
    items = materialize(
        _filter_shared_items(skew_join(members, representatives, "set_id"))
    )

    overlaps = _count_shared_items(_generate_candidate_pairs(items, threshold), items)
    similar_pairs = overlaps.filter(
        f"n_shared * {threshold.denominator} >= n_union * {threshold.numerator}"
    )
    identical_pairs = set_mapping.filter("set_id != original").selectExpr(
        "original AS small", "original AS large", "size AS n_shared", "size AS n_union"
    )
    pairs = similar_pairs.unionByName(identical_pairs.distinct())
    for side in ("small", "large"):
        pairs = many_to_many_skew_join(
            materialize(pairs),
            set_mapping.selectExpr(f"original AS {side}", f"set_id AS {side}_id"),
            side,
        )
    return pairs.filter("small != large OR small_id < large_id").selectExpr(
        "least(small_id, large_id) AS set_a",
        "greatest(small_id, large_id) AS set_b",
        "n_shared",
        "n_union",
        "n_shared / n_union AS jaccard",
    )


def _find_duplicate_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size`` and ``original``, the minimum set ID with the same 128-bit fingerprint."""
    fingerprint_cols = ["size", "low_bits", "high_bits"]
    fingerprints = members.groupBy("set_id").agg(
        *named_columns(
            size="count(*)",
            low_bits="bit_xor(xxhash64(0, item))",
            high_bits="bit_xor(xxhash64(1, item))",
        )
    )
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        *named_columns(original="min(set_id)")
    )
    return skew_join(fingerprints, representatives, fingerprint_cols).select(
        "set_id", "size", "original"
    )


def _filter_shared_items(members: DataFrame) -> DataFrame:
    """Keep items that occur in multiple sets and add ``n_left``, the set's suffix length including this item."""
    item_counts = (
        members.groupBy("item")
        .agg(*named_columns(n_sets="count(*)"))
        .filter("n_sets > 1")
    )
    by_frequency = SlicedGroups.of(
        skew_join(members, item_counts, "item"), ["set_id"], ["n_sets", "item"]
    )
    return by_frequency.with_totals(
        n_left=WindowAggregate("sum", "1", "from_row")
    ).rows()


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a prefix item and have enough remaining items to reach the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    small_prefixes = items.filter(
        f"n_left * {numerator + denominator} >= size * {2 * numerator}"
    ).selectExpr(
        "item", "set_id AS small", "size AS small_size", "n_left AS small_left"
    )
    large_prefixes = items.filter(
        f"n_left * {denominator} >= size * {numerator}"
    ).selectExpr(
        "item", "set_id AS large", "size AS large_size", "n_left AS large_left"
    )
    return (
        many_to_many_skew_join(large_prefixes, small_prefixes, "item")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            f"least(small_left, large_left) * {numerator + denominator} >= (small_size + large_size) * {numerator}"
        )
        .selectExpr("small", "large", "small_size + large_size AS both_sizes")
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    candidate_items = skew_join(
        candidates, items.selectExpr("set_id AS small", "item"), "small"
    )
    return (
        skew_join(
            candidate_items,
            items.selectExpr("set_id AS large", "item"),
            ["large", "item"],
            "left_semi",
        )
        .groupBy("small", "large")
        .agg(*named_columns(n_shared="count(*)", n_union="max(both_sizes) - count(*)"))
    )


def match_within_two_edits(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all (``probe``, ``entry``, ``distance``) rows with a Levenshtein distance of at most two.

    The inputs must contain distinct, non-empty strings in columns ``probe`` and ``entry``
    respectively. Pass the larger dataset as ``entries``.

    Each entry is split into segments. Two edits affect at most two segments, so the rest of the two
    strings must match. Both sides hash the remainder after removing each pair of segments, and that
    hash is the join key. It covers nearly the whole string, so a common suffix such as "ic acid"
    doesn't generate candidates, and the number of hashes per string is bounded regardless of length.
    """
    n_partitions = SHUFFLE_PARTITIONS.get(probes.sparkSession)
    unshifted_entries = entries.repartition(n_partitions).selectExpr(
        "entry", "length(entry) AS size", "0 AS growth", "0 AS shift"
    )
    # ``growth`` is probe length minus entry length; ``shift`` is the part of it from the first removed segment.
    probe_alignments = (
        probes.repartition(n_partitions)
        .selectExpr("probe", "explode(sequence(-2, 2)) AS growth")
        .selectExpr(
            "*", "length(probe) - growth AS size", "explode(sequence(-2, 2)) AS shift"
        )
        .filter("size > 0 AND abs(shift) + abs(growth - shift) <= 2")
    )
    # Hint a sort-merge join: size estimates ignore the many hashes per string and could trigger a broadcast.
    probe_hashes = _hash_remainders(probe_alignments, "probe").hint("merge")
    return (
        skew_join(
            probe_hashes, _hash_remainders(unshifted_entries, "entry"), "remainder"
        )
        .selectExpr("probe", "entry", "levenshtein(probe, entry, 2) AS distance")
        .filter("distance >= 0")
        .distinct()
    )


def _hash_remainders(df: DataFrame, text_col: str) -> DataFrame:
    def offset_expr(segment_index: str) -> str:
        return f"int(({segment_index}) * bigint(size) DIV n_pieces)"

    prefix = f"substr({text_col}, 1, {offset_expr('first')})"
    middle = f"substr({text_col}, {offset_expr('first + 1')} + shift + 1, {offset_expr('second')} - {offset_expr('first + 1')})"
    suffix = f"substr({text_col}, {offset_expr('second + 1')} + growth + 1)"
    return (
        df.withColumn(
            "n_pieces",
            expr(f"least(greatest(size DIV 2, {_MIN_PIECES}), {_MAX_PIECES})"),
        )
        .selectExpr("*", "explode(sequence(1, n_pieces - 1)) AS second")
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr(
            text_col,
            f"xxhash64(size, first, second, {prefix}, {middle}, {suffix}) AS remainder",
        )
    )
