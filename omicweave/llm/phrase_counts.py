"""Frequent phrase counting using multikey quicksort (Bentley and Sedgewick, SODA 1997).

Every word starts a suffix, truncated at the end of its clause or at the maximum phrase length. Suffixes are bucketed by
their leading words, which co-locates all occurrences of a phrase. Within a bucket, a three-way quicksort partitions them
one word at a time: the size of each equal partition is a phrase count, and partitions below the minimum count are pruned.

To avoid skew, a suffix is routed by its shortest prefix that is not a heavy hitter. A very common word or phrase is
therefore spread over many buckets; each emits its partial count, however small, and the partial counts are summed.

Suffixes are packed many to a row for the shuffle, since one row per suffix would cost more than the counting itself.
Each task has a fixed fan-out, which keeps packed rows large at any corpus size. If that gives too few buckets, the
suffixes are repartitioned in additional shuffle rounds.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    from_binary,
    mix64,
    slice_by_weight,
    concat_ranges,
    as_signed,
    to_binary,
)
from omicweave.llm.heavy_hitters import MAX_COUNTERS, MIN_COUNTERS, find_frequent_keys
from omicweave.llm.tasks import slice_by_group
from omicweave.llm.words import Words, build_byte_class_table, split_text_batches
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from omicweave.session import SHUFFLE_PARTITIONS, IntSetting

BUCKET_TEXT_BYTES = IntSetting("spark.omicweave.llm.bucketTextBytes", 8 << 20)
FAN_OUT = IntSetting("spark.omicweave.llm.suffixFanOut", 4_096)
UNKNOWN_LANGUAGE = "und"

_CLAUSE_DELIMITERS = build_byte_class_table(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = build_byte_class_table(rb"[^.,;:!?\x0A-\x0D\x20\x09]")
_SPACE = ord(" ")
_COUNTERS_PER_BUCKET = 8
_ROUTING_BATCH_BYTES = 1 << 21
_SORT_BATCH_BYTES = 1 << 20
_ROUTING_KEY = ["bucket", "lang_key"]
_PACKED_SUFFIX_SCHEMA = (
    "bucket BIGINT, lang STRING, lang_key BIGINT,"
    " words BINARY, lengths BINARY, n_spread BINARY, weights BINARY, targets BINARY"
)


class WordSuffixes(NamedTuple):
    """Columnar suffixes: suffix ``i`` spans ``lengths[i]`` ``words`` from ``starts[i]`` and occurs ``weights[i]`` times.

    Its prefixes of up to ``n_spread[i]`` words also occur in other buckets. Words are stored as space-terminated bytes
    during the shuffle, and as dictionary-encoded integers during the sort.
    """

    words: pa.Array | np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    n_spread: np.ndarray
    weights: np.ndarray


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in each language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``frequency``. A-Z are lower-cased. Clauses end at any of ``.,;:!?`` and
    at line breaks, words are split on spaces and tabs, and a phrase is consecutive words of one clause joined by spaces.
    Overlapping occurrences are counted. The empty phrase holds a language's total word count. All rows are counted,
    including duplicates; null text is treated as empty, and a null ``lang`` as ``und``. Each text needs roughly 50
    times its size in worker memory. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < max_words < 256 and min_count > 0):
        raise ValueError("max_words must be from 1 to 255, and min_count at least 1")
    spark = docs.sparkSession
    lang = f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}')"
    texts = docs.select(
        *named_columns(
            lang=lang,
            lang_key=f"xxhash64({lang})",
            salt="xxhash64(doc_id)",
            text="string(text)",
        )
    )
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    min_buckets = n_bytes // BUCKET_TEXT_BYTES.get(spark)
    fan_out = max(FAN_OUT.get(spark), 2)
    n_buckets = max(min_buckets, fan_out)

    # Size the sketch so that an infrequent prefix takes up at most a quarter of a full bucket or of a task's input.
    n_counters = (
        _COUNTERS_PER_BUCKET
        * max_words
        * max(min_buckets, SHUFFLE_PARTITIONS.get(spark))
    )
    keys = find_frequent_keys(
        texts,
        min(max(n_counters, MIN_COUNTERS), MAX_COUNTERS),
        partial(_emit_prefix_keys, max_words),
    )
    frequent_keys = spark.sparkContext.broadcast(
        np.sort(keys.toArrow()["key"].to_numpy().view(np.uint64))
    )

    width = -(-n_buckets // fan_out)
    packed = map_batches(
        texts,
        partial(_route_suffixes, max_words, frequent_keys, n_buckets, width),
        _PACKED_SUFFIX_SCHEMA,
    )
    while width > 1:
        width = -(-width // fan_out)
        shuffled = packed.repartition(*_ROUTING_KEY).sortWithinPartitions(*_ROUTING_KEY)
        packed = map_batches(
            shuffled, partial(_reroute_suffixes, width), _PACKED_SUFFIX_SCHEMA
        )
    schema = "lang STRING, phrase STRING, n_words INT, frequency BIGINT"
    partial_counts = map_groups(
        packed.drop("targets"),
        _ROUTING_KEY,
        partial(_count_bucket_phrases, min_count),
        schema,
    )
    totals = partial_counts.groupBy("lang", "phrase", "n_words").agg(
        *named_columns(frequency="sum(frequency)")
    )
    return totals.filter(f"frequency >= {min_count}")


def find_equal_partitions(
    suffixes: WordSuffixes, sizes: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Quicksort consecutive groups of suffixes with the given non-zero sizes, vectorizing each step across partitions.

    For each phrase that reaches ``min_count`` in its group or spans multiple buckets, yields the index of one suffix
    that starts with it, its length in words, and its count.
    """
    words, starts, lengths, n_spread, weights = suffixes
    indices, depths, rng = (
        np.arange(len(starts)),
        np.zeros(len(sizes), np.uint8),
        np.random.default_rng(0),
    )
    while len(indices):
        n_partitions = len(sizes)
        depth = np.repeat(depths, sizes)
        keys = words[starts[indices] + depth]
        pivots = np.cumsum(sizes) - 1 - rng.integers(sizes)
        # Compare each word with its pivot: 0 = less, 1 = equal, 2 = greater.
        sides = np.sign(keys - np.repeat(keys[pivots], sizes)) + 1
        partition_ids = sides * n_partitions + np.repeat(np.arange(n_partitions), sizes)
        counts = np.bincount(partition_ids, weights[indices], 3 * n_partitions).astype(
            np.int64
        )

        pivot_suffixes = indices[pivots]
        n_equal = counts[n_partitions : 2 * n_partitions]
        should_emit = (n_equal >= min_count) | (n_spread[pivot_suffixes] > depths)
        yield pivot_suffixes[should_emit], depths[should_emit] + 1, n_equal[should_emit]

        depth += sides == 1
        is_active = (lengths[indices] > depth) & (
            (counts >= min_count)[partition_ids] | (n_spread[indices] > depth)
        )
        indices = np.concatenate(
            [indices.compress(is_active & (sides == side)) for side in range(3)]
        )
        sizes = np.bincount(
            partition_ids.compress(is_active), minlength=3 * n_partitions
        )
        depths = np.concatenate([depths, depths + 1, depths])[sizes > 0]
        sizes = sizes[sizes > 0]


def _suffixes(
    batch: pa.RecordBatch, max_words: int
) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """Tokenize a batch and return its words, the suffix length at each word, and the prefix hashes at each depth."""
    words = Words.of(batch["text"], _WORD_BYTES)
    delimiter_positions = np.flatnonzero(
        np.frombuffer(words.data.translate(_CLAUSE_DELIMITERS), bool)
    )
    clause_bounds = np.sort(
        np.append(np.searchsorted(words.starts, delimiter_positions), words.offsets)
    )
    n_remaining = np.repeat(clause_bounds[1:], np.diff(clause_bounds)) - np.arange(
        len(words.starts)
    )
    hashes = words.hashes()
    keys = [np.repeat(batch["lang_key"].to_numpy().view(np.uint64), hashes.sizes)]
    for depth in range(max_words):
        keys.append(mix64(keys[-1] * GOLDEN_RATIO_64 + np.roll(hashes.values, -depth)))
    return words, np.minimum(n_remaining, max_words), keys[1:]


def _emit_prefix_keys(max_words: int, batches: Batches) -> KernelResults:
    for batch in split_text_batches(batches):
        _, lengths, keys = _suffixes(batch, max_words)
        yield {
            "key": as_signed(
                np.concatenate([key[lengths > depth] for depth, key in enumerate(keys)])
            )
        }


def _route_suffixes(
    max_words: int,
    frequent_keys: Broadcast,
    n_buckets: int,
    width: int,
    batches: Batches,
) -> KernelResults:
    """Extract suffixes from texts and pack them into one row per language and range of ``width`` buckets."""
    for batch in split_text_batches(
        (batch.sort_by("lang_key") for batch in batches), _ROUTING_BATCH_BYTES
    ):
        words, lengths, keys = _suffixes(batch, max_words)
        routing_keys, n_spread = _shortest_rare_prefixes(
            keys, lengths, frequent_keys.value
        )
        rows = np.repeat(np.arange(len(batch)), np.diff(words.offsets))

        # A suffix that is frequent in full can go to any bucket, so salt it and pre-aggregate it per document.
        frequent_idx = np.flatnonzero(n_spread == lengths)
        weights = (n_spread < lengths).astype(np.int32)
        routing_keys[frequent_idx] = mix64(
            routing_keys[frequent_idx]
            + batch["salt"].to_numpy().view(np.uint64)[rows[frequent_idx]]
        )
        _, first_idx, counts = np.unique(
            routing_keys[frequent_idx], return_index=True, return_counts=True
        )
        weights[frequent_idx[first_idx]] = counts

        emit_idx = np.flatnonzero(weights)
        suffixes = WordSuffixes(
            _append_spaces(words),
            emit_idx,
            lengths[emit_idx],
            n_spread[emit_idx],
            weights[emit_idx],
        )
        yield _pack_suffixes(
            batch,
            rows[emit_idx],
            suffixes,
            (routing_keys[emit_idx] % np.uint64(n_buckets)).astype(np.uint32),
            width,
        )


def _reroute_suffixes(width: int, batches: Batches) -> KernelResults:
    for input_batch in batches:
        for batch in map(
            input_batch.__getitem__,
            slice_by_weight(
                from_binary(input_batch["words"]).sizes, _ROUTING_BATCH_BYTES
            ),
        ):
            suffixes, rows = _unpack_suffixes(batch)
            yield _pack_suffixes(
                batch,
                rows,
                suffixes,
                from_binary(batch["targets"]).values.view(np.uint32),
                width,
            )


def _pack_suffixes(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    suffixes: WordSuffixes,
    target_buckets: np.ndarray,
    width: int,
) -> dict[str, object]:
    """Pack byte-encoded suffixes by language and bucket range; ``rows`` maps each suffix to its row in ``batch``.

    Target buckets are included only if another shuffle round needs them.
    """
    lang_ids = np.unique(batch["lang_key"].to_numpy(), return_inverse=True)[1]
    group_keys = (lang_ids[rows] << 32) + target_buckets // width
    order = np.argsort(group_keys)
    bounds = np.append(
        np.flatnonzero(np.diff(group_keys[order], prepend=-1)), len(order)
    )
    lengths = suffixes.lengths[order].astype(np.int64)
    first_idx = order[bounds[:-1]]
    word_bytes = from_binary(
        suffixes.words.take(concat_ranges(suffixes.starts[order], lengths))
    )
    return columns(batch.select(["lang", "lang_key"]).take(rows[first_idx])) | {
        "bucket": target_buckets[first_idx] // width,
        "words": to_binary(
            Ragged(
                word_bytes.values,
                word_bytes.offsets[np.append(0, np.cumsum(lengths))[bounds]],
            )
        ),
        "lengths": to_binary(Ragged(lengths.astype(np.uint8), bounds)),
        "n_spread": to_binary(Ragged(suffixes.n_spread[order], bounds)),
        "weights": to_binary(Ragged(suffixes.weights[order], bounds)),
        "targets": (
            to_binary(Ragged(target_buckets[order], bounds))
            if width > 1
            else pa.nulls(len(first_idx))
        ),
    }


def _unpack_suffixes(batch: pa.RecordBatch) -> tuple[WordSuffixes, np.ndarray]:
    """Return the byte-encoded suffixes in a batch of packed rows, and the row index of each."""
    text = from_binary(batch["words"]).values
    lengths = from_binary(batch["lengths"])
    suffixes = WordSuffixes(
        words=to_binary(Ragged(text, np.append(0, np.flatnonzero(text == _SPACE) + 1))),
        starts=np.cumsum(lengths.values, dtype=np.int64) - lengths.values,
        lengths=lengths.values,
        n_spread=from_binary(batch["n_spread"]).values,
        weights=from_binary(batch["weights"]).values.view(np.int32),
    )
    return suffixes, lengths.owners()


def _shortest_rare_prefixes(
    keys: list[np.ndarray], lengths: np.ndarray, frequent_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's routing key and its number of frequent prefixes.

    The routing key is the hash of the shortest prefix not in ``frequent_keys``, or of the whole suffix if there is none.
    """
    routing_keys = keys[0].copy()
    n_spread = np.zeros(len(lengths), np.uint8)
    pending = np.arange(len(lengths))
    for depth, key in enumerate(keys if len(frequent_keys) else []):
        pending = pending[lengths[pending] > depth]
        routing_keys[pending] = lookup_keys = key[pending]
        pending = pending[
            frequent_keys.take(np.searchsorted(frequent_keys, lookup_keys), mode="clip")
            == lookup_keys
        ]
        n_spread[pending] += 1
    return routing_keys, n_spread


def _append_spaces(words: Words) -> pa.Array:
    """Return the words as a binary array, each with one trailing space."""
    sizes = words.ends - words.starts + 1
    word_bytes = Ragged.of_sizes(
        np.frombuffer(words.data, np.uint8)[concat_ranges(words.starts, sizes)], sizes
    )
    word_bytes.values[word_bytes.offsets[1:] - 1] = _SPACE
    return to_binary(word_bytes)


def _count_bucket_phrases(min_count: int, batches: Batches) -> KernelResults:
    for batch in slice_by_group(batches, "words", _SORT_BATCH_BYTES):
        suffixes, rows = _unpack_suffixes(batch)
        sizes = np.bincount(columns_to_numpy(batch, "group")[0][rows])
        group_starts = np.cumsum(sizes) - sizes
        word_totals = (
            group_starts,
            np.zeros(len(sizes), int),
            np.add.reduceat(suffixes.weights, group_starts, dtype=int),
        )
        encoded = suffixes._replace(
            words=suffixes.words.dictionary_encode().indices.to_numpy()
        )
        suffix_idx, n_words, counts = map(
            np.concatenate,
            zip(word_totals, *find_equal_partitions(encoded, sizes, min_count)),
        )

        word_bytes = from_binary(suffixes.words)
        starts = suffixes.starts[suffix_idx]
        n_bytes = np.maximum(
            word_bytes.offsets[starts + n_words] - word_bytes.offsets[starts] - 1, 0
        )
        yield {
            "lang": batch["lang"].take(rows[suffix_idx]),
            "phrase": to_binary(word_bytes.cut(starts, 0, n_bytes)).view(pa.string()),
            "n_words": n_words,
            "frequency": counts,
        }
