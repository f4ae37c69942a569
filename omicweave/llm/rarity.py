"""Approximate corpus token frequencies, stored in a hash table small enough to broadcast.

Each task emits counts only for the slots it saw, and the counts are summed in parallel across thousands of stripes.
The table is then downsampled to about twice the number of distinct tokens, and never exceeds 64 MiB. Hash collisions
make tokens appear more frequent than they are.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from omicweave.llm.arrays import Ragged, to_binary
from omicweave.llm.words import hash_shingles, split_text_batches
from omicweave.operators.kernels import Batches, KernelResults, map_batches
from omicweave.sources.scratch import materialize_observed

_SLOT_BITS = 26
_SLOTS_PER_STRIPE = 1 << 14
_MAX_BUFFERED_TOKENS = 1 << 22


class Rarity(NamedTuple):
    """Lookup table from a hash slot to the ``rarity_class`` of its tokens."""

    table: np.ndarray

    @classmethod
    def of(cls, records: DataFrame, shingle_words: int) -> "Rarity":
        """Build the table by counting the shingles in the ``text`` column of ``records``."""
        schema = "stripe INT, slots BINARY, counts BINARY"
        partial_counts = map_batches(
            records.select("text"), partial(_count_tokens, shingle_words), schema
        )
        totals = map_batches(
            partial_counts.repartition("stripe").sortWithinPartitions("stripe"),
            _sum_stripe_counts,
            schema,
        )
        totals, metrics = materialize_observed(
            totals, n_used="coalesce(sum(length(slots) DIV 2), 0)"
        )
        factor = min(
            1 << max(_SLOT_BITS - (2 * metrics["n_used"]).bit_length(), 0),
            _SLOTS_PER_STRIPE,
        )
        table = np.zeros(
            ((1 << _SLOT_BITS) // _SLOTS_PER_STRIPE, _SLOTS_PER_STRIPE // factor),
            np.uint8,
        )
        for stripe, classes in map_batches(
            totals, partial(_downsample_counts, factor), "stripe INT, classes BINARY"
        ).collect():
            table[stripe] = np.frombuffer(classes, np.uint8)
        return cls(table.ravel())

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        """Look up the rarity class of each hashed token."""
        return self.table[_hash_to_slots(tokens) * len(self.table) >> _SLOT_BITS]


def rarity_class(counts: np.ndarray | int) -> np.ndarray:
    """Quantize each count to one byte on a logarithmic scale."""
    return (4 * np.log2(1 + counts)).astype(np.uint8)


def _hash_to_slots(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & ((1 << _SLOT_BITS) - 1)


def _count_tokens(shingle_words: int, batches: Batches) -> KernelResults:
    buffer = []
    for batch in split_text_batches(batches):
        buffer.append(
            _hash_to_slots(hash_shingles(batch["text"], shingle_words).values).astype(
                np.int32
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_TOKENS:
            yield _partial_counts_by_stripe(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _partial_counts_by_stripe(np.concatenate(buffer))


def _partial_counts_by_stripe(slots: np.ndarray) -> dict[str, object]:
    slots, counts = np.unique(slots, return_counts=True)
    stripes, sizes = np.unique(slots // _SLOTS_PER_STRIPE, return_counts=True)
    arrays = {
        "slots": (slots % _SLOTS_PER_STRIPE).astype(np.uint16),
        "counts": counts.astype(np.int64),
    }
    return {"stripe": stripes} | {
        name: to_binary(Ragged.of_sizes(values, sizes))
        for name, values in arrays.items()
    }


def _iter_stripe_counts(
    batches: Batches,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for stripe, slots, counts in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        yield stripe.as_py(), np.frombuffer(
            slots.as_buffer(), np.uint16
        ), np.frombuffer(counts.as_buffer(), np.int64)


def _sum_stripe_counts(batches: Batches) -> KernelResults:
    result = {"stripe": [], "slots": [], "counts": []}
    for stripe, partial_counts in groupby(_iter_stripe_counts(batches), itemgetter(0)):
        totals = np.zeros(_SLOTS_PER_STRIPE, np.int64)
        for _, slots, counts in partial_counts:
            totals[slots] += counts
        used_slots = np.flatnonzero(totals).astype(np.uint16)
        for column, value in zip(
            result.values(),
            (stripe, used_slots.tobytes(), totals[used_slots].tobytes()),
        ):
            column.append(value)
    yield result


def _downsample_counts(factor: int, batches: Batches) -> KernelResults:
    for batch in batches:
        totals = (
            np.bincount(slots // factor, n, _SLOTS_PER_STRIPE // factor)
            for _, slots, n in _iter_stripe_counts([batch])
        )
        yield {
            "stripe": batch["stripe"],
            "classes": [rarity_class(counts).tobytes() for counts in totals],
        }
