"""Remove benchmark text from training documents using a generalised suffix automaton.

An automaton built from the normalised test items is broadcast. Streaming a document's words through it gives the
longest match ending at each word, and matches that reach the length or coverage threshold are removed. The corpus
is never shuffled. A benchmark too large for one automaton is processed in blocks, with one pass per block.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from omicweave.llm.arrays import Ragged, concat_ranges
from omicweave.llm.documents import unpack
from omicweave.llm.suffix_automaton import SuffixAutomaton
from omicweave.llm.tasks import with_kernel_column
from omicweave.llm.words import (
    ALPHANUMERIC,
    SPAN_REMOVAL_SCHEMA,
    Words,
    span_removal_exprs,
    split_text_batches,
)
from omicweave.operators.kernels import Batches, KernelResults
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.session import IntSetting
from omicweave.sources.scratch import IterationState, materialize_observed

BLOCK_BYTES = IntSetting("spark.omicweave.llm.benchmarkBlockBytes", 4 << 20)

_MATCH_SCHEMA = f"{SPAN_REMOVAL_SCHEMA}, item_ids ARRAY<STRING>, still_leaks BOOLEAN"


@dataclass(frozen=True)
class LeakThresholds:
    """A match counts as a leak if it has at least ``n_words`` words or covers ``percent`` percent of the item."""

    n_words: int = 10
    percent: int = 100

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("n_words must be positive, and percent from 1 to 100")

    def window_sizes(self, item_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of consecutive words that counts as a leak for each item."""
        return np.minimum(self.n_words, -(-item_sizes * self.percent // 100))


class ItemIndex:
    """A suffix automaton over benchmark items, with each state mapped to the word windows it represents."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, thresholds: LeakThresholds
    ) -> None:
        words = Words.of(texts, ALPHANUMERIC).hashes()
        hashes, symbols = np.unique(words.values, return_inverse=True)
        items = [part.tolist() for part in np.split(symbols, words.offsets[1:])[:-1]]
        sizes = thresholds.window_sizes(words.sizes)
        self.item_ids = item_ids
        self._vocabulary = pd.Index(hashes)
        self._automaton = SuffixAutomaton(items)
        self._shortest = int(sizes[sizes > 0].min(initial=thresholds.n_words))
        self._longest = thresholds.n_words

        window_entries = (
            (state, size, item_index)
            for item_index, (item, size) in enumerate(zip(items, sizes.tolist()))
            for state, match_length in self._automaton.stream(item, size)
            if match_length == size
        )
        window_entries = np.unique(
            np.fromiter(chain.from_iterable(window_entries), np.int32).reshape(-1, 3),
            axis=0,
        )
        windows, n_items = np.unique(window_entries[:, :2], axis=0, return_counts=True)
        self.window_items = Ragged.of_sizes(window_entries[:, 2].copy(), n_items)
        self._state_windows = Ragged.of_owners(
            windows[:, 1].copy(), windows[:, 0], len(self._automaton.links)
        )
        self._marked_links = _nearest_marked_ancestors(
            np.maximum(self._automaton.links, 0), self._state_windows.sizes > 0
        )

    def occurrences(
        self, words: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start, end and window index of every window occurrence in the given rows of word hashes."""
        positions, states, match_lengths = self._longest_matches(words)
        offsets = self._state_windows.offsets
        hits = [np.empty((2, 0), np.int64)]
        # Follow suffix links: a suffix of a match is also a match, and may be a window of another item.
        while len(positions):
            n_windows = offsets[states + 1] - offsets[states]
            windows = concat_ranges(offsets[states], n_windows)
            is_full_match = self._state_windows.values[windows] <= np.repeat(
                match_lengths, n_windows
            )
            hits.append(
                np.stack([np.repeat(positions, n_windows), windows])[:, is_full_match]
            )
            states = self._marked_links[states]
            positions = positions[states > 0]
            match_lengths = match_lengths[states > 0]
            states = states[states > 0]
        positions, windows = np.concatenate(hits, axis=1)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        ends = positions + 1 - words.offsets[rows]
        return rows, ends - self._state_windows.values[windows], ends, windows

    def _longest_matches(
        self, words: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last word position, state and length of each match long enough to contain a window.

        An out-of-vocabulary word resets the automaton, so shorter runs between such words are skipped.
        """
        symbols = self._vocabulary.get_indexer(words.values)
        is_boundary = np.diff(symbols >= 0, prepend=False, append=False)
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(boundaries) >= self._shortest) & (
            symbols[boundaries[:-1]] >= 0
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        steps = chain.from_iterable(
            self._automaton.stream(symbols[start:end].tolist(), self._longest)
            for start, end in zip(starts, ends)
        )
        states, match_lengths = (
            np.fromiter(chain.from_iterable(steps), np.int64).reshape(-1, 2).T
        )
        is_long_enough = match_lengths >= self._shortest
        return (
            concat_ranges(starts, ends - starts)[is_long_enough],
            states[is_long_enough],
            match_lengths[is_long_enough],
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return every row with leaks from ``benchmark`` (``item_id``, ``text``) removed throughout its ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Adds ``n_words``,
    ``n_hit`` (the number of leaked words), their half-open ranges as ``spans``, and the sorted ``item_ids`` as strings.

    Null text has no words and stays null. Items without words match nothing, matches of items with a null id are
    removed but not listed, and duplicate ids are listed once. Each row is processed independently, regardless of its
    id or any duplicates. An empty benchmark removes nothing, and empty input produces no rows. Existing columns with
    the same names are replaced.
    """
    scanned = _scan_for_leaks(docs, benchmark, thresholds)
    return unpack(
        scanned,
        **span_removal_exprs("found"),
        n_hit="found.n_cut",
        item_ids="found.item_ids",
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_hit_percent: int = 80,
) -> DataFrame:
    """Remove leaks as in ``find_contamination``, returning only the input columns. No output text contains a leak.

    A row is dropped if more than ``max_hit_percent`` percent of its words were removed, or if the words on either side
    of a removed span join to form a new leak, as when one item is quoted in the middle of another.
    """
    scanned = _scan_for_leaks(docs, benchmark, thresholds, recheck=True)
    clean_rows = scanned.where(
        f"100 * found.n_cut <= {max_hit_percent} * found.n_words AND NOT found.still_leaks"
    )
    return unpack(clean_rows, text=span_removal_exprs("found")["text"])


def _scan_for_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds,
    recheck: bool = False,
) -> DataFrame:
    """Return each input ``row`` with the matches from all benchmark blocks accumulated in ``found``.

    With ``recheck``, ``still_leaks`` records whether the cleaned text contains a leak. That text is not final until
    the last block's pass, so every other block needs a second pass.
    """
    spark = docs.sparkSession
    iteration_state = IterationState()
    items, n_blocks = _assign_blocks(benchmark, BLOCK_BYTES.get(spark))
    rows = docs.selectExpr(
        "struct(*) AS row", f"CAST(NULL AS STRUCT<{_MATCH_SCHEMA}>) AS found"
    )
    accumulated_exprs = {
        name: f"coalesce(found.{name}, array())"
        for name in ("start", "end", "item_ids")
    }
    accumulated_exprs["still_leaks"] = "found.still_leaks IS TRUE"
    for pass_index in range(2 * n_blocks - 1 if recheck else n_blocks):
        if pass_index:
            rows, _ = iteration_state.advance(rows)
        table = items.where(f"block = {pass_index % n_blocks}").toArrow()
        index = ItemIndex(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), thresholds
        )
        scan = partial(
            _scan,
            spark.sparkContext.broadcast(index),
            recheck and pass_index >= n_blocks - 1,
        )
        rows = with_kernel_column(
            rows,
            "found",
            scan,
            _MATCH_SCHEMA,
            text="string(row.text)",
            **accumulated_exprs,
        )
    return rows


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each item to a ``block`` of at most ``block_bytes``, not counting the block's last item."""
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .where("text != ''")
        .distinct()
    )
    sized = items.selectExpr(
        "*",
        "xxhash64(item_id, text) AS draw",
        "octet_length(concat_ws(' ', item_id, text)) AS n",
    )
    running_totals = (
        SlicedGroups.of(sized, [], ["draw"])
        .with_totals(so_far=WindowAggregate("sum", "n"))
        .rows()
    )
    blocks = running_totals.selectExpr(
        "item_id", "text", f"(so_far - n) DIV {block_bytes} AS block"
    )
    items, metrics = materialize_observed(blocks, last="coalesce(max(block), 0)")
    return items, metrics["last"] + 1


def _scan(shared: Broadcast, recheck: bool, batches: Batches) -> KernelResults:
    for batch in split_text_batches(batches):
        index, words = shared.value, Words.of(batch["text"], ALPHANUMERIC)
        rows, starts, ends, windows = index.occurrences(words.hashes())

        order = np.argsort(rows)
        item_ids = batch["item_ids"].to_pylist()
        hit_rows, first_indices = np.unique(rows[order], return_index=True)
        for row, row_windows in zip(
            hit_rows, np.split(windows[order], first_indices[1:])
        ):
            items = np.unique(index.window_items.take(np.unique(row_windows)).values)
            item_ids[row] = sorted(
                {*item_ids[row], *(index.item_ids[item] for item in items)} - {None}
            )

        previous_starts = Ragged.from_arrow(batch["start"])
        previous_ends = Ragged.from_arrow(batch["end"])
        previous_spans = (
            previous_starts.owners(),
            previous_starts.values,
            previous_ends.values,
        )
        cleaned = words.without(*map(np.append, (rows, starts, ends), previous_spans))

        still_leaks = batch["still_leaks"].to_numpy(zero_copy_only=False, writable=True)
        if recheck:
            leaking_rows, *_ = index.occurrences(
                Words.of(cleaned["text"], ALPHANUMERIC).hashes()
            )
            still_leaks[leaking_rows] = True
        yield cleaned | {"item_ids": item_ids, "still_leaks": still_leaks}


def _nearest_marked_ancestors(links: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return each state's nearest marked ancestor along its suffix links, or 0 if there is none."""
    while (should_skip := (links > 0) & ~is_marked[links]).any():
        links = np.where(should_skip, links[links], links)
    return links
