"""Exact substring deduplication using sparse suffix arrays.

A window is ``length`` consecutive bytes at any offset. Its anchor (minimizer) is the short substring with the smallest
hash, so equal windows have the same anchor at the same offset, and adjacent windows usually share an anchor. A piece
is the span of text covered by consecutive windows with the same anchor.

1. Only an anchor that occurs more than once can be part of a duplicate. Pieces with such anchors are grouped by anchor.
2. Each group gets two suffix arrays: one over the suffixes starting at the anchor, and one over the reversed text
   before it. Two windows are equal if their pieces share an LCP (longest common prefix) interval in both arrays, at
   the depths given by the anchor's offset. Every occurrence after the first is a duplicate.
3. Skewed anchors are salted across tiles. Windows that are the first occurrence within their tile are split into
   narrower pieces, which share more bytes and so have a more selective grouping key. Matching repeats on those pieces
   until no group needs salting.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    find_covered_ranges,
    from_binary,
    slice_by_weight,
    concat_ranges,
    as_signed,
    to_binary,
)
from omicweave.llm.documents import (
    KEY,
    DOC_KEY_SCHEMA,
    keyed_rows,
    keyed_texts,
    deduplicate_by_doc_key,
    unpack,
)
from omicweave.llm.suffix_sort import Suffixes, sort_suffixes
from omicweave.llm.tasks import with_kernel_column
from omicweave.llm.words import split_text_batches
from omicweave.operators.joins import skew_join
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_batches,
    map_groups,
    columns_to_numpy,
    compute_run_ids,
)
from omicweave.operators.reshape import union_all
from omicweave.operators.sieve import KeySieve
from omicweave.session import IntSetting
from omicweave.sources.scratch import materialize, materialize_observed

TILE_PIECES = IntSetting("spark.omicweave.llm.tilePieces", 2_000)

_WINDOWS_PER_BLOCK = 1 << 16
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 20
_NARROWING_FACTOR = 8
_LOW_32_MASK = (1 << 32) - 1
_PIECE_SCHEMA = f"{DOC_KEY_SCHEMA}, start INT, anchor INT, text BINARY"
_REMOVAL_SCHEMA = (
    "text STRING, kept BINARY, n_cut BIGINT, start ARRAY<BIGINT>, end ARRAY<BIGINT>"
)


class _Pieces(NamedTuple):
    """Parallel arrays with each piece's block index, range of window starts, anchor position and anchor hash.

    In periodic text, ``n_echoes`` counts the windows after a piece that are known to duplicate those one period earlier.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray
    n_echoes: np.ndarray


class _SuffixArray:
    """Per-group suffix and LCP arrays over the text on one side of each piece's anchor."""

    def __init__(self, suffixes: Suffixes, groups: np.ndarray):
        order, self._n_common = sort_suffixes(suffixes, groups)
        self._ranks = np.argsort(order)
        self.longest_match = np.maximum(
            self._n_common, np.append(self._n_common[1:], -1)
        )[self._ranks]

    def intervals(self, piece_indices: np.ndarray, depth: int) -> np.ndarray:
        """Return each piece's LCP interval ID, shared by pieces of a group whose first ``depth`` bytes match."""
        return np.cumsum(self._n_common < depth)[self._ranks[piece_indices]]


@dataclass(frozen=True)
class _WindowKernels:
    """Arrow kernels for finding duplicate windows of ``length`` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor size: the largest power of two up to a third of the window, and at least 1.

        Shorter anchors repeat by chance, while longer ones produce more pieces.
        """
        return 1 << max(self.length // 3, 1).bit_length() - 1

    @property
    def n_offsets(self) -> int:
        return self.length - self.anchor_bytes + 1

    def anchors(self, batches: Batches) -> KernelResults:
        """Yield the anchor hash and start offset of every piece in the input blocks."""
        for batch in split_text_batches(batches):
            pieces = self._pieces(from_binary(batch["text"]))
            starts = batch["block"].to_numpy()[pieces.rows] + pieces.starts
            yield columns(batch.select(KEY).take(pieces.rows)) | {
                "key": as_signed(pieces.keys),
                "start": starts,
            }

    def wanted_pieces(self, batches: Batches) -> KernelResults:
        """Extract the pieces at each block's sorted ``starts``, along with their corresponding ``n_tiles``."""
        for batch in split_text_batches(batches):
            blocks = from_binary(batch["text"])
            doc_starts = Ragged.from_arrow(batch["starts"])
            pieces = self._pieces(blocks)
            rows = doc_starts.owners()
            starts = doc_starts.values - batch["block"].to_numpy()[rows]
            selected = np.searchsorted(
                (pieces.rows << 32) + pieces.starts, (rows << 32) + starts
            )
            yield columns(batch.select(KEY).take(rows)) | {
                "start": doc_starts.values,
                "anchor": pieces.anchors[selected] - starts,
                "text": to_binary(
                    blocks.cut(
                        rows, starts, pieces.ends[selected] - starts + self.length - 1
                    )
                ),
                "n_echoes": pieces.n_echoes[selected],
                "key": as_signed(pieces.keys[selected]),
                "n_tiles": batch["n_tiles"].flatten(),
            }

    def match(self, band_width: int, batches: Batches) -> KernelResults:
        """Yield the ``[start, end)`` ranges of duplicate window starts.

        Unresolved windows of salted groups are emitted with a null ``end``, as pieces of up to ``band_width`` windows.
        """
        for batch in batches:
            groups, ids, versions, starts, anchors = columns_to_numpy(
                batch, "group", *KEY, "start", "anchor"
            )
            batch = batch.take(np.lexsort((starts + anchors, versions, ids, groups)))
            group_offsets = np.searchsorted(groups, np.arange(groups[-1] + 2))
            for part in slice_by_weight(
                np.diff(from_binary(batch["text"]).offsets[group_offsets]),
                _SORT_BATCH_BYTES,
            ):
                yield from self._match_groups(
                    batch[group_offsets[part.start] : group_offsets[part.stop]],
                    band_width,
                )

    def _match_groups(self, batch: pa.RecordBatch, band_width: int) -> KernelResults:
        texts = from_binary(batch["text"])
        doc_keys = batch.select(KEY)
        groups, tiles, starts, anchors, n_periodic = columns_to_numpy(
            batch, "group", "tile", "start", "anchor", "n_echoes"
        )
        is_duplicate = self._repeats(texts, anchors, groups - groups[0])
        n_windows = texts.sizes - self.length + 1

        rows, run_bounds = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        periodic_rows = np.flatnonzero(n_periodic)
        rows = np.append(rows[::2], periodic_rows)
        yield columns(doc_keys.take(rows)) | dict.fromkeys(
            ["anchor", "text"], pa.nulls(len(rows))
        ) | {
            "start": starts[rows]
            + np.append(run_bounds[::2], n_windows[periodic_rows]),
            "end": starts[rows]
            + np.append(run_bounds[1::2], (n_windows + n_periodic)[periodic_rows]),
        }

        rows, windows = np.nonzero(
            ~is_duplicate
            & (np.arange(self.n_offsets) < (n_windows * (tiles < 0))[:, None])
        )
        band_sizes = np.bincount(
            compute_run_ids(rows, (anchors[rows] - windows) // band_width)
        )
        last_indices = np.cumsum(band_sizes) - 1
        rows = rows[last_indices]
        first = windows[last_indices - band_sizes + 1]
        last = windows[last_indices]
        yield columns(doc_keys.take(rows)) | {
            "start": starts[rows] + first,
            "anchor": anchors[rows] - first,
            "text": to_binary(texts.cut(rows, first, last - first + self.length)),
            "end": pa.nulls(len(rows)),
        }

    def _repeats(
        self, texts: Ragged, anchors: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Return a (piece, window) mask of the windows that also occur in an earlier piece of the same group."""
        data = texts.values
        positions = texts.offsets[:-1] + anchors
        forward = _SuffixArray(Suffixes(data, positions, texts.sizes - anchors), groups)
        backward = _SuffixArray(
            Suffixes(data[::-1].copy(), len(data) - positions, anchors), groups
        )
        is_duplicate = np.zeros((len(groups), self.n_offsets), bool)
        for offset in range(self.n_offsets):
            candidates = np.flatnonzero(
                (backward.longest_match >= offset)
                & (forward.longest_match >= self.length - offset)
            )
            window_ids = (
                backward.intervals(candidates, offset) << 32
            ) + forward.intervals(candidates, self.length - offset)
            duplicates = np.delete(
                candidates, np.unique(window_ids, return_index=True)[1]
            )
            is_duplicate[duplicates, anchors[duplicates] - offset] = True
        return is_duplicate

    def _pieces(self, blocks: Ragged) -> _Pieces:
        """Split blocks into pieces wherever the anchor changes. Each block must contain at least one window."""
        block_ends = blocks.offsets[1:] - self.length + 1
        chunk_starts = range(0, block_ends[-1], _HASH_BATCH_BYTES)
        changes, anchors, keys = map(
            np.concatenate,
            zip(*(self._changes(blocks.values, pos) for pos in chunk_starts)),
        )
        is_new_anchor = np.diff(anchors, prepend=-1) > 0
        splits = np.union1d(
            changes[is_new_anchor], np.append(blocks.offsets[:-1], block_ends)
        )
        rows = np.searchsorted(blocks.offsets, splits[:-1], "right") - 1
        in_bounds = np.flatnonzero(splits[:-1] < block_ends[rows])
        rows, starts, ends = rows[in_bounds], splits[in_bounds], splits[in_bounds + 1]
        anchor_indices = np.searchsorted(changes, starts, "right") - 1
        anchors, keys = anchors[anchor_indices], keys[anchor_indices]

        # A block's first piece gets period 0: each block is split in two separate passes, which must give the same
        # pieces regardless of which block precedes it in the batch.
        periods = np.where(
            np.diff(rows, prepend=-1) == 0, np.diff(anchors, prepend=0), 0
        )
        is_periodic = self._echoes(
            blocks.values, starts, ends, periods, compute_run_ids(rows, keys, periods)
        )
        retained = np.flatnonzero(~is_periodic)
        positions = (
            pos[retained] - blocks.offsets[rows[retained]]
            for pos in (starts, ends, anchors)
        )
        return _Pieces(
            rows[retained],
            *positions,
            keys[retained],
            np.add.reduceat((ends - starts) * is_periodic, retained),
        )

    def _changes(
        self, data: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor change points, anchor positions and anchor hashes for one CPU-cache-sized chunk of windows."""
        data = data[start : start + _HASH_BATCH_BYTES + self.length - 1].tobytes()
        width = min(self.anchor_bytes, 8)
        hashes = (
            np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
            * GOLDEN_RATIO_64
        )
        while width < self.anchor_bytes:
            hashes = (
                (hashes ^ hashes >> np.uint64(29))[:-width] * GOLDEN_RATIO_64
                + hashes[width:]
            ) * GOLDEN_RATIO_64
            width *= 2
        # Compare hashes by their upper 32 bits. The lower 32 bits store the position, so ties pick the leftmost anchor.
        minima = hashes & ~np.uint64(_LOW_32_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.n_offsets - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        anchors = minima[changes].view(np.int64) & _LOW_32_MASK
        return start + changes, start + anchors, hashes[anchors]

    def _echoes(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        periods: np.ndarray,
        run_ids: np.ndarray,
    ) -> np.ndarray:
        """Flag pieces that equal the text one period earlier, so a run of one byte does not emit a piece per byte.

        The first two pieces in a run of identical anchors are never flagged, so their anchor still counts as repeated.
        """
        candidates = np.flatnonzero(run_ids[2:] == run_ids[:-2]) + 2
        n_windows = (ends - starts)[candidates]
        sizes = n_windows + (self.length - 1) * (
            np.diff(run_ids[candidates], append=-1) != 0
        )
        positions = concat_ranges(starts[candidates], sizes)
        offsets = np.cumsum(sizes) - sizes
        n_mismatches = np.append(
            0,
            np.cumsum(
                data[positions]
                != data[positions - np.repeat(periods[candidates], sizes)]
            ),
        )
        is_periodic = np.zeros(len(starts), bool)
        is_periodic[candidates] = (
            n_mismatches[offsets] == n_mismatches[offsets + n_windows + self.length - 1]
        )
        return is_periodic


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs earlier in the corpus, keeping all rows.

    Occurrences are ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by offset within the
    document. They may overlap, never span documents, and are all matched against the original input. The result is exact.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the removed half-open byte ranges) and ``kept_bytes`` (the remaining
    bytes). ``text`` is replaced by the remaining bytes, excluding partially removed characters. Null text stays null
    with empty ``kept_bytes``, and text shorter than ``length`` is unchanged. Duplicate rows count as one document and
    get the same result. Long texts are processed in blocks. Existing columns with the same names are overwritten, and
    empty input returns no rows.
    """
    if not 0 < length <= _WINDOWS_PER_BLOCK:
        raise ValueError(f"length must be from 1 to {_WINDOWS_PER_BLOCK}")
    runs = _find_repeated_runs(
        deduplicate_by_doc_key(keyed_texts(docs)), _WindowKernels(length)
    )
    doc_runs = runs.groupBy(*KEY).agg(
        *named_columns(runs=f"collect_list(struct(start, end + {length - 1} AS end))")
    )
    joined = skew_join(keyed_rows(docs), materialize(doc_runs), KEY, "left")
    bounds = {name: f"coalesce(runs.{name}, array())" for name in ("start", "end")}
    return unpack(
        with_kernel_column(
            joined,
            "cut",
            _remove_spans,
            _REMOVAL_SCHEMA,
            text="IF(runs IS NULL, NULL, string(row.text))",
            **bounds,
        ),
        text="coalesce(cut.text, row.text)",
        n_bytes="bigint(coalesce(octet_length(row.text), 0))",
        n_removed="cut.n_cut",
        spans="CAST(arrays_zip(cut.start, cut.end) AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>)",
        kept_bytes="coalesce(cut.kept, binary(string(row.text)), X'')",
    )


def _find_repeated_runs(texts: DataFrame, kernels: _WindowKernels) -> DataFrame:
    """Return the ``[start, end)`` ranges of duplicate window starts, with their document keys."""
    pieces = _find_shared_pieces(texts, kernels)
    band_width = kernels.n_offsets
    run_dfs = []
    for iteration in count():
        band_width = max(band_width // _NARROWING_FACTOR, 1)
        # Negative tile IDs mark salted groups.
        tile_expr = "shiftrightunsigned(xxhash64(key, pmod(xxhash64(key, id, version, start), n_tiles)), 1)"
        tiles = pieces.selectExpr(
            "* EXCEPT (key, n_tiles)",
            f"IF(n_tiles > 1, ~{tile_expr}, {tile_expr}) AS tile",
        )
        results = map_groups(
            tiles,
            ["tile"],
            partial(kernels.match, band_width),
            f"{_PIECE_SCHEMA}, end INT",
        )
        results, metrics = materialize_observed(results, n_undecided="count(text)")
        run_dfs.append(results.filter("end IS NOT NULL").select(*KEY, "start", "end"))
        if not metrics["n_undecided"]:
            return union_all(run_dfs)
        # Regroup on the bytes around the anchor that are common to all windows whose anchor offsets are in the same band.
        key_expr = f"anchor DIV {band_width}, substring(text, anchor % {band_width} + 1, {kernels.length - band_width + 1})"
        unresolved = results.filter("end IS NULL").drop("end")
        pieces = _filter_repeated_keys(
            unresolved.selectExpr(
                "*", "0 AS n_echoes", f"xxhash64({iteration}, {key_expr}) AS key"
            )
        )


def _find_shared_pieces(texts: DataFrame, kernels: _WindowKernels) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. The text of other pieces is never emitted."""
    blocks = (
        texts.selectExpr(*KEY, "binary(text) AS text")
        .filter(f"length(text) >= {kernels.length}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - {kernels.length}, {_WINDOWS_PER_BLOCK})) AS block",
        )
        .selectExpr(
            *KEY,
            "block",
            f"substring(text, block + 1, {_WINDOWS_PER_BLOCK + kernels.length - 1}) AS text",
        )
    )
    shared_anchors = _filter_repeated_keys(
        map_batches(blocks, kernels.anchors, f"key BIGINT, {DOC_KEY_SCHEMA}, start INT")
    )
    starts_by_block = (
        shared_anchors.groupBy(
            *KEY, *named_columns(block=f"start - start % {_WINDOWS_PER_BLOCK}")
        )
        .agg(*named_columns(pieces="sort_array(collect_list(struct(start, n_tiles)))"))
        .selectExpr(
            *KEY, "block", "pieces.start AS starts", "pieces.n_tiles AS n_tiles"
        )
    )
    # Prefilter blocks map-side, so their text is shuffled at most once regardless of how many match.
    lookup, key_filter = KeySieve.over(starts_by_block, [*KEY, "block"])
    matched_blocks = key_filter.narrow(blocks).join(lookup, [*KEY, "block"])
    return map_batches(
        matched_blocks,
        kernels.wanted_pieces,
        f"{_PIECE_SCHEMA}, n_echoes INT, key BIGINT, n_tiles INT",
    )


def _filter_repeated_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, and add ``n_tiles``, the number of salt buckets for that key."""
    rows_per_tile = max(TILE_PIECES.get(df.sparkSession), 2)
    key_counts = df.groupBy("key").count().filter("count > 1")
    return skew_join(
        df,
        materialize(
            key_counts.selectExpr(
                "key", f"int(ceil(count / {rows_per_tile})) AS n_tiles"
            )
        ),
        "key",
    )


def _remove_spans(batches: Batches) -> KernelResults:
    for batch in split_text_batches(batches):
        run_starts = Ragged.from_arrow(batch["start"])
        row_offsets = run_starts.owners() << 32
        starts, ends = find_covered_ranges(
            row_offsets + run_starts.values,
            row_offsets + batch["end"].flatten().to_numpy(),
        )
        starts, ends = (
            Ragged.of_owners(packed & _LOW_32_MASK, packed >> 32, len(batch))
            for packed in (starts, ends)
        )
        texts = [None] * len(batch)
        kept_bytes = [None] * len(batch)
        for row in np.flatnonzero(starts.sizes).tolist():
            text, span_slice = batch["text"][row].as_buffer().to_pybytes(), slice(
                *starts.offsets[row : row + 2]
            )
            kept_ranges = zip(
                [0, *ends.values[span_slice].tolist()],
                [*starts.values[span_slice].tolist(), len(text)],
            )
            kept_parts = [text[start:end] for start, end in kept_ranges]
            texts[row], kept_bytes[row] = "".join(
                part.decode(errors="ignore") for part in kept_parts
            ), b"".join(kept_parts)
        n_removed = starts.reduce(np.add, ends.values - starts.values)
        yield {
            "text": texts,
            "kept": kept_bytes,
            "n_cut": n_removed,
            "start": starts.to_arrow(),
            "end": ends.to_arrow(),
        }
