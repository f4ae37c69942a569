"""Near-duplicate passage removal using compact windows (Peng, Wang and Deng, SIGMOD 2023).

A passage is a fixed number of consecutive words at any offset, and its tokens are its shingles; a longer duplicate
is a run of such passages. For a given hash function, the Cartesian tree of a document's token hashes groups its
passages by min-hash: each node is a compact window, the interval of start positions whose minimum is that node's token.

1. Group windows by min-hash. The earliest window in a group is its owner, recorded in the ``source_*`` columns.
2. Within each document, interval-join the windows whose min-hash also occurs in another document. A passage
   covered by enough of them (at most one per hash function) is a suspected duplicate, or suspect.
3. Align each window with its owner at the shared token, and verify the suspects in both intervals on their full
   shingle sets. This resolves a passage shared by many documents in linear time.
4. A suspect with a word not yet marked for removal is unresolved (``is_open``): it may match a passage other than the
   owner's. The candidates are all passages, removed or not, that share enough min-hashes with unresolved suspects.
   ``CandidatePassages`` prunes most unresolved suspects by their tokens, aligns the rest with a second source, and
   falls back to an exact join for the few that remain.

The kernels process many documents at once, and separate their intervals with a group ID in the upper 32 bits.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from omicweave.functions.expressions import named_columns
from omicweave.llm import jaccard
from omicweave.llm.arrays import (
    Ragged,
    find_covered_ranges,
    group_argsort,
    odd_multipliers,
    slice_by_weight,
    concat_ranges,
    as_signed,
    sliding_distinct_count,
    to_binary,
)
from omicweave.llm.contenders import CandidatePassages
from omicweave.llm.documents import (
    KEY,
    DOC_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    keyed_rows,
    keyed_texts,
    deduplicate_by_doc_key,
    semi_join_documents,
    unpack,
)
from omicweave.llm.heavy_hitters import find_frequent_keys
from omicweave.llm.parcels import RecordCodec, estimate_bucket_count
from omicweave.llm.tasks import with_kernel_column
from omicweave.llm.words import (
    SPAN_REMOVAL_SCHEMA,
    Words,
    span_removal_exprs,
    hash_shingles,
    split_text_batches,
)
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
from omicweave.sources.scratch import IterationState, materialize

_STARTS_PER_BLOCK = 256
_MAX_DEPTH = 10
_LOW_32_MASK = (1 << 32) - 1
_WORDS_PER_BATCH = 200_000
_WINDOWS_PER_ROW = 64
_ROWS_PER_BATCH = 1024
_SIMILAR, _EQUAL = 1, 2
_WINDOW, _OPEN_RUN, _COPIED_RUN = 1, 0, -1
_SOURCE_KEY = ["source_id", "source_version"]
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, start INT, end INT"
_WINDOW_SCHEMA = f"{DOC_KEY_SCHEMA}, centre INT, reach BIGINT"
_WINDOW_CODEC = RecordCodec(
    key=np.int64, id=np.int64, version=np.int64, centre=np.int32, reach=np.int64
)
_KEY_CODEC = RecordCodec(key=np.int64)
_OWNER_SCHEMA = "source_id BIGINT, source_version BIGINT, shift INT"
_IS_FOLLOWER_SQL = f"id != source_id OR version != source_version OR shift != 0 OR reach > {_LOW_32_MASK}"


@dataclass(frozen=True)
class PassageMatcher:
    """Similarity threshold, MinHash parameters and kernels for detecting duplicate passages.

    Two passages are similar if their shingle sets have a Jaccard similarity of at least ``percent``. They are compared
    if at least ``min_shared`` of their ``n_hashes`` min-hashes match. This always holds for an exact duplicate and, with
    the defaults, holds with 98% probability for an isolated passage exactly at the threshold.
    """

    n_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 6
    min_shared: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.n_words < 2**15
            and 0 < self.min_shared <= self.n_hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and min_shared must be from 1 to n_hashes"
            )

    @property
    def n_tokens(self) -> int:
        return self.n_words - self.shingle_words + 1

    def windows(self, batches: Batches) -> KernelResults:
        """Yield each compact window's min-hash (``key``), that token's position (``centre``), and its start range.

        To keep the shuffle small, ``reach`` packs the distances from the first and last start to the centre, along with
        the number of identical windows that follow, which occur in repetitive text.
        """
        for batch in split_text_batches(batches):
            tokens = hash_shingles(batch["text"], self.shingle_words)
            for multiplier in odd_multipliers(self.n_hashes):
                hashes = tokens.values * multiplier
                centres, starts, ends = compact_windows(
                    Ragged(hashes, tokens.offsets), self.n_tokens
                )
                rows = np.repeat(
                    np.arange(len(batch)),
                    np.diff(np.searchsorted(centres, tokens.offsets)),
                )
                reach = (centres - starts) * self.n_tokens + centres - ends + 1
                run_lengths = np.bincount(compute_run_ids(rows, hashes[centres], reach))
                first_idx = np.cumsum(run_lengths) - run_lengths
                yield columns(batch.select(KEY).take(rows[first_idx])) | {
                    "key": as_signed(hashes[centres[first_idx]]),
                    "centre": (centres - tokens.offsets[rows])[first_idx],
                    "reach": ((run_lengths - 1) << 32) + reach[first_idx],
                }

    def join_intervals(self, batches: Batches) -> KernelResults:
        """Yield each document's runs of suspect starts, then the runs aligned with an owner, per owner and ``shift``."""
        for batch in batches:
            run_lengths = (batch["reach"].to_numpy() >> 32) + 1
            batch = batch.take(np.repeat(np.arange(len(batch)), run_lengths))
            group, centre, shift, *reaches = columns_to_numpy(
                batch, "group", "centre", "shift", "reach", "source_reach"
            )
            (max_dist, min_dist), (source_max_dist, source_min_dist) = (
                divmod(reach & _LOW_32_MASK, self.n_tokens) for reach in reaches
            )
            repeat_offset = concat_ranges(0, run_lengths) * (max_dist - min_dist + 1)
            centre, shift = (
                group << 32
            ) + centre + repeat_offset, shift - repeat_offset
            suspect_starts, suspect_ends = find_covered_ranges(
                centre - max_dist, centre - min_dist + 1, self.min_shared
            )
            suspects = _build_run_columns(
                batch.take(np.searchsorted(group, suspect_starts >> 32)),
                suspect_starts,
                suspect_ends,
            )
            yield suspects | dict.fromkeys(
                [*_SOURCE_KEY, "shift"], pa.nulls(len(suspect_starts))
            )

            starts = centre - np.minimum(max_dist, source_max_dist)
            ends = centre - np.maximum(min_dist, source_min_dist) + 1
            first_overlap = np.searchsorted(suspect_ends, starts, "right")
            n_overlaps = np.where(
                starts < ends,
                np.searchsorted(suspect_starts, ends, "left") - first_overlap,
                0,
            )
            rows, suspect_idx = np.repeat(
                np.arange(len(batch)), n_overlaps
            ), concat_ranges(first_overlap, n_overlaps)
            alignment_keys = [
                key[rows]
                for key in (*columns_to_numpy(batch, *_SOURCE_KEY), shift, group)
            ]
            order = np.lexsort(alignment_keys)
            rows, suspect_idx, alignment_ids = (
                rows[order],
                suspect_idx[order],
                compute_run_ids(*(key[order] for key in alignment_keys)),
            )
            run_starts, run_ends = find_covered_ranges(
                (alignment_ids << 32)
                + (
                    np.maximum(starts[rows], suspect_starts[suspect_idx]) & _LOW_32_MASK
                ),
                (alignment_ids << 32)
                + (np.minimum(ends[rows], suspect_ends[suspect_idx]) & _LOW_32_MASK),
            )
            run_rows = rows[np.searchsorted(alignment_ids, run_starts >> 32)]
            yield _build_run_columns(batch.take(run_rows), run_starts, run_ends) | {
                "shift": shift[run_rows]
            }

    def verify(self, batches: Batches) -> KernelResults:
        """Compare pairs of text blocks over their ``runs`` and yield the starts that are similar or equal to the source."""
        for batch in split_text_batches(batches):
            blocks = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            tokens, block_ids = hash_shingles(
                blocks.dictionary, self.shingle_words
            ), blocks.indices.to_numpy().reshape(2, -1)
            runs = batch["runs"].flatten().flatten().to_numpy().reshape(-1, 3)
            parent_rows = batch["runs"].value_parent_indices().to_numpy()
            doc_keys = batch.select([*KEY, "source_id"])
            for chunk in slice_by_weight(
                runs[:, 1] - runs[:, 0] + self.n_tokens, _WORDS_PER_BATCH
            ):
                rows, (starts, ends, shifts) = parent_rows[chunk], runs[chunk].T
                sizes, offsets = (
                    ends - starts + self.n_tokens - 1,
                    np.stack([starts, starts + shifts]) % _STARTS_PER_BLOCK,
                )
                match_types = self._compare(
                    *(
                        tokens.cut(ids[rows], offset, sizes)
                        for ids, offset in zip(block_ids, offsets)
                    )
                )
                positions = concat_ranges((rows << 32) + starts, ends - starts)
                for match_type in (_SIMILAR, _EQUAL):
                    matches = np.sort(positions[match_types == match_type])
                    run_firsts = matches[np.diff(matches, prepend=-2) > 1]
                    run_lasts = matches[np.diff(matches, append=2**62) > 1]
                    is_equal = np.full(len(run_firsts), match_type == _EQUAL)
                    yield _build_run_columns(
                        doc_keys.take(run_firsts >> 32), run_firsts, run_lasts + 1
                    ) | {"is_equal": is_equal}

    def _compare(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Classify the token sets at each start in pairs of equal-length rows as equal, similar, or neither."""
        differs = left.reduce(np.logical_or, left.values != right.values)
        n_starts = left.sizes - self.n_tokens + 1
        left = left.take(np.flatnonzero(differs))
        right = right.take(np.flatnonzero(differs))
        total_size = sliding_distinct_count(
            left.values, self.n_tokens
        ) + sliding_distinct_count(right.values, self.n_tokens)
        union_size = sliding_distinct_count(
            np.stack([left.values, right.values], axis=1).ravel(), 2 * self.n_tokens
        )[::2]
        positions = concat_ranges(left.offsets[:-1], n_starts[differs])
        match_types = np.full(n_starts.sum(), _EQUAL)
        total_size = total_size[positions]
        union_size = union_size[positions]
        is_similar = jaccard.meets_threshold(total_size, union_size, self.percent)
        match_types[np.repeat(differs, n_starts)] = np.where(
            total_size == 2 * union_size, _EQUAL, _SIMILAR * is_similar
        )
        return match_types

    def open_suspects(self, batches: Batches) -> KernelResults:
        """Yield the runs of unresolved suspects: those with a word not covered by any verified duplicate."""
        for batch in batches:
            group, starts, ends, is_repeat = _extract_intervals(batch, "is_repeat")
            removed_starts, removed_ends = find_covered_ranges(
                starts[is_repeat], ends[is_repeat] + self.n_words - 1
            )
            starts = starts[~is_repeat]
            ends = ends[~is_repeat]
            weights = np.repeat([1, -len(batch)], [len(starts), len(removed_starts)])
            starts = np.append(starts, removed_starts)
            ends = np.append(ends, removed_ends - self.n_words + 1)
            starts, ends = find_covered_ranges(starts, ends, 1, weights)
            yield _build_run_columns(
                batch.take(np.searchsorted(group, starts >> 32)), starts, ends
            )

    def contenders(self, batches: Batches) -> KernelResults:
        """Yield each document's candidate starts and whether each is unresolved.

        A candidate start lies in at least ``min_shared`` windows and outside every run of exact duplicates.
        """
        for batch in batches:
            group, starts, ends, kinds = _extract_intervals(batch, "kind")
            unresolved_bounds = np.sort(
                np.append(starts[kinds == _OPEN_RUN], ends[kinds == _OPEN_RUN])
            )
            weights = np.where(kinds == _COPIED_RUN, -len(batch), kinds == _WINDOW)
            starts, ends = find_covered_ranges(starts, ends, self.min_shared, weights)
            positions = concat_ranges(starts, ends - starts)
            groups, sizes = np.unique(positions >> 32, return_counts=True)
            yield columns(batch.take(np.searchsorted(group, groups))) | {
                "places": Ragged.of_sizes(positions & _LOW_32_MASK, sizes).to_arrow(),
                "is_open": to_binary(
                    Ragged.of_sizes(
                        np.searchsorted(unresolved_bounds, positions, "right") % 2 == 1,
                        sizes,
                    )
                ),
            }


def compact_windows(
    hashes: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each row's Cartesian tree that span at least ``length`` tokens.

    Returns each node's token and the half-open interval of starts for which it is the minimum of the next ``length``
    tokens, all as positions in ``hashes.values``. Hashes are compared on their upper 32 bits, and the leftmost wins
    ties. All trees are built together, top-down and level by level, in overlapping blocks. Repetitive text makes a
    tree degenerate into a chain, so subtrees beyond the depth limit are split into individual starts.
    """
    sort_keys = np.append(hashes.values & ~np.uint64(_LOW_32_MASK), np.uint64(0))
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    n_blocks = -(-np.maximum(hashes.sizes - length + 1, 0) // _STARTS_PER_BLOCK)
    starts = (
        np.repeat(hashes.offsets[:-1], n_blocks)
        + concat_ranges(0, n_blocks) * _STARTS_PER_BLOCK
    )
    ends = np.minimum(
        starts + _STARTS_PER_BLOCK, np.repeat(hashes.offsets[1:] - length + 1, n_blocks)
    )
    levels = [np.empty((3, 0), np.int64)]
    while len(starts):
        if len(levels) > _MAX_DEPTH:
            starts = concat_ranges(starts, ends - starts)
            ends = starts + 1
        subtrees = np.stack([starts, ends + length - 1], axis=1).ravel()
        roots = (
            np.minimum.reduceat(sort_keys[: subtrees[-1] + 1], subtrees)[::2].view(
                np.int64
            )
            & _LOW_32_MASK
        )
        root_starts = np.maximum(starts, roots - length + 1)
        root_ends = np.minimum(ends, roots + 1)
        levels.append(np.stack([roots, root_starts, root_ends]))
        children = np.stack([starts, root_starts, root_ends, ends], axis=1).reshape(
            -1, 2
        )
        starts, ends = children.compress(children[:, 0] < children[:, 1], axis=0).T
    # Windows partition the starts in token order, so the three rows can be sorted independently.
    centres, starts, ends = np.sort(np.concatenate(levels, axis=1), axis=1)
    is_first = np.diff(centres, prepend=-1) != 0
    is_last = np.diff(centres, append=-1) != 0
    return centres[is_first], starts[is_first], ends[is_last]


def remove_repeated_passages(
    docs: DataFrame, method: PassageMatcher = PassageMatcher()
) -> DataFrame:
    """Remove passages from ``text`` that are near-duplicates of a passage in an earlier document, keeping every row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Documents are ordered by ``doc_id`` (nulls last, ties
    broken by a hash of the text). The first occurrence is kept, as are duplicates within a single document.

    Adds ``n_words``, ``n_removed``, ``spans`` (the removed half-open word ranges) and ``source_ids`` (the documents
    they were verified against), replacing existing columns with those names. Null text stays null, text shorter than a
    passage is unchanged, and duplicate rows get the same result. Each text is processed whole and needs roughly 40
    times its size in worker memory. Empty input returns no rows.
    """
    runs = _find_repeated_runs(deduplicate_by_doc_key(keyed_texts(docs)), method)
    runs_by_doc = runs.groupBy(*KEY).agg(
        *named_columns(
            runs=f"collect_list(struct(start, end + {method.n_words - 1} AS end))",
            source_ids=f"sort_array(collect_set(nullif(source_id, {NULL_ID_SENTINEL})))",
        )
    )
    docs_with_runs = skew_join(keyed_rows(docs), materialize(runs_by_doc), KEY, "left")
    bounds = {name: f"coalesce(runs.{name}, array())" for name in ("start", "end")}
    deduplicated = with_kernel_column(
        docs_with_runs,
        "cut",
        _remove_spans,
        SPAN_REMOVAL_SCHEMA,
        text="string(row.text)",
        **bounds,
    )
    return unpack(
        deduplicated,
        **span_removal_exprs("cut"),
        n_removed="cut.n_cut",
        source_ids="coalesce(source_ids, array())",
    )


def _build_run_columns(
    rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict[str, object]:
    """Return the columns of ``rows`` plus ``start`` and ``end``, converted back to document-relative positions."""
    return columns(rows) | {"start": starts & _LOW_32_MASK, "end": ends & _LOW_32_MASK}


def _extract_intervals(
    batch: pa.RecordBatch, *extra_columns: str
) -> tuple[np.ndarray, ...]:
    """Return each row's group ID, its interval with the group ID in the upper 32 bits, and any ``extra_columns``."""
    group, starts, ends, *rest = columns_to_numpy(
        batch, "group", "start", "end", *extra_columns
    )
    return group, (group << 32) + starts, (group << 32) + ends, *rest


def _find_repeated_runs(texts: DataFrame, method: PassageMatcher) -> DataFrame:
    """Return the ``[start, end)`` runs of verified duplicate starts, with their document key and ``source_id``."""
    shared_windows = _find_shared_windows(texts, method)
    follower_windows = shared_windows.filter(_IS_FOLLOWER_SQL).drop("key")
    suspects = materialize(
        map_groups(
            follower_windows,
            KEY,
            method.join_intervals,
            f"{_RUN_SCHEMA}, {_OWNER_SCHEMA}",
        )
    )
    duplicates = materialize(
        _verified(
            suspects.filter("id != source_id OR version != source_version"),
            texts,
            method,
        )
    )

    tagged_runs = (
        suspects.filter("shift IS NULL")
        .selectExpr(*KEY, "start", "end", "false AS is_repeat")
        .unionByName(duplicates.selectExpr(*KEY, "start", "end", "true AS is_repeat"))
    )
    unresolved_runs = materialize(
        map_groups(tagged_runs, KEY, method.open_suspects, _RUN_SCHEMA)
    )
    candidate_docs = _join_texts(
        _find_candidate_passages(
            shared_windows, unresolved_runs, duplicates.filter("is_equal"), method
        ),
        texts,
    )
    candidates = CandidatePassages(
        candidate_docs, method.n_words, method.shingle_words, method.percent
    )
    realigned = materialize(_verified(candidates.alignments(), texts, method))
    return union_all([duplicates, realigned, candidates.other_matches(realigned)])


def _find_candidate_passages(
    shared_windows: DataFrame,
    unresolved_runs: DataFrame,
    exact_duplicates: DataFrame,
    method: PassageMatcher,
) -> DataFrame:
    """Return the starts (``places``) of unresolved suspects and of passages with ``min_shared`` of their min-hashes.

    Runs in ``exact_duplicates`` are excluded: each has the same shingle set as an earlier passage, which represents it.
    """
    max_dist, min_dist = (
        f"((reach & {_LOW_32_MASK}) {operator} {method.n_tokens})"
        for operator in ("div", "%")
    )
    end_expr = f"centre - {max_dist} + (shiftright(reach, 32) + 1) * ({max_dist} - {min_dist} + 1)"
    window_exprs = [
        *KEY,
        f"int(centre - {max_dist}) AS start",
        f"int({end_expr}) AS end",
        "key",
    ]
    doc_windows = semi_join_documents(
        shared_windows.filter(_IS_FOLLOWER_SQL), unresolved_runs.select(*KEY)
    ).selectExpr(*window_exprs, "false AS is_open")
    tagged_runs = doc_windows.unionByName(
        unresolved_runs.selectExpr("*", "0L AS key", "true AS is_open")
    )
    keys = materialize(
        map_groups(tagged_runs, KEY, _filter_unresolved_keys, "key BIGINT")
    )
    runs_by_kind = {
        _WINDOW: semi_join_documents(shared_windows.selectExpr(*window_exprs), keys),
        _OPEN_RUN: unresolved_runs,
        _COPIED_RUN: exact_duplicates,
    }
    tagged_runs = union_all(
        runs.selectExpr(*KEY, "start", "end", f"{kind} AS kind")
        for kind, runs in runs_by_kind.items()
    )
    return materialize(
        map_groups(
            tagged_runs,
            KEY,
            method.contenders,
            f"{DOC_KEY_SCHEMA}, places ARRAY<INT>, is_open BINARY",
        )
    )


def _filter_unresolved_keys(batches: Batches) -> KernelResults:
    for batch in batches:
        _, starts, ends, keys, is_unresolved = _extract_intervals(
            batch, "key", "is_open"
        )
        n_started = np.searchsorted(np.sort(starts[is_unresolved]), ends, "left")
        n_ended = np.searchsorted(np.sort(ends[is_unresolved]), starts, "right")
        yield {"key": np.unique(keys[~is_unresolved & (n_started > n_ended)])}


def _find_shared_windows(texts: DataFrame, method: PassageMatcher) -> DataFrame:
    """Return the windows whose min-hash ``key`` occurs in multiple documents, with the ``shift`` to their owner.

    Windows are computed once and materialized, packed many to a row, until they are grouped. Frequent min-hashes are
    salted to avoid skew, so their windows get their owner from an aggregation instead.
    """
    spark = texts.sparkSession
    state = IterationState()
    window_cols = [*KEY, "centre", "reach"]
    packed = map_batches(texts, partial(_pack_windows, method), _WINDOW_CODEC.layout)
    windows, metrics = state.advance(
        packed, n_windows="coalesce(sum(length(key) DIV 8), 0)"
    )
    # The number of frequent keys is bounded by the sketch counters, so the keys and their owners are safe to broadcast.
    frequent_keys = spark.sparkContext.broadcast(
        find_frequent_keys(windows.select("key"), kernel=_unpack_keys).toArrow()["key"]
    )
    bucket_kernel = partial(
        _WINDOW_CODEC.deal,
        partial(_bucket_windows, frequent_keys),
        estimate_bucket_count(spark, metrics["n_windows"]),
    )
    bucketed = map_batches(windows, bucket_kernel, _WINDOW_CODEC.dealt_layout)
    schema = f"key BIGINT, {_WINDOW_SCHEMA}, {_OWNER_SCHEMA}, source_reach BIGINT"
    shared_windows, _ = state.advance(
        map_groups(
            bucketed,
            ["bucket"],
            partial(_match_windows_to_owners, frequent_keys),
            schema,
        )
    )

    unassigned = materialize(shared_windows.filter("shift IS NULL")).withColumn(
        "own", struct(*window_cols)
    )
    key_bounds = unassigned.groupBy("key").agg(
        *named_columns(holder="min(own)", last="max(struct(id, version))")
    )
    owners = broadcast(key_bounds.filter("struct(holder.id, holder.version) != last"))
    assigned = unassigned.join(owners, "key").selectExpr(
        "key",
        *window_cols,
        "holder.id",
        "holder.version",
        "holder.centre - centre",
        "holder.reach",
    )
    return shared_windows.filter("shift IS NOT NULL").union(
        materialize(assigned.toDF(*shared_windows.columns))
    )


def _pack_windows(method: PassageMatcher, batches: Batches) -> KernelResults:
    for windows in method.windows(batches):
        if n_windows := len(windows["key"]):
            yield _WINDOW_CODEC.pack(
                windows, np.append(np.arange(0, n_windows, _WINDOWS_PER_ROW), n_windows)
            )


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(offset, _ROWS_PER_BATCH)
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        pa.default_memory_pool().release_unused()


def _unpack_keys(batches: Batches) -> KernelResults:
    return (columns(_KEY_CODEC.unpack(batch)) for batch in _slice_batches(batches))


def _bucket_windows(frequent_keys: Broadcast, batches: Batches) -> KernelResults:
    for batch in map(_WINDOW_CODEC.unpack, _slice_batches(batches)):
        keys, ids, versions, centres = columns_to_numpy(batch, "key", *KEY, "centre")
        is_frequent = np.asarray(pc.is_in(batch["key"], frequent_keys.value))
        yield columns(batch) | {
            "slot": np.where(is_frequent, keys + (ids << 20) + versions + centres, keys)
        }


def _match_windows_to_owners(
    frequent_keys: Broadcast, batches: Batches
) -> KernelResults:
    for batch in _WINDOW_CODEC.opened(batches):
        keys = batch["key"].to_numpy()
        is_frequent = np.asarray(pc.is_in(batch["key"], frequent_keys.value))
        unassigned = batch.filter(is_frequent)
        yield columns(unassigned) | dict.fromkeys(
            [*_SOURCE_KEY, "shift", "source_reach"], pa.nulls(len(unassigned))
        )

        order = group_argsort(keys)
        group = compute_run_ids(keys[order])
        is_repeated = ~is_frequent[order] & (np.bincount(group)[group] > 1)
        repeated = batch.take(order[is_repeated]).append_column(
            "group", pa.array(group[is_repeated])
        )
        repeated = repeated.take(
            np.lexsort(columns_to_numpy(repeated, "centre", "version", "id", "group"))
        )
        group, ids, versions, centres, reach = columns_to_numpy(
            repeated, "group", *KEY, "centre", "reach"
        )
        first = np.searchsorted(group, group, "left")
        last = np.searchsorted(group, group, "right") - 1
        is_shared = (ids[first] != ids[last]) | (versions[first] != versions[last])
        owner_idx = first[is_shared]
        yield columns(repeated.filter(is_shared)) | {
            "source_id": ids[owner_idx],
            "source_version": versions[owner_idx],
            "shift": centres[owner_idx] - centres[is_shared],
            "source_reach": reach[owner_idx],
        }


def _verified(runs: DataFrame, texts: DataFrame, method: PassageMatcher) -> DataFrame:
    """Verify ``runs`` against their source texts.

    Texts are shuffled in blocks, so a long source is not copied in full to every document that shares a passage with it.
    """
    for block_col, shift in (("place", "0"), ("source_place", "shift")):
        first_block = f"start + {shift} - (start + {shift}) % {_STARTS_PER_BLOCK}"
        runs = runs.selectExpr(
            "*",
            f"explode(sequence({first_block}, end + {shift} - 1, {_STARTS_PER_BLOCK})) AS {block_col}",
        )
        runs = runs.withColumns(
            {
                "start": expr(f"greatest(start, {block_col} - {shift})"),
                "end": expr(f"least(end, {block_col} - {shift} + {_STARTS_PER_BLOCK})"),
            }
        )
    block_key = [*KEY, "place"]
    source_block_key = [*_SOURCE_KEY, "source_place"]
    pairs = materialize(
        runs.groupBy(*block_key, *source_block_key).agg(
            *named_columns(runs="collect_list(array(start, end, shift))")
        )
    )
    required_blocks = (
        pairs.select(block_key)
        .union(pairs.select(source_block_key))
        .groupBy(*KEY)
        .agg(*named_columns(places="collect_set(place)"))
    )
    blocks = materialize(
        _extract_excerpts(
            _join_texts(required_blocks, texts), _STARTS_PER_BLOCK + method.n_words - 1
        )
    )
    pairs_with_text = skew_join(
        skew_join(pairs, blocks, block_key),
        blocks.toDF(*source_block_key, "other_text"),
        source_block_key,
    )
    return map_batches(
        pairs_with_text,
        method.verify,
        f"{_RUN_SCHEMA}, source_id BIGINT, is_equal BOOLEAN",
    )


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return semi_join_documents(texts, df.select(*KEY)).join(df, KEY)


def _extract_excerpts(documents: DataFrame, n_words: int) -> DataFrame:
    """Explode each document's ``places`` into rows whose ``text`` is up to ``n_words`` words starting at ``place``."""
    return map_batches(
        documents,
        partial(_extract_excerpts_kernel, n_words),
        f"{DOC_KEY_SCHEMA}, place INT, text STRING",
    )


def _extract_excerpts_kernel(n_words: int, batches: Batches) -> KernelResults:
    chunk_size = 1 + _WORDS_PER_BATCH // n_words
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        positions = Ragged.from_arrow(batch["places"])
        parent_rows = positions.owners()
        for offset in range(0, len(parent_rows), chunk_size):
            rows = parent_rows[offset : offset + chunk_size]
            chunk_positions = positions.values[offset : offset + chunk_size]
            starts = words.offsets[rows] + chunk_positions
            excerpts = words.excerpts(
                starts, np.minimum(starts + n_words, words.offsets[rows + 1])
            )
            yield columns(batch.select(KEY).take(rows)) | {
                "place": chunk_positions,
                "text": excerpts,
            }


def _remove_spans(batches: Batches) -> KernelResults:
    for batch in split_text_batches(batches):
        starts = Ragged.from_arrow(batch["start"])
        ends = Ragged.from_arrow(batch["end"])
        yield Words.of(batch["text"]).without(
            starts.owners(), starts.values, ends.values
        )
