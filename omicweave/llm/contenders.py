"""Determine exactly which unresolved passages are similar to an earlier candidate, without materializing every passage.

Runs of consecutive candidate start positions are stored as text segments, so each word is copied once rather than once
per passage. Segments are numbered in corpus order, so a single integer identifies the position of a token or passage.

For every token we compute its first position, its count, and the smallest token set size in the segments containing it.
A passage can only share tokens that occur in an earlier document. Ordered rarest first, each such token gives a match
hint, as in prefix filtering: if it is the first token shared with another passage, the number of remaining tokens
bounds how large that passage's set can be while still meeting the similarity threshold. Nearly all unresolved passages
straddle the boundary of a duplicated span and have no hint whose token occurs in a set that small. The others are first
aligned with each hint's first occurrence. Any still unresolved go through an exact similarity join against only the
passages that satisfy one of their hints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import (
    Ragged,
    from_binary,
    group_argsort,
    concat_ranges,
    as_signed,
    sliding_distinct_count,
    to_binary,
)
from omicweave.llm.documents import KEY, DOC_KEY_SCHEMA
from omicweave.llm.heavy_hitters import find_frequent_keys
from omicweave.llm.parcels import RecordCodec, estimate_bucket_count
from omicweave.llm.set_join import RECORD, SetSimilarityJoin
from omicweave.llm.words import Words, hash_shingles, split_text_batches
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_batches,
    map_groups,
    columns_to_numpy,
    compute_run_ids,
)
from omicweave.sources.scratch import materialize, materialize_observed

_STARTS_PER_SEGMENT = 256
_BYTES_PER_BATCH = 1 << 16
_SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start INT, nth INT, is_open BINARY, sizes ARRAY<SMALLINT>, text STRING"
_MATCH_HINT_SCHEMA = f"{DOC_KEY_SCHEMA}, place INT, position BIGINT, token BIGINT, largest INT, aligned BIGINT"
_TOKEN_SCHEMA = "token BIGINT, position BIGINT, smallest SMALLINT"
_TOKEN_CODEC = RecordCodec(
    token=np.int64, position=np.int64, smallest=np.int16, is_open=np.bool
)
_OCCURRENCE_CODEC = RecordCodec(
    position=np.int64, token=np.int64, first=np.int64, smallest=np.int16, n=np.int64
)
_UNSEEN_SENTINEL = np.iinfo(np.int64).max


class CandidatePassages:
    """Passages starting at the ``places`` offsets of each ``text``. One ``is_open`` byte each flags the unresolved."""

    def __init__(
        self, documents: DataFrame, n_words: int, shingle_words: int, percent: int
    ):
        self._join = SetSimilarityJoin(shingle_words, percent, within_documents=False)
        self._kernels = kernels = _Kernels(n_words, shingle_words, percent)
        segments = materialize(
            map_batches(documents, kernels.stretches, _SEGMENT_SCHEMA)
        )
        sort_cols = [*KEY, "start"]
        # IDs increase across partitions. A document's segments share one partition, so their IDs are consecutive.
        sorted_segments = segments.repartitionByRange(*KEY).sortWithinPartitions(
            *sort_cols
        )
        numbered = sorted_segments.selectExpr(
            "*", "monotonically_increasing_id() AS stretch"
        )
        n_tokens_sql = f"coalesce(sum(size(sizes) + {kernels.n_tokens - 1}), 0)"
        self._stretches, metrics = materialize_observed(numbered, n_tokens=n_tokens_sql)

        segments_with_stats = self._stretches.join(
            self._seen_tokens(metrics["n_tokens"]), "stretch"
        )
        self._clues = materialize(
            map_batches(segments_with_stats, kernels.clues, _MATCH_HINT_SCHEMA)
        )

    def alignments(self) -> DataFrame:
        """Return the starts that have a match hint, with the source document and ``shift`` of its first occurrence."""
        candidates = self._located(
            self._clues.select(*RECORD, "aligned").distinct(), "aligned"
        )
        sources = self._stretches.selectExpr(
            "stretch",
            "id AS source_id",
            "version AS source_version",
            "start",
            "size(sizes) AS n_starts",
        )
        in_bounds = skew_join(candidates, sources, "stretch").filter(
            "offset < n_starts"
        )
        run_cols = named_columns(
            start="place", end="place + 1", shift="start + offset - place"
        )
        return in_bounds.select(*KEY, "source_id", "source_version", *run_cols)

    def other_matches(self, resolved_runs: DataFrame) -> DataFrame:
        """Return unresolved starts outside ``resolved_runs`` that match an earlier candidate, as runs of length one."""
        resolved_starts = resolved_runs.selectExpr(
            *KEY, "explode(sequence(start, end - 1)) AS place"
        )
        hints = materialize(self._clues.join(resolved_starts, RECORD, "left_anti"))
        if hints.isEmpty():
            return resolved_runs.limit(0)
        hint_tokens = materialize_join_side(
            hints.groupBy("token").agg(*named_columns(largest="max(largest)"))
        )
        tokens = map_batches(self._stretches, self._kernels.tokens, _TOKEN_SCHEMA)
        n_tokens = self._kernels.n_tokens
        selectors = skew_join(tokens, hint_tokens, "token").selectExpr(
            "position", f"{n_tokens} AS reach", "largest"
        )
        selectors = selectors.union(hints.selectExpr("position", "1", str(n_tokens)))
        agg_cols = named_columns(marks="collect_set(array(offset, reach, largest))")
        selected_segments = self._stretches.join(
            self._located(selectors, "position").groupBy("stretch").agg(*agg_cols),
            "stretch",
        )
        passages = materialize(
            map_batches(
                selected_segments,
                self._kernels.passages,
                f"{DOC_KEY_SCHEMA}, place INT, text STRING",
            )
        )
        matches = self._join.later_matches(passages, hints)
        return matches.selectExpr(
            *KEY, "place AS start", "place + 1 AS end", "source_id"
        )

    def _seen_tokens(self, n_tokens: int) -> DataFrame:
        """Return per-segment (``stretch``) statistics for the tokens of unresolved passages that also occur earlier.

        Tokens are bucketed by value. To avoid skew, frequent tokens (at most the number of heavy-hitter counters) are
        pre-aggregated and spread across buckets.
        """
        spark = self._stretches.sparkSession
        segments = self._stretches
        kernels = self._kernels
        hot_keys = find_frequent_keys(
            segments.select("text"), kernel=kernels.token_keys
        ).toArrow()["key"]
        hot_tokens = map_batches(
            segments,
            partial(kernels.among, spark.sparkContext.broadcast(hot_keys)),
            _TOKEN_SCHEMA,
        )
        agg_cols = named_columns(
            first="min(position)", smallest="min(smallest)", n="count(*)"
        )
        hot_token_stats = spark.sparkContext.broadcast(
            hot_tokens.groupBy("token").agg(*agg_cols).toArrow()
        )

        n_buckets = estimate_bucket_count(spark, n_tokens)
        bucket_by_token = partial(
            _TOKEN_CODEC.deal, partial(kernels.slot_tokens, hot_token_stats), n_buckets
        )
        bucket_by_segment = partial(
            _OCCURRENCE_CODEC.deal, partial(kernels.look_up, hot_token_stats), n_buckets
        )
        tokens = map_batches(segments, bucket_by_token, _TOKEN_CODEC.dealt_layout)
        seen_tokens = map_groups(
            tokens, ["bucket"], bucket_by_segment, _OCCURRENCE_CODEC.dealt_layout
        )
        return map_groups(
            seen_tokens,
            ["bucket"],
            kernels.gather,
            f"stretch BIGINT, {_OCCURRENCE_CODEC.layout}",
        )

    def _located(self, df: DataFrame, position_col: str) -> DataFrame:
        span = self._kernels.span
        return df.selectExpr(
            "*",
            f"{position_col} DIV {span} AS stretch",
            f"int(pmod({position_col}, {span})) AS offset",
        )


class _Kernels:
    def __init__(self, n_words: int, shingle_words: int, percent: int):
        self.n_words = n_words
        self.shingle_words = shingle_words
        self.percent = percent
        self.n_tokens = n_words - shingle_words + 1
        self.span = _STARTS_PER_SEGMENT + self.n_tokens

    def stretches(self, batches: Batches) -> KernelResults:
        """Split runs of starts into segments, each with its index in the document (``nth``) and token set ``sizes``."""
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"])
            passage_starts = Ragged.from_arrow(batch["places"])
            doc_indices = passage_starts.owners()
            gaps = passage_starts.values - np.arange(len(passage_starts.values))
            run_ids = compute_run_ids(doc_indices, gaps)
            n_starts = np.bincount(
                compute_run_ids(
                    run_ids,
                    concat_ranges(0, np.bincount(run_ids)) // _STARTS_PER_SEGMENT,
                )
            )
            first_indices = np.cumsum(n_starts) - n_starts
            rows = doc_indices[first_indices]
            starts = passage_starts.values[first_indices]
            first_words = words.offsets[rows] + starts
            texts = words.excerpts(
                first_words, first_words + n_starts + self.n_words - 1
            )
            tokens = hash_shingles(texts, self.shingle_words)
            sizes = sliding_distinct_count(tokens.values, self.n_tokens)[
                concat_ranges(tokens.offsets[:-1], n_starts)
            ]
            yield columns(batch.select(KEY).take(rows)) | {
                "start": starts,
                "nth": np.arange(len(rows)) - np.searchsorted(rows, rows),
                "is_open": to_binary(
                    Ragged.of_sizes(from_binary(batch["is_open"]).values, n_starts)
                ),
                "sizes": Ragged.of_sizes(sizes, n_starts).to_arrow(),
                "text": texts,
            }

    def token_keys(self, batches: Batches) -> KernelResults:
        """Emit every token in the segments as a ``key`` column."""
        return (
            {"key": as_signed(hash_shingles(batch["text"], self.shingle_words).values)}
            for batch in split_text_batches(batches)
        )

    def tokens(self, batches: Batches) -> KernelResults:
        """Emit each token with its segment's ``smallest`` set size and whether a passage containing it ``is_open``."""
        for batch in split_text_batches(batches):
            tokens = hash_shingles(batch["text"], self.shingle_words)
            sizes = Ragged.from_arrow(batch["sizes"])
            n_started = np.cumsum(
                np.bincount(self._open_starts(batch)[0], minlength=len(tokens.values))
            )
            yield {
                "token": as_signed(tokens.values),
                "position": concat_ranges(
                    batch["stretch"].to_numpy() * self.span, tokens.sizes
                ),
                "smallest": np.repeat(
                    sizes.reduce(np.minimum, sizes.values), tokens.sizes
                ),
                "is_open": n_started
                > np.append(np.zeros(self.n_tokens, int), n_started[: -self.n_tokens]),
            }

    def among(self, token_filter: Broadcast, batches: Batches) -> KernelResults:
        """Emit only the occurrences of tokens in ``token_filter``."""
        for tokens in map(pa.record_batch, self.tokens(batches)):
            yield columns(tokens.filter(pc.is_in(tokens["token"], token_filter.value)))

    def slot_tokens(
        self, hot_token_stats: Broadcast, batches: Batches
    ) -> KernelResults:
        """Emit each token with a bucketing key (``slot``): its value, or its position if the token is frequent."""
        for tokens in self.tokens(batches):
            is_frequent = np.asarray(
                pc.is_in(tokens["token"], hot_token_stats.value["token"])
            )
            yield tokens | {
                "slot": np.where(is_frequent, tokens["position"], tokens["token"])
            }

    def look_up(self, hot_token_stats: Broadcast, batches: Batches) -> KernelResults:
        """Emit the tokens of unresolved passages that also occur earlier, with their statistics.

        Expects complete buckets. The output ``slot`` is the segment ID.
        """
        for batch in _TOKEN_CODEC.opened(batches):
            batch = batch.take(group_argsort(batch["token"].to_numpy()))
            token, position, min_set_size, is_open = columns_to_numpy(
                batch, "token", "position", "smallest", "is_open"
            )
            group_ids = compute_run_ids(token)
            groups = Ragged.of_sizes(token, np.bincount(group_ids))
            first_position, min_set_size = (
                groups.reduce(np.minimum, values) for values in (position, min_set_size)
            )
            stats = {
                "first": first_position,
                "smallest": min_set_size,
                "n": groups.sizes,
            }
            hot_rows = pc.index_in(
                token[groups.offsets[:-1]], hot_token_stats.value["token"]
            )
            for name, values in stats.items():
                values[np.asarray(hot_rows.is_valid())] = (
                    hot_token_stats.value[name].take(hot_rows.drop_null()).to_numpy()
                )
            seen = np.flatnonzero(is_open & (stats["first"][group_ids] < position))
            occurrence_cols = {
                "slot": position[seen] // self.span,
                "position": position[seen],
                "token": token[seen],
            }
            yield occurrence_cols | {
                name: values[group_ids[seen]] for name, values in stats.items()
            }

    def gather(self, batches: Batches) -> KernelResults:
        """Pack previously seen tokens into one row per segment (``stretch``). Expects complete buckets."""
        for batch in _OCCURRENCE_CODEC.opened(batches):
            segment_ids = batch["position"].to_numpy() // self.span
            order = group_argsort(segment_ids)
            offsets = np.flatnonzero(np.diff(segment_ids[order], prepend=-1, append=-1))
            yield {
                "stretch": segment_ids[order[offsets[:-1]]]
            } | _OCCURRENCE_CODEC.pack(batch.take(order), offsets)

    def clues(self, batches: Batches) -> KernelResults:
        """Compute match hints for each unresolved start from the statistics of its segment's previously seen tokens."""
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            segment_ids, index_in_doc, segment_starts = columns_to_numpy(
                batch, "stretch", "nth", "start"
            )
            starts, sizes, segment_offsets = self._open_starts(batch)
            position, token, first_position, min_set_size, count = (
                field.to_numpy() for field in _OCCURRENCE_CODEC.unpack(batch).columns
            )
            parent_rows = _OCCURRENCE_CODEC.owners(batch)
            # Rank occurrences rarest token first. All occurrences of a token share the rank of the first one.
            seen_indices = np.flatnonzero(
                first_position < (segment_ids - index_in_doc)[parent_rows] * self.span
            )
            seen_indices = seen_indices[
                np.lexsort((token[seen_indices], count[seen_indices]))
            ]
            is_new = np.append(
                True, token[seen_indices[1:]] != token[seen_indices[:-1]]
            )[: len(seen_indices)]
            ranks = np.full(segment_offsets[-1], _UNSEEN_SENTINEL)
            ranks[
                segment_offsets[parent_rows[seen_indices]]
                + position[seen_indices] % self.span
            ] = np.flatnonzero(is_new)[np.cumsum(is_new) - 1]

            n_seen = np.append(0, np.cumsum(ranks != _UNSEEN_SENTINEL))
            may_match = (
                100 * (n_seen[starts + self.n_tokens] - n_seen[starts])
                >= self.percent * sizes
            )
            starts = starts[may_match]
            sizes = sizes[may_match, None]
            passage_ranks = ranks[starts[:, None] + np.arange(self.n_tokens)]
            token_offsets = np.argsort(passage_ranks)
            passage_ranks = np.take_along_axis(passage_ranks, token_offsets, 1)
            is_distinct_seen = (passage_ranks != _UNSEEN_SENTINEL) & (
                np.diff(passage_ranks, prepend=-1) != 0
            )
            n_remaining = np.cumsum(is_distinct_seen[:, ::-1], axis=1)[:, ::-1]
            max_match_size = n_remaining * (100 + self.percent) // self.percent - sizes
            prefix_rows, prefix_cols = np.nonzero(
                is_distinct_seen & (100 * n_remaining >= self.percent * sizes)
            )
            passes_size_filter = (
                min_set_size[seen_indices[passage_ranks[prefix_rows, prefix_cols]]]
                <= max_match_size[prefix_rows, prefix_cols]
            )
            hint_indices = (
                prefix_rows[passes_size_filter],
                prefix_cols[passes_size_filter],
            )

            rows = (
                np.searchsorted(segment_offsets, starts[hint_indices[0]], "right") - 1
            )
            offsets = starts[hint_indices[0]] - segment_offsets[rows]
            occurrence_indices = seen_indices[passage_ranks[hint_indices]]
            yield columns(batch.select(KEY).take(rows)) | {
                "place": segment_starts[rows] + offsets,
                "position": segment_ids[rows] * self.span + offsets,
                "token": token[occurrence_indices],
                "largest": max_match_size[hint_indices],
                "aligned": first_position[occurrence_indices]
                - token_offsets[hint_indices],
            }

    def passages(self, batches: Batches) -> KernelResults:
        """Emit the text of each passage matched by a selector in ``marks``.

        A selector holds an offset, the number of starts it covers up to that offset, and a maximum set size. One that
        covers a single start identifies an unresolved passage, which is always kept. Other passages are deduplicated
        by text, keeping the earliest.
        """
        for batch in split_text_batches(batches, _BYTES_PER_BATCH):
            words = Words.of(batch["text"])
            sizes = Ragged.from_arrow(batch["sizes"])
            offset, n_covered, max_set_size = (
                batch["marks"].flatten().flatten().to_numpy().reshape(-1, 3).T
            )
            parent_rows = batch["marks"].value_parent_indices().to_numpy()
            lows = np.maximum(offset - n_covered + 1, 0)
            highs = np.minimum(offset + 1, sizes.sizes[parent_rows])
            covered = concat_ranges(sizes.offsets[parent_rows] + lows, highs - lows)
            selected = np.unique(
                covered[sizes.values[covered] <= np.repeat(max_set_size, highs - lows)]
            )
            rows = np.searchsorted(sizes.offsets, selected, "right") - 1
            offsets = selected - sizes.offsets[rows]
            texts = words.excerpts(
                words.offsets[rows] + offsets,
                words.offsets[rows] + offsets + self.n_words,
            )

            is_needed = np.isin(
                selected, (sizes.offsets[parent_rows] + offset)[n_covered == 1]
            )
            corpus_order = np.argsort(batch["stretch"].to_numpy()[rows], kind="stable")
            text_ids = texts.dictionary_encode().indices.to_numpy()
            is_needed[
                corpus_order[np.unique(text_ids[corpus_order], return_index=True)[1]]
            ] = True
            yield columns(batch.select(KEY).take(rows[is_needed])) | {
                "place": (batch["start"].to_numpy()[rows] + offsets)[is_needed],
                "text": texts.filter(is_needed),
            }

    def _open_starts(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unresolved starts, their set sizes, and segment offsets. Positions index the batch's flattened tokens."""
        sizes = Ragged.from_arrow(batch["sizes"])
        is_open = from_binary(batch["is_open"]).values.view(bool)
        segment_offsets = sizes.offsets + (self.n_tokens - 1) * np.arange(
            len(batch) + 1
        )
        return (
            concat_ranges(segment_offsets[:-1], sizes.sizes)[is_open],
            sizes.values[is_open].astype(np.int64),
            segment_offsets,
        )
