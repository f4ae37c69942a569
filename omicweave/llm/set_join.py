"""Exact set-similarity join that matches each record to an earlier similar record (PPJoin; Xiao et al., WWW 2008).

Each record's tokens are sorted by ascending frequency. Two similar records must share a token in their prefixes
(prefix filter), have similar sizes (length filter), and have enough tokens remaining after their first shared token
(positional filter). Parity bitmaps (Sandes et al., 2020) then bound the number of differing tokens. The filters have
no false negatives, and candidate pairs that pass all of them are verified against the full token sets.

Only one match per record is needed, so a cluster of similar records is never expanded into all of its pairs.
Identical sets are deduplicated first. The first pass splits long posting lists into independent blocks and verifies
only the earliest few candidates of each record. A list's unresolved postings, such as the earliest record in each
block, are repartitioned into blocks for as long as each round halves the list. A final pass compares records that are
still unmatched and may have more candidates against all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct

from omicweave.functions.expressions import named_columns
from omicweave.llm import jaccard
from omicweave.llm.arrays import Ragged, iter_range_pairs
from omicweave.llm.documents import KEY, DOC_KEY_SCHEMA, semi_join_documents
from omicweave.llm.rarity import Rarity, rarity_class
from omicweave.llm.tasks import deal_tiles
from omicweave.llm.words import hash_shingles, split_text_batches
from omicweave.operators.joins import flag_matches, materialize_join_side, skew_join
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from omicweave.session import IntSetting
from omicweave.sources.scratch import materialize

TILE_POSTINGS = IntSetting("spark.omicweave.llm.tilePostings", 2_000)
RECORD = [*KEY, "place"]
SOURCE = [f"source_{name}" for name in RECORD]

_TOKEN_BITS = 40
_FIRST_PASS_CANDIDATES = 3
_PAIRS_AT_ONCE = 200_000
_RECORD_LAYOUT = f"{DOC_KEY_SCHEMA}, place INT"
_SKETCH_LAYOUT = f"{_RECORD_LAYOUT}, fingerprint BINARY, size INT, low BIGINT, high BIGINT, prefix ARRAY<BIGINT>"
_PROPOSAL_LAYOUT = f"{_RECORD_LAYOUT}, token BIGINT, source_id BIGINT, source_version BIGINT, source_place INT"


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Matches records whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    shingle_words: int
    percent: int
    within_documents: bool

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def later_matches(
        self, records: DataFrame, queries: DataFrame | None = None
    ) -> DataFrame:
        """Return each record that is similar to an earlier record, with one such match in the ``SOURCE`` columns.

        ``records`` has a ``text`` column, and is keyed and ordered by the ``RECORD`` columns. Records with no words
        never match. Records from the same document match each other only if ``within_documents`` is set. If
        ``queries`` is given, only the records it lists are matched, and the others serve only as sources.
        """
        rarity = records.sparkSession.sparkContext.broadcast(
            Rarity.of(records, self.shingle_words)
        )
        sketches = map_batches(records, partial(self._sketch, rarity), _SKETCH_LAYOUT)
        if queries is not None:
            query_flags = materialize_join_side(
                queries.select(*RECORD).distinct().withColumn("is_asker", lit(True))
            )
            sketches = skew_join(sketches, query_flags, RECORD, "left").withColumn(
                "is_asker", isnotnull("is_asker")
            )
        sketches = materialize(sketches)
        groups = sketches.groupBy("fingerprint").agg(
            *named_columns(source="min(struct(id, version, place))", n="count(*)")
        )
        canonical = materialize_join_side(
            groups.filter("n > 1")
            .select("fingerprint", "source.*")
            .toDF("fingerprint", *SOURCE)
        )
        group_members = skew_join(sketches, canonical, "fingerprint")
        is_canonical = (
            "id = source_id AND version = source_version AND place = source_place"
        )
        representatives = (
            group_members.filter(is_canonical).drop(*SOURCE, "is_asker").distinct()
        )

        duplicates = group_members.filter(f"NOT ({is_canonical})").select(
            *RECORD, *SOURCE
        )
        if queries is not None:
            query_keys = materialize(
                sketches.filter("is_asker").select("fingerprint", *RECORD)
            )
            representatives = flag_matches(
                representatives, query_keys, "fingerprint", "is_asker"
            )
            duplicates = duplicates.join(query_keys, RECORD, "left_semi")
        unique_sets = skew_join(
            sketches, canonical, "fingerprint", "left_anti"
        ).unionByName(materialize(representatives))
        matches = self._similar_sets(unique_sets, records)
        if not self.within_documents:
            is_same_doc = "id = source_id AND version = source_version"
            source_matches = matches.select(*RECORD, struct(*SOURCE)).toDF(
                *SOURCE, "next"
            )
            inherited = skew_join(
                duplicates.filter(is_same_doc), source_matches, SOURCE
            ).select(*RECORD, "next.*")
            duplicates = duplicates.filter(f"NOT ({is_same_doc})").unionByName(
                inherited
            )
        if queries is not None:
            matches = matches.join(query_keys, RECORD, "left_semi")
        earliest_source = F.min(struct(*SOURCE)).alias("source")
        return (
            duplicates.unionByName(matches)
            .groupBy(*RECORD)
            .agg(earliest_source)
            .select(*RECORD, "source.*")
        )

    def _similar_sets(self, sets: DataFrame, records: DataFrame) -> DataFrame:
        block_size = TILE_POSTINGS.get(sets.sparkSession)
        postings = sets.selectExpr(
            "* EXCEPT (fingerprint, prefix)", "posexplode(prefix) AS (position, token)"
        )
        if "is_asker" in postings.columns:
            postings = self._within_reach(postings, "is_asker")
        # Only sufficiently frequent tokens can have a long posting list.
        frequent_postings = postings.filter(
            f"token >= {int(rarity_class(block_size)) << _TOKEN_BITS}"
        )
        long_lists = materialize_join_side(
            _find_long_posting_lists(frequent_postings, block_size)
        )
        matches, unresolved = self._match_in_blocks(postings, long_lists, records)
        while True:
            unresolved = materialize(unresolved.join(matches, RECORD, "left_anti"))
            if unresolved.isEmpty():
                return matches
            remaining = _find_long_posting_lists(unresolved, block_size).join(
                long_lists.toDF("token", "n_before"), "token"
            )
            long_lists = materialize_join_side(
                remaining.filter("2 * n_blocks <= n_before").drop("n_before")
            )
            if long_lists.isEmpty():
                break
            retry_postings = semi_join_documents(
                postings, skew_join(unresolved, long_lists, "token", "left_semi")
            )
            new_matches, _ = self._match_in_blocks(retry_postings, long_lists, records)
            matches = matches.unionByName(new_matches)

        final_postings = semi_join_documents(postings, unresolved.select("token"))
        final_postings = materialize(
            flag_matches(final_postings, unresolved, unresolved.columns, "probes")
        )
        tiles = deal_tiles(
            self._within_reach(final_postings, "probes"),
            "token",
            ", ".join(RECORD),
            "1",
            block_size,
        )
        candidates = materialize(
            map_groups(tiles, ["token", "tile"], self._propose_all, _PROPOSAL_LAYOUT)
        )
        return matches.unionByName(self._verified(candidates, records))

    def _within_reach(self, postings: DataFrame, probe_col: str) -> DataFrame:
        """Apply the positional filter per posting list, keeping only probes that could match and their possible targets.

        Frequent tokens come late in most prefixes, so this prunes most of a long list before it is split into tiles.
        """
        max_match_size = f"(bigint(size - position) * {100 + self.percent} DIV {self.percent} - size)"
        probe_aggs = {
            "least": "min(size)",
            "most": f"max({max_match_size})",
            "last": "max(id)",
        }
        bounds = named_columns(
            smallest="min(size)",
            **{
                key: f"{sql} FILTER (WHERE {probe_col})"
                for key, sql in probe_aggs.items()
            },
        )
        token_bounds = materialize_join_side(
            postings.groupBy("token").agg(*bounds).filter("smallest <= most")
        )
        with_bounds = skew_join(postings, token_bounds, "token").withColumn(
            probe_col, expr(f"{probe_col} AND smallest <= {max_match_size}")
        )
        filtered = with_bounds.filter(
            f"{probe_col} OR size <= most AND least <= {max_match_size} AND id <= last"
        )
        return materialize(filtered.select(postings.columns))

    def _match_in_blocks(
        self, postings: DataFrame, long_lists: DataFrame, records: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Verify each posting's earliest candidates within its block.

        Returns the matches and the postings that may have more candidates.
        """
        # Salt long posting lists into blocks, which are marked by negative tile ids.
        salted_tile = "xxhash64(token, pmod(xxhash64(token, id, version, place), n_blocks)) | shiftleft(1L, 63)"
        blocks = skew_join(postings, long_lists, "token", "left").selectExpr(
            *postings.columns, f"IF(n_blocks IS NULL, token, {salted_tile}) AS tile"
        )
        candidates = materialize(
            map_groups(blocks, ["tile"], self._propose_earliest, _PROPOSAL_LAYOUT)
        )
        matches = self._verified(candidates.filter("source_id IS NOT NULL"), records)
        return matches, candidates.filter("source_id IS NULL").select("token", *RECORD)

    def _verified(self, candidates: DataFrame, records: DataFrame) -> DataFrame:
        pairs = candidates.select(*RECORD, *SOURCE)
        if pairs.isEmpty():
            return pairs
        texts = materialize(
            semi_join_documents(
                records, pairs.select(*RECORD).union(pairs.select(*SOURCE))
            ).distinct()
        )
        text_pairs = skew_join(
            skew_join(pairs.distinct(), texts, RECORD),
            texts.toDF(*SOURCE, "other_text"),
            SOURCE,
        )
        return materialize(
            jaccard.verify_pairs(text_pairs, self.shingle_words, self.percent)
        )

    def _sketch(self, rarity: Broadcast, batches: Batches) -> KernelResults:
        for batch in split_text_batches(batches):
            sets = hash_shingles(batch["text"], self.shingle_words).distinct()
            nonempty_rows = np.flatnonzero(sets.sizes)
            sets = Ragged.of_sizes(sets.values, sets.sizes[nonempty_rows])
            tokens, sizes = sets.values, sets.sizes
            ranks = rarity.value.classes(tokens).astype(
                np.uint64
            ) << _TOKEN_BITS | tokens >> (64 - _TOKEN_BITS)
            prefix_sizes = sizes * (100 - self.percent) // 100 + 1
            bits = np.uint64(1) << (tokens & np.uint64(63))
            high = sets.reduce(np.bitwise_xor, bits * (tokens >> np.uint64(63)))
            yield columns(batch.select(RECORD).take(nonempty_rows)) | {
                "fingerprint": jaccard.fingerprints(sets),
                "size": sizes,
                "low": (sets.reduce(np.bitwise_xor, bits) ^ high).view(np.int64),
                "high": high.view(np.int64),
                "prefix": Ragged(ranks, sets.offsets)
                .sorted()
                .cut(np.arange(len(sizes)), 0, prefix_sizes)
                .to_arrow(),
            }

    def _propose_earliest(self, batches: Batches) -> KernelResults:
        """Yield each posting's earliest candidates, plus a row with a null source if it may have more."""
        for batch in batches:
            is_probe = (
                columns_to_numpy(batch, "is_asker")[0]
                if "is_asker" in batch.schema.names
                else np.ones(len(batch), bool)
            )
            ids, versions, positions_in_doc, tiles = columns_to_numpy(
                batch, *RECORD, "tile"
            )
            has_more = is_probe & (tiles < 0)
            for left, right in self._candidates(
                batch, np.flatnonzero(is_probe), np.arange(len(batch))
            ):
                order = np.lexsort(
                    (positions_in_doc[right], versions[right], ids[right], left)
                )
                left, right = left[order], right[order]
                within_limit = (
                    np.arange(len(left)) - np.searchsorted(left, left)
                    < _FIRST_PASS_CANDIDATES
                )
                has_more[left[~within_limit]] = True
                yield _build_candidate_pairs(
                    batch, left[within_limit], right[within_limit]
                )
            unresolved = batch.filter(has_more)
            yield columns(unresolved) | dict.fromkeys(SOURCE, pa.nulls(len(unresolved)))

    def _propose_all(self, batches: Batches) -> KernelResults:
        for batch in batches:
            for left, right in self._candidates(
                batch, *map(np.flatnonzero, columns_to_numpy(batch, "probes", "probed"))
            ):
                yield _build_candidate_pairs(batch, left, right)

    def _candidates(
        self, batch: pa.RecordBatch, probes: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of (probe, earlier target) pairs that share a tile and pass all filters."""
        group, ids, versions, positions_in_doc, size, position = columns_to_numpy(
            batch, "group", *RECORD, "size", "position"
        )
        low, high = (
            bits.view(np.uint64) for bits in columns_to_numpy(batch, "low", "high")
        )
        size = size.astype(np.int64)
        percent = self.percent
        # The length filter gives the minimum size of a match, and the positional filter gives the maximum.
        min_match_size = -(-size * percent // 100)
        max_match_size = np.minimum(
            (size - position) * (100 + percent) // percent - size, 2**31
        )
        sort_keys = (group << 32) + size
        targets = targets[np.argsort(sort_keys[targets])]
        starts = np.searchsorted(
            sort_keys[targets], ((group << 32) + min_match_size)[probes], "left"
        )
        ends = np.searchsorted(
            sort_keys[targets], ((group << 32) + max_match_size)[probes], "right"
        )
        for probe_indices, target_indices in iter_range_pairs(
            starts, ends, _PAIRS_AT_ONCE
        ):
            left = probes[probe_indices]
            right = targets[target_indices]
            eligible = np.flatnonzero(
                (size[left] <= max_match_size[right]) & (ids[right] <= ids[left])
            )
            left, right = left[eligible], right[eligible]
            hamming_distance = np.bitwise_count(
                low[left] ^ low[right]
            ) + np.bitwise_count(high[left] ^ high[right])
            passes_bitmap = hamming_distance.astype(np.int64) * (100 + percent) <= (
                size[left] + size[right]
            ) * (100 - percent)
            left = left[passes_bitmap]
            right = right[passes_bitmap]
            is_earlier = (ids[right] < ids[left]) | (versions[right] < versions[left])
            if self.within_documents:
                is_earlier |= (versions[right] == versions[left]) & (
                    positions_in_doc[right] < positions_in_doc[left]
                )
            yield left[is_earlier], right[is_earlier]


def _find_long_posting_lists(postings: DataFrame, block: int) -> DataFrame:
    """Return each ``token`` that has more than ``block`` postings, with the ``n_blocks`` needed to hold them."""
    return (
        postings.groupBy("token")
        .agg(*named_columns(n_blocks=f"ceil(count(*) / {block})"))
        .filter("n_blocks > 1")
    )


def _build_candidate_pairs(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict[str, pa.Array]:
    sources = batch.select(RECORD).take(right).rename_columns(SOURCE)
    return columns(batch.select(["token", *RECORD]).take(left)) | columns(sources)
