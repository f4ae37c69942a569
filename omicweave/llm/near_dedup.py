"""Near-duplicate detection by MinHash with sequential Bayesian verification (Satuluri and Parthasarathy, VLDB 2012).

Shingle sets whose signatures share an LSH band are candidate pairs. Their signatures are compared one batch of
hashes at a time, and a pair is pruned once the posterior probability that it meets the similarity threshold falls
below the configured bound. The remaining pairs are verified on their full sets, so there are no false positives.

Buckets are never exploded into all of their pairs:

1. Identical sets are deduplicated into a single node.
2. Each node is compared with the leader of each of its buckets, which connects duplicate clusters in linear time.
3. If a bucket still spans multiple components, the nodes outside its largest component are compared with all other
   nodes in the bucket, in tiles of bounded size. Tiles emit only the edges that merge components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from omicweave.functions.expressions import named_columns
from omicweave.llm import jaccard
from omicweave.llm.arrays import (
    from_binary,
    matrix_to_binary,
    mix64,
    odd_multipliers,
    slice_by_weight,
    iter_range_pairs,
)
from omicweave.llm.documents import (
    KEY,
    DOC_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    keyed_rows,
    keyed_texts,
    deduplicate_by_doc_key,
    unpack,
)
from omicweave.llm.tasks import deal_tiles
from omicweave.llm.words import hash_shingles, split_text_batches
from omicweave.operators.components import connected_components
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from omicweave.operators.keyed import first_per_key
from omicweave.session import IntSetting
from omicweave.sources.scratch import materialize

TILE_SHINGLES = IntSetting("spark.omicweave.llm.tileShingles", 500_000)

_SHINGLES_PER_SIGNATURE = 250
_PAIRS_PER_BATCH = 100_000
_SHINGLES_PER_BATCH = 500_000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that control the similarity threshold and recall.

    A pair exactly at the threshold shares no band with probability ``(1 - t ** band_hashes) ** n_bands``, which is
    3 in a million by default. ``miss_probability`` bounds the posterior probability that a pruned pair was
    similar, summed over all batches.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 42
    band_hashes: int = 6
    batch_hashes: int = 36
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and 0 < self.miss_probability < 1
            and 0 < self.n_hashes <= 1000
        ):
            raise ValueError(
                "percent must lie between 0 and 100, miss_probability below 1, and hashes within 1000"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_hashes

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the cumulative hash count after each batch to the minimum matches a pair needs to avoid pruning."""
        batch_ends = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        bound = self.miss_probability / len(batch_ends)
        return {
            n: int(np.searchsorted(posterior_above(self.percent / 100, n), bound))
            for n in batch_ends
        }

    def sketch(self, batches: Batches) -> KernelResults:
        """Add the size, fingerprint and signature of each shingle set. Signatures store one byte per min-hash."""
        multipliers = odd_multipliers(self.n_hashes).astype(np.uint32)
        for batch in split_text_batches(batches):
            sets = hash_shingles(batch["text"], self.shingle_words).distinct()
            hashes = sets.values.astype(np.uint32)
            min_hashes = np.stack(
                [sets.reduce(np.minimum, hashes * factor) for factor in multipliers],
                axis=1,
            )
            yield columns(batch) | {
                "n_shingles": sets.sizes,
                "fingerprint": jaccard.fingerprints(sets),
                "signature": matrix_to_binary(
                    mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
                ),
            }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that are never pruned. Byte collisions only make pruning less likely."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            matches += (
                signatures[left[active], start:end]
                == signatures[right[active], start:end]
            ).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return active

    def screen_pairs(self, batches: Batches) -> KernelResults:
        """Keep the rows whose ``signature`` and ``other_signature`` pair is not pruned."""
        for batch in batches:
            signatures = self._matrix(
                pa.concat_arrays([batch["signature"], batch["other_signature"]])
            )
            row_indices = np.arange(len(batch))
            yield columns(
                batch.take(
                    self.survivors(signatures, row_indices, row_indices + len(batch))
                )
            )

    def screen_tiles(self, batches: Batches) -> KernelResults:
        """Keep the tile rows that belong to at least one unpruned pair."""
        for batch in batches:
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._tile_survivors(
                batch, batch["component"].to_numpy()
            ):
                is_candidate[left] = is_candidate[right] = True
            yield columns(batch.filter(is_candidate))

    def link_tiles(self, batches: Batches) -> KernelResults:
        """Yield verified edges between components, skipping pairs already connected by earlier edges."""
        for batch in batches:
            component_ids, labels = np.unique(
                batch["component"].to_numpy(), return_inverse=True
            )
            sets = hash_shingles(batch["text"], self.shingle_words).distinct()
            sizes, edges = sets.sizes, []
            for left, right in self._tile_survivors(batch, labels):
                for chunk in slice_by_weight(
                    sizes[left] + sizes[right], _SHINGLES_PER_BATCH
                ):
                    is_disconnected = labels[left[chunk]] != labels[right[chunk]]
                    pairs = np.stack(
                        [left[chunk][is_disconnected], right[chunk][is_disconnected]]
                    )
                    for src, dst in pairs.T[
                        jaccard.are_similar(sets, *pairs, self.percent)
                    ].tolist():
                        if labels[src] != labels[dst]:
                            edges.append((labels[src], labels[dst]))
                            labels[labels == labels[src]] = labels[dst]
            yield dict(
                zip(
                    ["src", "dst"],
                    component_ids[np.array(edges, np.int64).reshape(-1, 2).T],
                )
            )

    def _tile_survivors(
        self, batch: pa.RecordBatch, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unpruned row pairs with different labels. Each pair is emitted only for its first shared band."""
        group, band, node, is_probe, is_target, is_minor = columns_to_numpy(
            batch, "group", "band", "node", "probes", "probed", "is_minor"
        )
        signatures = self._matrix(batch["signature"])
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(is_target)
        tile_ranges = (
            np.searchsorted(group[targets], group[probes], side)
            for side in ("left", "right")
        )
        for probe_indices, target_indices in iter_range_pairs(
            *tile_ranges, _PAIRS_PER_BATCH
        ):
            left = probes[probe_indices]
            right = targets[target_indices]
            should_compare = (labels[left] != labels[right]) & (
                ~is_minor[right] | (node[right] < node[left])
            )
            left = left[should_compare]
            right = right[should_compare]
            unpruned = self.survivors(signatures, left, right)
            left, right = left[unpruned], right[unpruned]
            band_matches = (
                (signatures[left] == signatures[right])
                .reshape(-1, self.n_bands, self.band_hashes)
                .all(axis=2)
            )
            is_first_band = band_matches.argmax(axis=1) == band[left]
            yield left[is_first_band], right[is_first_band]

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return from_binary(signatures).values.reshape(-1, self.n_hashes)


def posterior_above(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior probability that the similarity is at least ``threshold``, for each match count.

    With a uniform prior the posterior is a beta distribution, whose upper tail equals a binomial lower tail.
    """
    n = n_compared + 1
    return np.cumsum(
        [math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(n)]
    )


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``component_size`` for every input row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Near duplicates are grouped into connected components.
    Each component is identified by its smallest ``doc_id``, and that document is kept. Null ids sort last, so
    ``component_id`` is null only if the component has no other ids. A null or blank text matches nothing and is kept.

    Duplicate rows get the same result, other columns are ignored, and empty input returns no rows. Long texts are
    compared in full, and each needs about 40 times its size in worker memory.
    """
    return _find_duplicate_components(docs, method).selectExpr(
        f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
        "n_shingles",
        f"nullif(winner.id, {NULL_ID_SENTINEL}) AS component_id",
        "kept",
        "component_size",
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, with all columns unchanged."""
    duplicate_keys = materialize_join_side(
        _find_duplicate_components(docs, method)
        .filter("NOT kept")
        .select(*KEY)
        .distinct()
    )
    return unpack(
        skew_join(
            deduplicate_by_doc_key(keyed_rows(docs)), duplicate_keys, KEY, "left_anti"
        )
    )


def _find_duplicate_components(docs: DataFrame, method: MinHash) -> DataFrame:
    texts = keyed_texts(docs)
    schema = (
        f"{DOC_KEY_SCHEMA}, n_shingles BIGINT, fingerprint BINARY, signature BINARY"
    )
    sketches = materialize(
        map_batches(texts, method.sketch, schema).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    nodes = materialize(
        first_per_key(sketches.filter("n_shingles > 0"), ["fingerprint"], "node")
    )
    followers = _assign_bucket_leaders(nodes, method)
    leader_components = materialize_join_side(
        connected_components(_build_leader_edges(followers, nodes, texts, method))
    )
    tile_components = connected_components(
        _build_tile_edges(
            _with_component_ids(followers, leader_components), nodes, texts, method
        )
    )

    labelled = _with_component_ids(
        nodes.select("node", "fingerprint"), leader_components
    ).selectExpr("component AS node", "fingerprint")
    labelled = _with_component_ids(labelled, tile_components).drop("node")
    members = materialize(
        skew_join(sketches.drop("signature", "node"), labelled, "fingerprint", "left")
    )
    canonical_docs = members.groupBy("component").agg(
        *named_columns(winner="min(struct(id, version))", component_size="count(*)")
    )
    return skew_join(
        members, canonical_docs.filter("component_size > 1"), "component", "left"
    ).selectExpr(
        *KEY,
        "n_shingles",
        "coalesce(winner, struct(id, version)) AS winner",
        "coalesce(winner = struct(id, version), true) AS kept",
        "coalesce(component_size, 1) AS component_size",
    )


def _assign_bucket_leaders(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return a row per non-leader ``node`` in each ``bucket``, with the ``band`` and the bucket's ``leader``."""
    width = method.band_hashes
    postings = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {method.n_bands - 1})) AS band"
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
    )
    buckets = postings.groupBy("bucket").agg(
        *named_columns(leader="min(node)", n_nodes="count(*)")
    )
    shared_buckets = materialize_join_side(
        buckets.filter("n_nodes > 1").drop("n_nodes")
    )
    return materialize(
        skew_join(postings, shared_buckets, "bucket").filter("node != leader")
    )


def _build_leader_edges(
    followers: DataFrame, nodes: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    pairs = _join_pair_values(
        followers.selectExpr("node AS src", "leader AS dst").distinct(),
        nodes,
        "signature",
    )
    candidates = materialize(
        map_batches(pairs, method.screen_pairs, "src BIGINT, dst BIGINT")
    )
    node_texts = materialize(
        _lookup_node_texts(
            candidates.selectExpr("explode(array(src, dst)) AS node"), nodes, texts
        )
    )
    return jaccard.verify_pairs(
        _join_pair_values(candidates, node_texts, "text"),
        method.shingle_words,
        method.percent,
    )


def _build_tile_edges(
    followers: DataFrame, nodes: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    node_counts = followers.groupBy("bucket", "component").agg(
        *named_columns(n_nodes="count(*)")
    )
    buckets = node_counts.groupBy("bucket").agg(
        *named_columns(major="max(struct(n_nodes, component)).component", n="count(*)")
    )
    mixed_bucket_nodes = skew_join(
        followers, buckets.filter("n > 1"), "bucket"
    ).selectExpr(
        "bucket",
        "band",
        "node",
        "component",
        "component != major AS is_minor",
        "component != major AS probes",
    )
    with_signatures = materialize(
        skew_join(
            mixed_bucket_nodes, nodes.select("node", "n_shingles", "signature"), "node"
        )
    )
    weight_expr = f"n_shingles + {_SHINGLES_PER_SIGNATURE}"
    tiles = deal_tiles(
        with_signatures,
        "bucket",
        "node",
        weight_expr,
        TILE_SHINGLES.get(nodes.sparkSession),
    )
    candidates = materialize(
        map_groups(tiles, ["bucket", "tile"], method.screen_tiles, tiles.schema.toDDL())
    )
    if candidates.isEmpty():
        return candidates.selectExpr("node AS src", "node AS dst")
    with_texts = skew_join(
        candidates, _lookup_node_texts(candidates.select("node"), nodes, texts), "node"
    )
    return map_groups(
        with_texts, ["bucket", "tile"], method.link_tiles, "src BIGINT, dst BIGINT"
    )


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. A node without edges forms its own component."""
    return skew_join(df, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    values = nodes.select("node", column)
    return skew_join(
        skew_join(pairs, values.toDF("src", column), "src"),
        values.toDF("dst", f"other_{column}"),
        "dst",
    )


def _lookup_node_texts(
    node_ids: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    keys = materialize_join_side(
        nodes.join(node_ids.distinct(), "node", "left_semi").select("node", *KEY)
    )
    return skew_join(texts, keys, KEY).select("node", "text").distinct()
