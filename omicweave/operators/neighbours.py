"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index of k-means cells.

Vectors are unit-length and block-sparse: each row has an ``item``, its zero-based block indices in ``blocks``, and
their concatenated ``values``. Cells are fitted with spherical k-means on a bounded sample. Every item is assigned to
its nearest cell and probes several cells, where its exact similarity to each member is computed.

The number of probes is tuned empirically. Trial queries are compared with all rows by brute force, and the smallest
probe count that reaches the target recall is used.

The cells are range-partitioned into a few shards that each fit in one task. A query is shuffled to a shard once,
however many of that shard's cells it probes, and only its top-k neighbours in the whole shard are returned.
"""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit, xxhash64

from omicweave.functions.expressions import named_columns
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    columns,
    map_batches,
    columns_to_numpy,
)
from omicweave.session import IntSetting
from omicweave.sources.records import from_records
from omicweave.sources.scratch import materialize, materialize_observed

logger = logging.getLogger(__name__)

TILE_VECTORS = IntSetting("spark.omicweave.tileVectors", 1_000)
SHARD_BYTES = IntSetting("spark.omicweave.vectorShardBytes", 64 * 1024 * 1024)

_MIN_SHARDS = 6
_MAX_CELLS = 2_048
_CELLS_PER_SQRT_ROW = 6
_KMEANS_ITERATIONS = 8
_ROUTING_BLOCKS = 64
_ROWS_PER_CHUNK = 2_000
_PAIRS_PER_CHUNK = 1 << 16
# Dense matrix multiplication is faster for a block shared by at least 1 in this many row pairs.
_DENSE_SPEEDUP = 128
_MAX_DENSE_BLOCKS = 256
_VECTOR_BYTES_EXPR = "octet_length(item) + 8L * (size(blocks) + size(values))"
_PAIR_SCHEMA = (
    "item STRING, partner STRING, similarity DOUBLE, n_shared BIGINT, cell INT"
)


@dataclass(frozen=True)
class NeighbourSearch:
    """Parameters for finding each item's ``n_partners`` most similar other items that reach ``min_similarity``.

    Centroids are fitted on at most ``max_sample_rows`` items. The probe count is tuned so that ``n_trials`` trial
    queries reach the target ``recall``.
    """

    n_partners: int = 10
    min_similarity: float = 0.3
    recall: float = 0.97
    max_sample_rows: int = 20_000
    n_trials: int = 400

    def best(self, pairs: DataFrame) -> DataFrame:
        """Return the ``n_partners`` most similar neighbours of each item."""
        row_number = expr(
            "row_number() OVER (PARTITION BY item ORDER BY similarity DESC, partner)"
        )
        return (
            pairs.withColumn("place", row_number)
            .filter(f"place <= {self.n_partners}")
            .drop("place")
        )

    def compare(
        self,
        queries: pa.RecordBatch,
        candidates: pa.RecordBatch,
        tiles: Iterable[tuple[np.ndarray, range]] | None = None,
    ) -> dict[str, object]:
        """Return the top-k neighbours of each query among the candidates.

        Each of the ``tiles`` pairs query row indices with a range of candidates. By default all pairs are compared.
        """
        shape = len(queries), self.n_partners
        top_scores = np.full(shape, -np.inf)
        top_indices = np.zeros(shape, np.int64)
        n_shared = np.zeros(shape, np.int64)
        self_indices = (
            pc.index_in(queries["item"], candidates["item"]).fill_null(-1).to_numpy()
        )
        for rows, span in (
            [(np.arange(len(queries)), range(len(candidates)))]
            if tiles is None
            else tiles
        ):
            similarity, tile_n_shared = _pairwise_dot_products(
                queries.take(rows), candidates[span.start : span.stop]
            )
            self_matches = np.flatnonzero(
                (self_indices[rows] >= span.start) & (self_indices[rows] < span.stop)
            )
            similarity[self_matches, self_indices[rows[self_matches]] - span.start] = (
                -np.inf
            )
            can_improve = similarity.max(axis=1) >= np.maximum(
                top_scores[rows].min(axis=1), self.min_similarity
            )
            rows = rows[can_improve]
            similarity = similarity[can_improve]
            top_k = np.argpartition(
                -np.hstack([top_scores[rows], similarity]), self.n_partners - 1
            )[:, : self.n_partners]
            tile_indices = np.broadcast_to(
                np.arange(span.start, span.stop), similarity.shape
            )
            for current, new in (
                (top_scores, similarity),
                (top_indices, tile_indices),
                (n_shared, tile_n_shared[can_improve]),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), top_k, 1
                )
        pairs = np.nonzero(top_scores >= self.min_similarity)
        return {
            "item": queries["item"].take(pairs[0]),
            "partner": candidates["item"].take(top_indices[pairs]),
            "cell": candidates["cell"].take(top_indices[pairs]),
            "similarity": top_scores[pairs],
            "n_shared": n_shared[pairs],
        }


def nearest_neighbours(
    vectors: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Find each ``item``'s approximate nearest neighbours: ``partner``, exact ``similarity``, ``n_shared`` blocks."""
    spark = vectors.sparkSession
    vectors, metrics = materialize_observed(
        vectors, n_rows="count(*)", last_block="max(array_max(blocks))"
    )
    if not metrics["n_rows"]:
        return from_records(spark, [], _PAIR_SCHEMA).drop("cell")
    sample_df = vectors.orderBy(xxhash64("item")).limit(
        search.max_sample_rows + search.n_trials
    )
    (sample,) = sample_df.toArrow().combine_chunks().to_batches()
    points = _to_routing_vectors(
        sample[: search.max_sample_rows],
        min(metrics["last_block"] + 1, _ROUTING_BLOCKS),
    )
    n_cells = min(
        _CELLS_PER_SQRT_ROW * math.isqrt(metrics["n_rows"]), _MAX_CELLS, len(points)
    )
    centroids = spark.sparkContext.broadcast(_fit_centroids(points, n_cells))

    n_probes = _estimate_n_probes(
        vectors, sample[-search.n_trials :], centroids, search
    )
    logger.info(
        "Each of %d items probes %d of %d cells", metrics["n_rows"], n_probes, n_cells
    )
    indexed = materialize(
        map_batches(
            vectors,
            partial(_assign_cells, centroids),
            f"{vectors.schema.toDDL()}, cell INT",
        )
    )
    search_kernel = partial(_search_shard, search, TILE_VECTORS.get(spark))
    candidate_pairs = map_batches(
        _partition_into_shards(indexed, centroids, n_probes),
        search_kernel,
        _PAIR_SCHEMA,
    )
    return search.best(candidate_pairs.drop("cell"))


def _estimate_n_probes(
    vectors: DataFrame,
    queries: pa.RecordBatch,
    centroids: Broadcast,
    search: NeighbourSearch,
) -> int:
    queries_bc = vectors.sparkSession.sparkContext.broadcast(
        pa.concat_batches([queries])
    )
    ground_truth = search.best(
        map_batches(
            vectors,
            partial(_brute_force_search, search, queries_bc, centroids),
            _PAIR_SCHEMA,
        )
    ).collect()
    cell_ranks = dict(
        zip(
            queries["item"].to_pylist(),
            np.argsort(_rank_cells(queries, centroids.value)),
        )
    )
    probes_needed = sorted(
        cell_ranks[pair.item][pair.cell] + 1 for pair in ground_truth
    )
    # With too few neighbours for a reliable quantile, probe enough cells to find them all, plus a safety margin.
    if len(probes_needed) < search.n_trials:
        return min(
            max(
                2 * int(max(probes_needed, default=0)), math.isqrt(len(centroids.value))
            ),
            len(centroids.value),
        )
    return int(probes_needed[math.ceil(search.recall * len(probes_needed)) - 1])


def _partition_into_shards(
    indexed: DataFrame, centroids: Broadcast, n_probes: int
) -> DataFrame:
    """Repartition so that each task reads one shard's candidates, then queries with a bitmask of cells to ``probe``.

    A large cell spans several shards. If there are more cores than shards, each shard is replicated and its queries
    are distributed across the replicas. Bit positions are relative to the shard's ``first_cell``.
    """
    spark = indexed.sparkSession
    cell_bytes = dict(
        indexed.groupBy("cell").agg(F.sum(expr(_VECTOR_BYTES_EXPR))).collect()
    )
    cell_offsets = np.cumsum(
        [0, *(cell_bytes.get(cell, 0) for cell in range(len(centroids.value)))]
    )
    shard_bytes = min(SHARD_BYTES.get(spark), math.ceil(cell_offsets[-1] / _MIN_SHARDS))
    shard_offsets = np.append(
        np.arange(0, cell_offsets[-1], shard_bytes), cell_offsets[-1]
    )
    spans = list(
        map(
            slice,
            np.searchsorted(cell_offsets, shard_offsets[:-1], "right") - 1,
            np.searchsorted(cell_offsets, shard_offsets[1:]),
        )
    )
    n_replicas = math.ceil(spark.sparkContext.defaultParallelism / len(spans))

    offset_expr = "edges[cell] + pmod(xxhash64(item), edges[cell + 1] - edges[cell])"
    candidates = indexed.withColumn("edges", lit(cell_offsets)).selectExpr(
        "* EXCEPT (edges)",
        f"({offset_expr}) DIV {shard_bytes} AS shard",
        f"explode(sequence(0, {n_replicas - 1})) AS copy",
    )
    query_schema = f"{indexed.drop('cell').schema.toDDL()}, shard BIGINT, first_cell INT, probe BINARY"
    queries = map_batches(
        indexed,
        partial(_route_queries_to_shards, centroids, n_probes, spans),
        query_schema,
    )
    queries = queries.withColumn("copy", expr(f"pmod(hash(item), {n_replicas})"))
    combined = candidates.unionByName(queries, allowMissingColumns=True)
    partitioned = combined.repartitionById(
        len(spans) * n_replicas, expr(f"int(shard * {n_replicas} + copy)")
    )
    return partitioned.drop("shard", "copy").sortWithinPartitions(
        asc_nulls_last("cell")
    )


def _assign_cells(centroids: Broadcast, batches: Batches) -> KernelResults:
    for batch in _chunk_batches(batches):
        yield columns(batch) | {"cell": _find_nearest_cell(batch, centroids.value)}


def _route_queries_to_shards(
    centroids: Broadcast, n_probes: int, spans: list[slice], batches: Batches
) -> KernelResults:
    for batch in _chunk_batches(batches):
        probe_mask = np.zeros((len(batch), len(centroids.value)), bool)
        np.put_along_axis(
            probe_mask, _rank_cells(batch, centroids.value)[:, :n_probes], True, 1
        )
        for shard, span in enumerate(spans):
            rows = np.flatnonzero(probe_mask[:, span].any(axis=1))
            yield columns(batch.take(rows)) | {
                "shard": np.full(len(rows), shard),
                "first_cell": np.full(len(rows), span.start),
                "probe": [
                    bits.tobytes()
                    for bits in np.packbits(probe_mask[rows, span], axis=1)
                ],
            }


def _brute_force_search(
    search: NeighbourSearch, queries: Broadcast, centroids: Broadcast, batches: Batches
) -> KernelResults:
    for batch in _chunk_batches(batches):
        yield search.compare(
            queries.value,
            batch.append_column("cell", _find_nearest_cell(batch, centroids.value)),
        )


def _search_shard(
    search: NeighbourSearch, tile_size: int, batches: Batches
) -> KernelResults:
    """Buffer the shard's candidates, which arrive first and sorted by cell, then stream the queries against them."""
    candidate_batches, pending_queries = [], []
    for batch in batches:
        n_candidates = batch["probe"].null_count
        candidate_batches.append(batch[:n_candidates])
        if n_candidates < len(batch):
            pending_queries.append(batch[n_candidates:])
            break
    if not pending_queries:
        return
    candidates = pa.concat_batches(candidate_batches)
    cells, starts = np.unique(*columns_to_numpy(candidates, "cell"), return_index=True)
    spans = [range(*bounds) for bounds in pairwise([*starts, len(candidates)])]

    def chunk_rows(rows: np.ndarray | range) -> list:
        return [
            rows[start : start + tile_size] for start in range(0, len(rows), tile_size)
        ]

    for queries in chain(pending_queries, batches):
        bits = np.frombuffer(b"".join(queries["probe"].to_pylist()), np.uint8).reshape(
            len(queries), -1
        )
        probe_masks = np.unpackbits(bits, axis=1).T[
            cells - queries["first_cell"][0].as_py()
        ]
        tiles = (
            product(chunk_rows(np.flatnonzero(mask)), chunk_rows(span))
            for mask, span in zip(probe_masks, spans)
        )
        yield search.compare(
            queries.select(["item", "blocks", "values"]),
            candidates,
            chain.from_iterable(tiles),
        )


def _chunk_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _ROWS_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_CHUNK)
    )


def _flatten_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, block index and values of every block."""
    blocks = batch["blocks"].flatten().to_numpy()
    rows = np.repeat(np.arange(len(batch)), batch["blocks"].value_lengths())
    return rows, blocks, batch["values"].flatten().to_numpy().reshape(len(blocks), -1)


def _pairwise_dot_products(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dot product and the number of shared blocks for every pair of left and right rows.

    Blocks shared by many rows use dense matrix multiplication; the rest are accumulated pair by pair.
    """
    (left_rows, left_blocks, left_values), (right_rows, right_blocks, right_values) = (
        _flatten_blocks(left),
        _flatten_blocks(right),
    )
    n_blocks = max(left_blocks.max(), right_blocks.max()) + 1
    left_counts, right_counts = (
        np.bincount(side, minlength=n_blocks) for side in (left_blocks, right_blocks)
    )
    dense_blocks = np.flatnonzero(
        left_counts * right_counts * _DENSE_SPEEDUP >= len(left) * len(right)
    )
    dense_blocks = dense_blocks[
        np.argsort(
            -left_counts[dense_blocks] * right_counts[dense_blocks], kind="stable"
        )[:_MAX_DENSE_BLOCKS]
    ]
    slots = np.full(n_blocks, -1)
    slots[dense_blocks] = np.arange(len(dense_blocks))
    left_dense = _to_dense(
        (len(left), len(dense_blocks)), left_rows, slots[left_blocks], left_values
    )
    right_dense = _to_dense(
        (len(right), len(dense_blocks)), right_rows, slots[right_blocks], right_values
    )
    products, n_shared = (a @ b.T for a, b in zip(left_dense, right_dense))

    right_order = np.argsort(right_blocks, kind="stable")
    right_offsets = np.cumsum(right_counts) - right_counts
    n_pairs = np.where(slots[left_blocks] < 0, right_counts[left_blocks], 0)
    pair_ends = np.cumsum(n_pairs)
    for start in range(0, pair_ends[-1], _PAIRS_PER_CHUNK):
        pairs = np.arange(start, min(start + _PAIRS_PER_CHUNK, pair_ends[-1]))
        left_idx = np.searchsorted(pair_ends, pairs, "right")
        right_idx = right_order[
            right_offsets[left_blocks[left_idx]]
            + pairs
            - pair_ends[left_idx]
            + n_pairs[left_idx]
        ]
        flat_idx = left_rows[left_idx] * len(right) + right_rows[right_idx]
        np.add.at(
            products.reshape(-1),
            flat_idx,
            np.einsum("ij,ij->i", left_values[left_idx], right_values[right_idx]),
        )
        np.add.at(n_shared.reshape(-1), flat_idx, np.float32(1))
    return products, n_shared


def _to_dense(
    shape: tuple[int, int], rows: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense value matrix and a 0/1 block indicator matrix, skipping blocks whose slot is negative."""
    matrix = np.zeros((*shape, values.shape[1]))
    indicator = np.zeros(shape, np.float32)
    mask = slots >= 0
    matrix[rows[mask], slots[mask]], indicator[rows[mask], slots[mask]] = (
        values[mask],
        1,
    )
    return matrix.reshape(shape[0], -1), indicator


def _to_routing_vectors(batch: pa.RecordBatch, n_blocks: int) -> np.ndarray:
    """Build the dense vectors used for cell assignment. Block indices wrap modulo ``n_blocks`` to bound their size."""
    rows, blocks, values = _flatten_blocks(batch)
    dense = np.zeros((len(batch), n_blocks, values.shape[1]), np.float32)
    np.add.at(dense, (rows, blocks % n_blocks), values)
    return dense


def _fit_centroids(points: np.ndarray, n_cells: int) -> np.ndarray:
    centroids = points[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(points, 1 + len(points) // _ROWS_PER_CHUNK):
            np.add.at(
                sums, _centroid_similarities(chunk, centroids).argmax(axis=1), chunk
            )
        norms = np.linalg.norm(sums, axis=(1, 2), keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _centroid_similarities(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), -1) @ centroids.reshape(len(centroids), -1).T


def _find_nearest_cell(batch: pa.RecordBatch, centroids: np.ndarray) -> pa.Array:
    """Return the index of the nearest cell for each row."""
    return pa.array(
        _centroid_similarities(
            _to_routing_vectors(batch, centroids.shape[1]), centroids
        ).argmax(axis=1),
        pa.int32(),
    )


def _rank_cells(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    """Return all cell indices for each row, nearest first."""
    return np.argsort(
        -_centroid_similarities(
            _to_routing_vectors(batch, centroids.shape[1]), centroids
        ),
        kind="stable",
    ).astype(np.int32)
