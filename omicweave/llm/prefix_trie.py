"""Prefix trie over conversations, used to measure the savings from prefix caching or tree-structured batching.

Each conversation is a path of turn ids. Once sorted, a node's members are adjacent, so no explicit trie is built:

1. The paths are range-partitioned into shards. Each shard also receives the last path of the previous shard.
2. Each shard sorts its padded matrix of turn ids. A new node starts wherever a row differs from the previous row in
   that column or any earlier one. One ``reduceat`` per metric then aggregates the nodes at all depths.
3. Every metric is a sum or a minimum over rows, so boundary nodes can be merged with an aggregation. These are the
   nodes on a shard's first and last path, the only ones that can span shards. This also handles skew from a prefix
   that most conversations share.
"""

import hashlib
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import Ragged, from_binary, concat_ranges
from omicweave.llm.documents import NULL_ID_SENTINEL
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.kernels import (
    Batches,
    KernelResults,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from omicweave.operators.reshape import union_all
from omicweave.session import SHUFFLE_PARTITIONS, IntSetting
from omicweave.sources.scratch import materialize, materialize_observed

SHARD_TURNS = IntSetting("spark.omicweave.llm.shardTurns", 200_000)

_DIGEST_BYTES = 16
_INITIAL_SORT_WIDTH = 16
_PADDING = -1
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NODE_SCHEMA = (
    f"id BIGINT, depth BIGINT, parent_id BIGINT, {' BIGINT, '.join(_SUM_COLUMNS)} BIGINT, ending ARRAY<BIGINT>,"
    " seam BINARY, parent_seam BINARY"
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns, keyed by ``depth`` and the minimum member ``conv_id``.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children`` and two subtree metrics:
    ``n_leaves``, the leaf count, and ``saved_bytes``, the UTF-8 bytes of text saved by storing each node only once.

    ``endings`` lists the conversations that end at each node, as ascending ``conv_ids``. A long list is split across
    ``n_parts`` rows that cover disjoint ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` can supply additional ids that have no turns.

    Turns are compared by a 128-bit truncated SHA-256 of role and text; a null role or text is treated as empty. They
    are ordered by ``turn`` (nulls first, ties broken by digest), and duplicate rows count as separate turns. Rows with
    a null ``conv_id`` form one conversation, which sorts last. Texts are hashed before the shuffle, so a conversation
    takes 20 bytes per turn regardless of text length. Other columns are ignored. Empty input produces no nodes, not
    even a root.
    """
    shards = _shard_paths(_build_paths(turns, conversations))
    shard_nodes = materialize(
        map_groups(shards, ["shard"], _build_shard_nodes, _NODE_SCHEMA)
    )
    interior = shard_nodes.filter("seam IS NULL")
    boundary = shard_nodes.filter("seam IS NOT NULL")
    sum_exprs = {name: f"sum({name})" for name in _SUM_COLUMNS}
    merged = materialize_join_side(
        boundary.groupBy("seam", "parent_seam", "depth").agg(
            *named_columns(
                id="min(id)", n_parts="count_if(size(ending) > 0)", **sum_exprs
            )
        )
    )

    all_nodes = union_all([interior, merged]).select(
        "id", "depth", "parent_id", "parent_seam", *_SUM_COLUMNS
    )
    parents = merged.selectExpr("seam AS parent_seam", "id AS parent_id")
    nodes = all_nodes.filter("parent_seam IS NULL").unionByName(
        skew_join(all_nodes.drop("parent_id"), parents, "parent_seam")
    )
    boundary_endings = skew_join(
        boundary.select("seam", "ending"), merged, "seam"
    ).select("id", "depth", "ending", "n_parts")
    endings = interior.selectExpr("id", "depth", "ending", "1L AS n_parts").unionByName(
        boundary_endings
    )
    key_exprs = [f"nullif(id, {NULL_ID_SENTINEL}) AS conv_id", "depth"]
    return PrefixTrie(
        nodes.selectExpr(
            *key_exprs,
            f"nullif(parent_id, {NULL_ID_SENTINEL}) AS parent_conv_id",
            *_SUM_COLUMNS,
        ),
        endings.filter("size(ending) > 0").selectExpr(
            *key_exprs,
            f"transform(ending, id -> IF(id = {NULL_ID_SENTINEL}, NULL, id)) AS conv_ids",
            "n_parts",
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hex SHA-256 of the comma-joined, non-null ids ending at each node.

    Multi-part lists are hashed incrementally, so they are never held in memory in full.
    """
    key_expr = "struct(conv_id, depth) AS node"
    id_lists = trie.endings.selectExpr(
        key_expr, "n_parts", "conv_ids[0] AS first", "array_join(conv_ids, ',') AS ids"
    )
    parts = (
        id_lists.filter("n_parts > 1 AND first IS NOT NULL")
        .repartition("node")
        .sortWithinPartitions("node", "first")
    )
    digests = (
        id_lists.filter("n_parts = 1")
        .selectExpr("node", "sha2(ids, 256) AS digest")
        .unionByName(
            map_batches(
                parts,
                _hash_id_parts,
                "node STRUCT<conv_id: BIGINT, depth: BIGINT>, digest STRING",
            )
        )
    )
    joined = trie.nodes.selectExpr("*", key_expr).join(digests, "node", "left")
    return joined.selectExpr(
        *trie.nodes.columns, "coalesce(digest, sha2('', 256)) AS ends_sha256"
    )


def sort_paths(paths: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the paths and each sorted path's longest common prefix (LCP) with the previous one.

    To keep one long path from widening the matrix for all rows, the leading columns are sorted first. Only rows that
    are still tied go on to the next pass, which doubles the number of columns compared so far. This keeps the padding
    from exceeding the actual turns.
    """
    n_rows = len(paths.sizes)
    order = np.arange(n_rows)
    lcp_lengths = np.zeros(n_rows, np.int64)
    positions = np.arange(n_rows)
    node_ids = np.zeros(n_rows, np.int64)
    columns = np.arange(_INITIAL_SORT_WIDTH)
    while len(positions):
        rows = order[positions]
        matrix = np.full((len(rows), 1 + len(columns)), _PADDING)
        is_turn = columns < paths.sizes[rows, None]
        matrix[:, 0], matrix[:, 1:][is_turn] = (
            node_ids,
            paths.values[(paths.offsets[rows, None] + columns)[is_turn]],
        )
        sort_indices = np.lexsort(matrix.T[::-1])
        order[positions], matrix = rows[sort_indices], matrix[sort_indices]

        is_node_start = np.ones(matrix.shape, bool)
        is_node_start[1:] = np.logical_or.accumulate(
            (matrix[1:] != matrix[:-1]) | (matrix[1:] == _PADDING), axis=1
        )
        lcp_lengths[positions] += np.count_nonzero(~is_node_start[:, 1:], axis=1)
        is_group_start = is_node_start[:, -1]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        node_ids = np.cumsum(is_group_start)[is_tied]
        columns = np.arange(columns[-1] + 1)
        columns += len(columns)
    return order, lcp_lengths


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation: ``id``, the concatenated turn digests as ``path``, and the text ``sizes``."""
    id_expr = f"coalesce(bigint(conv_id), {NULL_ID_SENTINEL}) AS id"
    role = "coalesce(string(role), '')"
    text = "coalesce(string(text), '')"
    digest = f"left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), {2 * _DIGEST_BYTES})"
    steps = turns.selectExpr(
        id_expr,
        f"struct(turn, {digest} AS digest, octet_length({text}) AS size) AS step",
    )
    if conversations is not None:
        steps = union_all([steps, conversations.selectExpr(id_expr)])
    grouped = steps.groupBy("id").agg(
        *named_columns(steps="sort_array(collect_list(step))")
    )
    return grouped.selectExpr(
        "id", "unhex(array_join(steps.digest, '')) AS path", "steps.size AS sizes"
    )


def _shard_paths(paths: DataFrame) -> DataFrame:
    """Assign each path a ``shard``, and add a row per shard (``own`` = false) with the previous shard's last path."""
    spark = paths.sparkSession
    paths, metrics = materialize_observed(
        paths, n_cells="coalesce(sum(size(sizes) + 1), 0)"
    )
    n_shards = max(
        metrics["n_cells"] // SHARD_TURNS.get(spark), SHUFFLE_PARTITIONS.get(spark)
    )
    # Include the id in the partition key so that even a group of identical conversations can be split.
    sharded = materialize(
        paths.repartitionByRange(n_shards, "path", "id").withColumn(
            "shard", spark_partition_id()
        )
    )
    last_paths = sharded.groupBy("shard").agg(*named_columns(path="max(path)"))
    previous_paths = last_paths.selectExpr(
        "0L AS id", "lag(path) OVER (ORDER BY shard) AS path", "shard", "false AS own"
    )
    return union_all([sharded.withColumn("own", lit(True)), previous_paths])


def _build_shard_nodes(batches: Batches) -> KernelResults:
    for batch in batches:
        group, is_own, ids = columns_to_numpy(batch, "group", "own", "id")
        batch = batch.take(np.lexsort((ids, is_own, group)))
        for start, end in pairwise(np.searchsorted(group, np.arange(group[-1] + 2))):
            shard = batch[start:end]
            digests = from_binary(shard["path"])
            turn_ids = np.unique(
                digests.values.view(f"S{_DIGEST_BYTES}"), return_inverse=True
            )[1]
            paths = Ragged(turn_ids, digests.offsets // _DIGEST_BYTES)
            order, lcp_lengths = sort_paths(paths)
            # A row adds a leaf unless it equals or extends the previous row. The first row overall has no predecessor.
            adds_leaf = lcp_lengths[1:] < paths.sizes[order[:-1]]
            adds_leaf[0] |= not shard["path"][0].is_valid
            yield _nodes(shard.take(order[1:]), lcp_lengths[1:], adds_leaf)


def _nodes(
    shard: pa.RecordBatch, lcp_lengths: np.ndarray, adds_leaf: np.ndarray
) -> dict[str, object]:
    """Compute per-node partial aggregates from a shard's sorted rows. A cell is one row at one zero-based depth."""
    sizes = Ragged.from_arrow(shard["sizes"])
    ids = shard["id"].to_numpy()
    cells = Ragged.of_sizes(
        np.insert(sizes.values.astype(np.int64), sizes.offsets[:-1], 0), sizes.sizes + 1
    )
    byte_offsets = np.append(0, np.cumsum(cells.values))
    depth_order = np.argsort(concat_ranges(0, cells.sizes), kind="stable")
    rows = cells.owners()[depth_order]
    depths = depth_order - cells.offsets[rows]
    n_turns = sizes.sizes[rows]
    cell_lcp = lcp_lengths[rows]

    is_node_start = (cell_lcp < depths) | (rows == 0)
    starts = np.flatnonzero(is_node_start)
    node_indices = np.cumsum(is_node_start) - 1
    cell_to_node = np.empty_like(node_indices)
    cell_to_node[depth_order] = node_indices
    cell_metrics = {
        "n_convs": np.ones(len(rows), bool),
        "n_children": (n_turns > depths) & (cell_lcp <= depths),
        "n_leaves": (cell_lcp < depths) | adds_leaf[rows],
        "saved_bytes": np.maximum(
            byte_offsets[cells.offsets[rows] + cell_lcp + 1]
            - byte_offsets[depth_order],
            0,
        ),
    }

    boundary_keys = np.full(len(starts), None)
    for row in (0, len(shard) - 1):
        boundary_keys[cell_to_node[cells.offsets[row] : cells.offsets[row + 1]]] = (
            _prefix_digests(shard["path"][row].as_py())
        )
    parents = pa.array(cell_to_node[depth_order[starts] - 1], mask=depths[starts] == 0)
    min_ids = pa.array(np.minimum.reduceat(ids[rows], starts))
    boundary_keys = pa.array(boundary_keys, pa.binary())
    is_terminal = n_turns == depths
    return {
        name: np.add.reduceat(values, starts, dtype=np.int64)
        for name, values in cell_metrics.items()
    } | {
        "id": min_ids,
        "depth": depths[starts],
        "parent_id": min_ids.take(parents),
        "ending": Ragged.of_owners(
            ids[rows[is_terminal]], node_indices[is_terminal], len(starts)
        ).to_arrow(),
        "seam": boundary_keys,
        "parent_seam": boundary_keys.take(parents),
    }


def _prefix_digests(path: bytes) -> np.ndarray:
    """Hash every prefix of a path, starting at the root, to get node keys that are consistent across shards."""
    hasher = xxhash.xxh3_128()
    digests = [hasher.digest()]
    for start in range(0, len(path), _DIGEST_BYTES):
        hasher.update(path[start : start + _DIGEST_BYTES])
        digests.append(hasher.digest())
    return np.array(digests, object)


def _hash_id_parts(batches: Batches) -> KernelResults:
    rows = chain.from_iterable(
        zip(batch["node"].to_pylist(), batch["ids"]) for batch in batches
    )
    for node, parts in groupby(rows, itemgetter(0)):
        hasher = hashlib.sha256()
        for part_index, (_, ids) in enumerate(parts):
            hasher.update(b"," if part_index else b"")
            hasher.update(ids.as_buffer())
        yield {"node": [node], "digest": [hasher.hexdigest()]}
