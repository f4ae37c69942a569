"""Size-bounded sharding with extendible hashing (Fagin et al., TODS 1979), using only DataFrame operations.

A bucket holds the documents whose hash starts with the bucket's prefix. Starting from the empty prefix, a bucket is
split on the next bit only if it exceeds the byte limit. As a corpus grows, only the shards that overflow change.

A bucket's id is its prefix with a leading 1 bit: bucket 1 is the root, and bucket ``b`` splits into ``2b`` and
``2b + 1``. The directory maps the leading bits of a hash to a shard. It has one level per 12 bits of bucket depth, so
that a single deep bucket doesn't repeatedly double the size of the whole directory.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from omicweave.functions.expressions import named_columns, quote_identifier
from omicweave.llm.documents import unpack
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.ordered import add_row_numbers
from omicweave.sources.scratch import materialize, materialize_observed

_HASH_BITS = 60
_LEVEL_BITS = 12
_SHARD_AGGREGATES = {
    "n_bytes": "sum(n_bytes)",
    "n_docs": "sum(n_docs)",
    "lowest": "min(lowest)",
    "highest": "max(highest)",
}


class ShardedCorpus(NamedTuple):
    """The ``documents`` with a ``shard`` column, and a ``manifest`` with one row per non-empty shard.

    The manifest columns are ``shard``, ``depth``, ``prefix`` (a bit string), ``n_docs``, ``n_bytes`` and ``oversized``.
    """

    documents: DataFrame
    manifest: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int) -> ShardedCorpus:
    """Assign each row to a shard by hashing its id and text, so that no shard exceeds ``max_bytes`` of text.

    The only exception is a single row larger than the limit, which gets its own shard, marked ``oversized``. Identical
    texts with different ids are distributed like any other rows. Duplicate rows that overflow a shard are salted with
    their copy number and rehashed. A null text counts as zero bytes, and a null id is hashed like any other value. An
    existing ``shard`` column is replaced. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.selectExpr("struct(*) AS row", _shard_hash_expr("bigint(doc_id), text"))
    assigned, totals = _split_oversized_shards(rows, max_bytes)
    hot_keys = totals.filter(f"n_bytes > {max_bytes} AND n_docs > 1").selectExpr(
        "lowest AS hash"
    )
    if not hot_keys.isEmpty():
        hot_keys = materialize_join_side(hot_keys)
        duplicates = skew_join(rows, hot_keys, "hash", "left_semi").withColumn(
            "row_no", monotonically_increasing_id()
        )
        salted = add_row_numbers(
            duplicates, ["hash"], ["row_no"], "copy_no"
        ).selectExpr("row", _shard_hash_expr("hash, copy_no"))
        assigned, totals = _split_oversized_shards(
            salted.unionByName(skew_join(rows, hot_keys, "hash", "left_anti")),
            max_bytes,
        )
    manifest = totals.selectExpr(
        "shard",
        "length(bin(shard)) - 1 AS depth",
        "substring(bin(shard), 2) AS prefix",
        "n_docs",
        "n_bytes",
        f"n_bytes > {max_bytes} AS oversized",
    )
    return ShardedCorpus(unpack(assigned, shard="shard"), manifest)


def write_shards(docs: DataFrame, output_dir: str, max_bytes: int) -> ShardedCorpus:
    """Write one Parquet file per shard under ``<output_dir>/documents``, then ``<output_dir>/manifest``, and return both.

    Neither path may already exist. The manifest is written last, so its presence indicates that the shards are complete.
    """
    spark, (documents, manifest) = docs.sparkSession, assign_shards(docs, max_bytes)
    documents.repartition("shard").write.parquet(
        f"{output_dir}/documents", partitionBy="shard"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return ShardedCorpus(
        spark.read.schema(documents.schema)
        .parquet(f"{output_dir}/documents")
        .select(*map(quote_identifier, documents.columns)),
        spark.read.schema(manifest.schema).parquet(f"{output_dir}/manifest"),
    )


def _shard_hash_expr(key_exprs: str) -> str:
    return f"shiftrightunsigned(xxhash64({key_exprs}), {64 - _HASH_BITS}) | {1 << _HASH_BITS} AS hash"


def _split_oversized_shards(
    rows: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with the ``shard`` that the directory maps its ``hash`` to, and the per-shard totals."""
    row_sizes = rows.selectExpr(
        "hash", "bigint(coalesce(octet_length(row.text), 0)) AS n_bytes"
    )
    pending, input_metrics = materialize_observed(row_sizes, n_docs="count(*)")
    rows = rows.selectExpr("*", "bigint(NULL) AS shard")
    n_pending = input_metrics["n_docs"]
    levels = []
    for max_depth in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        cells, level_metrics = materialize_observed(
            _resolve_cell_shards(pending, max_depth, max_bytes),
            n_docs="coalesce(sum(n_docs), 0)",
            depth="coalesce(length(bin(max(shard))) - 1, 0)",
        )
        slots = cells.selectExpr(
            f"shiftright(cell, {max_depth - level_metrics['depth']}) AS slot",
            "shard AS listed",
        )
        directory = materialize_join_side(slots.distinct())
        slot = shiftright("hash", _HASH_BITS - level_metrics["depth"])
        rows = skew_join(rows.withColumn("slot", slot), directory, "slot", "left")
        rows = rows.selectExpr("row", "hash", "coalesce(shard, listed) AS shard")
        levels.append(cells)
        n_pending -= level_metrics["n_docs"]
        if not n_pending:
            break
        pending = skew_join(
            pending.withColumn("slot", slot), directory, "slot", "left_anti"
        )
    return rows, reduce(DataFrame.union, levels).groupBy("shard").agg(
        *named_columns(**_SHARD_AGGREGATES)
    )


def _resolve_cell_shards(
    pending: DataFrame, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return each ``max_depth``-bit ``cell`` that needs no further split, with the shallowest bucket that fits as ``shard``.

    Bucket sizes never increase with depth, so this is the bucket at which splitting one bit at a time would stop.
    """
    cell_expr = f"shiftright(hash, {_HASH_BITS - max_depth}) AS cell"
    row_stats = pending.selectExpr(
        cell_expr, "n_bytes", "1 AS n_docs", "hash AS lowest", "hash AS highest"
    )
    cells = materialize(
        row_stats.groupBy("cell").agg(*named_columns(**_SHARD_AGGREGATES))
    )
    ancestor_exprs = ", ".join(
        f"shiftright(cell, {bits})" for bits in range(_LEVEL_BITS + 1)
    )
    cell_buckets = cells.selectExpr("*", f"explode(array({ancestor_exprs})) AS bucket")
    valid_buckets = (
        cell_buckets.groupBy("bucket")
        .agg(*named_columns(**_SHARD_AGGREGATES))
        .filter(f"n_bytes <= {max_bytes} OR lowest = highest")
    )
    return (
        skew_join(cell_buckets, valid_buckets, "bucket", "left_semi")
        .groupBy(*cells.columns)
        .agg(*named_columns(shard="min(bucket)"))
    )
