"""Exact deduplication, with hot keys split off before the shuffle to avoid skew.

Misra-Gries summaries identify candidate hot digests. A single aggregation computes the exact group size and survivor
of each, and the result is broadcast, so copies of a frequent text are resolved without a shuffle. Only the remaining
rows are shuffled by digest, and none of their groups is large.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from omicweave.functions.expressions import named_columns
from omicweave.llm.documents import (
    KEY,
    NULL_ID_SENTINEL,
    keyed_rows,
    keyed_texts,
    unpack,
)
from omicweave.llm.heavy_hitters import find_frequent_keys
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.sources.scratch import materialize

_SURVIVOR_EXPR = "max(struct(doc_id, version, row_no))"


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` of its full text.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty. Each group keeps the
    row with the largest ``doc_id``, with null ids ranked lowest. Exactly one row per group is kept, even if that row
    is itself duplicated. Texts of any length are hashed without being shuffled. Other columns are ignored, and empty
    input produces no rows. ``counters`` sets the size of the Misra-Gries summaries and never affects the result.
    """
    return _flag_survivors(docs, counters).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Only digests are grouped. Full rows are shuffled only if the set of keys to drop is too large to broadcast.
    """
    duplicates = _flag_survivors(docs, counters).filter("group_size > 1")
    keys_to_drop = (
        duplicates.groupBy(*KEY)
        .agg(*named_columns(is_kept_once="bool_or(kept)", loses="NOT bool_and(kept)"))
        .filter("loses")
    )
    keys_to_drop = materialize_join_side(keys_to_drop.drop("loses"))
    survivors = skew_join(keyed_rows(docs), keys_to_drop, KEY, "left_anti")
    duplicated_survivor_keys = keys_to_drop.filter("is_kept_once")
    if not duplicated_survivor_keys.isEmpty():
        survivors = survivors.unionByName(
            skew_join(
                keyed_rows(docs), duplicated_survivor_keys, KEY, "left_semi"
            ).dropDuplicates(KEY)
        )
    return unpack(survivors)


def _flag_survivors(docs: DataFrame, counters: int | None) -> DataFrame:
    digests = _materialize_digests(docs)
    joined = digests.join(_hot_key_survivors(digests, counters), "digest", "left")
    hot_rows = joined.filter("winner IS NOT NULL")
    cold_rows = joined.filter("winner IS NULL").withColumns(
        {
            "winner": expr(f"{_SURVIVOR_EXPR} OVER (PARTITION BY digest)"),
            "group_size": expr("count(*) OVER (PARTITION BY digest)"),
        }
    )
    return hot_rows.unionByName(cold_rows).selectExpr(
        "*", "winner.doc_id AS keep_id", "row_no = winner.row_no AS kept"
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's digest and materialize the result so the tie-breaking row numbers stay stable."""
    # Spark's lower() is much faster, but only equivalent to translating A-Z on ASCII text.
    translated = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowered = f"coalesce(IF(length(text) = octet_length(text), lower(text), {translated}), '')"
    columns = named_columns(
        doc_id=f"nullif(id, {NULL_ID_SENTINEL})",
        digest=f"unhex(sha2({lowered}, 256))",
        row_no="monotonically_increasing_id()",
    )
    return materialize(keyed_texts(docs).select(*KEY, *columns))


def _hot_key_survivors(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the exact survivor (``winner``) and ``group_size`` for at most ``counters`` candidate hot digests."""
    keyed = digests.withColumn("key", xxhash64("digest"))
    candidates = keyed.join(
        broadcast(find_frequent_keys(keyed.select("key"), counters)), "key", "left_semi"
    )
    group_stats = candidates.groupBy("digest").agg(
        *named_columns(winner=_SURVIVOR_EXPR, group_size="count(*)")
    )
    return broadcast(group_stats.filter("group_size > 1"))
