"""Pre-filtering a large table by key to avoid shuffling rows that can't match."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit

from omicweave.functions.expressions import named_columns, quote_identifier
from omicweave.operators.joins import MAX_BROADCAST_BYTES, get_join_key_casts, skew_join
from omicweave.session import IntSetting
from omicweave.sources.scratch import materialize_observed

MAX_PUSHDOWN_KEYS = IntSetting("spark.omicweave.maxPushedKeys", 200)

# Spark pushes IN-list values down to Parquet individually only up to this length; longer lists lose page skipping.
_MAX_IN_LIST_VALUES = 10
_BYTES_PER_WORD = 24
_BITS_PER_KEY = 4
# Above this many keys per word, the Bloom filter is saturated: nearly all of its bits are set.
_MAX_KEYS_PER_WORD = 32


class KeySieve:
    """A set of keys used to filter other tables before any shuffle.

    Small key sets are pushed down as scan predicates, so Parquet can skip pages and row groups using its statistics
    and Bloom filters. Larger sets are broadcast as a blocked Bloom filter: a table of 64-bit words, where each key
    sets four bits in one word. The filter never exceeds ``maxBroadcastBytes``, and its false positive rate is about
    1 in 30 at eight keys per word. Spark's runtime filters do the same, but only for scans above 10 GB and key sets
    below 10 MB.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        """``keys`` holds only the key columns of a materialized table; ``n_keys`` is its approximate distinct count."""
        self.keys, self.n_keys = keys, n_keys

    @classmethod
    def over(cls, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, "KeySieve"]:
        """Materialize ``df`` once and return it with a filter built from its ``keys`` columns."""
        n_keys_expr = f"approx_count_distinct(xxhash64({', '.join(map(quote_identifier, keys))}), 0.2)"
        materialized, metrics = materialize_observed(df, n_keys=n_keys_expr)
        return materialized, cls(
            materialized.select(*map(quote_identifier, keys)), metrics["n_keys"]
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` on key columns of the same names, keeping all matches and possibly some false positives."""
        if not self.n_keys:
            return df.limit(0)
        if self._few_keys is not None:
            return reduce(
                DataFrame.where,
                map(_build_isin_filter, self.keys.columns, zip(*self._few_keys)),
                df,
            )
        n_words = MAX_BROADCAST_BYTES.get(df.sparkSession) // _BYTES_PER_WORD
        if self.n_keys > _MAX_KEYS_PER_WORD * n_words:
            return df
        casts = get_join_key_casts(df, self.keys, self.keys.columns)
        key_hash = f"xxhash64({', '.join(map(str.format, casts, map(quote_identifier, self.keys.columns)))})"
        word_index = f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {n_words}"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        bloom_filter = self.keys.groupBy(*named_columns(_word=word_index)).agg(
            *named_columns(_bits=f"bit_or({bitmask})")
        )
        return df.join(
            broadcast(bloom_filter),
            expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
            "left_semi",
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``df`` that match one of the keys. Null keys never match."""
        prefiltered = self.narrow(df)
        if self._few_keys is not None and len(self.keys.columns) == 1:
            return prefiltered
        matched = skew_join(
            prefiltered, self.keys.distinct(), self.keys.columns, "left_semi"
        )
        return matched.select(*map(quote_identifier, df.columns))

    @cached_property
    def _few_keys(self) -> list[Row] | None:
        limit = MAX_PUSHDOWN_KEYS.get(self.keys.sparkSession)
        if self.n_keys > 2 * limit:
            return None
        keys = self.keys.distinct().limit(limit + 1).collect()
        return keys if len(keys) <= limit else None


def _build_isin_filter(name: str, values: Sequence) -> Column:
    values = list(dict.fromkeys(value for value in values if value is not None))
    chunks = (
        values[start : start + _MAX_IN_LIST_VALUES]
        for start in range(0, len(values), _MAX_IN_LIST_VALUES)
    )
    return reduce(or_, map(col(quote_identifier(name)).isin, chunks), lit(False))
