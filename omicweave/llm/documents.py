"""Helpers for keying documents and passing their columns through a job without name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from omicweave.functions.expressions import named_columns, quote_identifier
from omicweave.operators.joins import materialize_join_side, skew_join

KEY = ["id", "version"]
DOC_KEY_SCHEMA = "id BIGINT, version BIGINT"
NULL_ID_SENTINEL = 2**63 - 1

_DOC_KEY_EXPRS = [
    f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS id",
    "xxhash64(text) AS version",
]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``text`` with the non-null ``id`` and ``version`` that identify and order its document."""
    return docs.selectExpr(*_DOC_KEY_EXPRS, "string(text) AS text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct column alongside its document key."""
    return docs.selectExpr(*_DOC_KEY_EXPRS, "struct(*) AS row")


def unpack(packed: DataFrame, **expressions: str) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing or adding columns from the given SQL expressions."""
    if not expressions:
        return packed.select("row.*")
    fields = packed.schema["row"].dataType.names
    passthrough_exprs = {
        (
            name.lower() if name.lower() in expressions else name
        ): f"row.{quote_identifier(name)}"
        for name in fields
    }
    return packed.select(
        [
            expr(sql).alias(name)
            for name, sql in (passthrough_exprs | expressions).items()
        ]
    )


def semi_join_documents(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, avoiding a shuffle if its measured size is small."""
    return skew_join(
        df, materialize_join_side(keys_df.distinct()), keys_df.columns, "left_semi"
    )


def deduplicate_by_doc_key(keyed_df: DataFrame) -> DataFrame:
    """Return one row per document key. Only rows with a duplicated key go through ``dropDuplicates``."""
    duplicate_keys = materialize_join_side(
        keyed_df.groupBy(*KEY)
        .agg(*named_columns(n_rows="count(*)"))
        .filter("n_rows > 1")
        .select(*KEY)
    )
    if duplicate_keys.isEmpty():
        return keyed_df
    unique_rows = skew_join(keyed_df, duplicate_keys, KEY, "left_anti")
    return unique_rows.unionByName(
        skew_join(keyed_df, duplicate_keys, KEY, "left_semi").dropDuplicates(KEY)
    )
