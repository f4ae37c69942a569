"""Repartitioning for writes that are partitioned by key."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.joins import skew_join


def repartition_by_key_size(
    df: DataFrame,
    key: str,
    salt_col: str,
    rows_per_bucket: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition by ``key``, splitting each key into a number of salt buckets proportional to its row count.

    Without repartitioning, every task writes a file for every key; with a plain repartition, a single task writes
    all of a hot key. Here a small key gets one file, and a large key is salted with a hash of ``salt_col``.
    Pass ``key_counts`` if each key's ``n_rows`` has already been computed.
    """
    if key_counts is None:
        key_counts = df.groupBy(key).agg(*named_columns(n_rows="count(*)"))
    bucket_counts = key_counts.select(
        key, *named_columns(_n_shares=f"ceil(n_rows / {rows_per_bucket})")
    ).filter("_n_shares > 1")
    salt = named_columns(_share=f"pmod(xxhash64({salt_col}), _n_shares)")
    salted = skew_join(df, bucket_counts, key, "left").select("*", *salt)
    return salted.repartition(key, "_share").drop("_n_shares", "_share")
