"""Single-pass frequent key detection using mergeable Misra-Gries summaries (Agarwal et al., PODS 2012)."""

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.kernels import Batches, Kernel, KernelResults, map_batches
from omicweave.session import SHUFFLE_PARTITIONS
from omicweave.sources.scratch import materialize_observed

MIN_COUNTERS = 4096
MAX_COUNTERS = 1 << 19
_COUNTERS_PER_PARTITION = 8


def find_frequent_keys(
    df: DataFrame, counters: int | None = None, kernel: Kernel = iter
) -> DataFrame:
    """Return the frequent values of the non-null BIGINT ``key`` column in ``df``, or in the output of ``kernel``.

    Given ``n`` rows, every key that occurs more than ``1 + 2n / (counters + 1)`` times is returned, and no key that
    occurs ``n / (counters + 1)`` times or fewer. The result therefore has at most ``counters`` rows and is safe to
    broadcast. By default, ``counters`` is sized so that any other key fills at most a quarter of a shuffle partition.
    """
    if counters is None:
        target_counters = _COUNTERS_PER_PARTITION * SHUFFLE_PARTITIONS.get(
            df.sparkSession
        )
        counters = min(max(target_counters, MIN_COUNTERS), MAX_COUNTERS)
    if not 0 < counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}")
    summaries = map_batches(
        df, partial(_summarize_partition, kernel, counters), "key BIGINT, weight BIGINT"
    )
    merged, metrics = materialize_observed(
        summaries.groupBy("key").agg(*named_columns(weight="sum(weight)")),
        n_rows="coalesce(sum(IF(key IS NULL, weight, 0)), 0)",
    )
    return merged.filter(
        f"key IS NOT NULL AND weight > {max(1, metrics['n_rows'] // (counters + 1))}"
    ).select("key")


def misra_gries(
    key_batches: Iterable[np.ndarray], counters: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return up to ``counters`` keys, their estimated counts, and the total number ``n`` of keys processed.

    Each count is underestimated by at most ``n / (counters + 1)``.
    """
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    n_seen = 0
    for batch_keys in key_batches:
        n_seen += len(batch_keys)
        merged_keys, merged_counts = np.unique(
            np.concatenate([keys, batch_keys]), return_counts=True
        )
        merged_counts[np.searchsorted(merged_keys, keys)] += counts - 1
        if len(merged_keys) > counters:
            merged_counts -= np.partition(merged_counts, -counters - 1)[-counters - 1]
        keys = merged_keys[merged_counts > 0]
        counts = merged_counts[merged_counts > 0]
    return keys, counts, n_seen


def _summarize_partition(
    kernel: Kernel, counters: int, batches: Batches
) -> KernelResults:
    keys, counts, n_seen = misra_gries(
        (np.asarray(batch["key"]) for batch in kernel(batches)), counters
    )
    yield {"key": keys, "weight": counts}
    yield {"key": [None], "weight": [n_seen]}
