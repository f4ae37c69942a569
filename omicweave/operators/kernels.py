"""Helpers for running NumPy kernels over the Arrow batches of each partition.

A kernel is a generator function that takes an iterator of non-empty record batches and yields mappings from column
names to arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from omicweave.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
KernelResults = Iterator[Mapping[str, Any]]
Kernel = Callable[[Batches], KernelResults]

_GROUP_BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition, producing rows that match ``schema_ddl``."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        partial(run_kernel_with_schema, kernel, to_arrow_schema(schema)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, numbered from 0 within each batch in a ``group`` column.

    Keys must be numeric and non-null. The caller must ensure that each group fits in memory.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        grouped, lambda batches: kernel(_rebatch_by_group(batches, keys)), schema_ddl
    )


def run_kernel_with_schema(
    kernel: Kernel, schema: pa.Schema, batches: Batches
) -> Batches:
    """Run ``kernel`` on the non-empty batches and project each result onto ``schema``."""
    for result in kernel(batch for batch in batches if len(batch)):
        yield pa.record_batch([result[name] for name in schema.names], schema=schema)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Convert a batch to a mapping from column names to arrays, the format that kernels yield."""
    return dict(zip(batch.schema.names, batch.columns))


def compute_run_ids(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each run of consecutive rows with equal keys."""
    key_changed = np.zeros(len(keys[0]), bool)
    for key in keys:
        key_changed[1:] |= key[1:] != key[:-1]
    return np.cumsum(key_changed)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    buffer, bytes_since_flush = [], 0
    for batch in batches:
        buffer.append(batch)
        bytes_since_flush += batch.nbytes
        if bytes_since_flush >= _GROUP_BATCH_BYTES:
            combined = pa.concat_batches(buffer)
            group_ids = compute_run_ids(*columns_to_numpy(combined, *keys))
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield combined.append_column("group", pa.array(group_ids)).slice(
                    0, last_group_start
                )
            buffer = [combined.slice(last_group_start)]
            bytes_since_flush = 0
    if buffer:
        combined = pa.concat_batches(buffer)
        yield combined.append_column(
            "group", pa.array(compute_run_ids(*columns_to_numpy(combined, *keys)))
        )
