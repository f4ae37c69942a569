"""Group large numbers of small records without creating a Spark row per record.

Serializing, shuffling and sorting a row costs far more than running a kernel on a few numbers. Each task therefore
hash-partitions its records into buckets and emits each bucket's records as one packed row (a parcel), with a binary
column per field. Spark then groups the packed rows by bucket. The bucket count scales with the record count so that
each bucket fits in worker memory.
"""

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from omicweave.llm.arrays import Ragged, from_binary, group_argsort, mix64, to_binary
from omicweave.llm.tasks import slice_by_group
from omicweave.operators.kernels import Batches, Kernel, KernelResults
from omicweave.session import SHUFFLE_PARTITIONS

_RECORDS_PER_BUCKET = 1 << 17
_BUCKETS_PER_PARTITION = 8
_MAX_BUFFERED_RECORDS = 1 << 19
_FIELD_BYTES_PER_BATCH = 1 << 19


def estimate_bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count that keeps buckets small and shuffle partitions balanced."""
    return max(
        n_records // _RECORDS_PER_BUCKET + 1,
        _BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark),
    )


class RecordCodec:
    """Binary codec for records with non-null numeric fields of the given NumPy dtypes."""

    def __init__(self, **dtypes: type):
        self._types = dtypes
        self.layout = ", ".join(f"{name} BINARY" for name in dtypes)
        self.dealt_layout = f"bucket BIGINT, {self.layout}"

    def pack(
        self, records: Mapping[str, Any] | pa.RecordBatch, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        """Encode the records between each pair of consecutive offsets as one row with schema ``layout``."""
        fields = {
            name: np.ascontiguousarray(records[name], dtype)
            for name, dtype in self._types.items()
        }
        return {
            name: to_binary(Ragged(values, offsets)) for name, values in fields.items()
        }

    def unpack(self, packed_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Decode packed rows and concatenate their records into one batch."""
        fields = {
            name: from_binary(packed_batch[name]).values.view(dtype)
            for name, dtype in self._types.items()
        }
        return pa.record_batch(fields)

    def owners(self, packed_batch: pa.RecordBatch) -> np.ndarray:
        """Return the index of the packed row that contains each record."""
        name, dtype = next(iter(self._types.items()))
        return np.repeat(
            np.arange(len(packed_batch)),
            from_binary(packed_batch[name]).sizes // np.dtype(dtype).itemsize,
        )

    def deal(self, kernel: Kernel, n_buckets: int, batches: Batches) -> KernelResults:
        """Hash-partition a kernel's records by their 64-bit ``slot`` into packed rows with schema ``dealt_layout``.

        Records with the same ``slot`` share a ``bucket``, so the kernel must ensure each slot fits in worker memory.
        """
        buffered, n_buffered = [], 0
        for records in kernel(batches):
            buffered.append(records)
            n_buffered += len(records["slot"])
            if n_buffered >= _MAX_BUFFERED_RECORDS:
                yield self._by_bucket(buffered, n_buckets)
                buffered, n_buffered = [], 0
        if n_buffered:
            yield self._by_bucket(buffered, n_buckets)

    def opened(self, batches: Batches) -> Batches:
        """Decode packed rows that ``map_groups`` has grouped by ``bucket``, a few complete buckets per batch."""
        return map(
            self.unpack,
            slice_by_group(batches, next(iter(self._types)), _FIELD_BYTES_PER_BATCH),
        )

    def _by_bucket(
        self, buffered: list[Mapping[str, Any]], n_buckets: int
    ) -> dict[str, object]:
        slots = np.concatenate([records["slot"] for records in buffered])
        buckets = (mix64(slots.view(np.uint64)) % np.uint64(n_buckets)).view(np.int64)
        order = group_argsort(buckets)
        offsets = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
        fields = {
            name: np.concatenate([records[name] for records in buffered])[order]
            for name in self._types
        }
        return {"bucket": buckets[order[offsets[:-1]]]} | self.pack(fields, offsets)
