"""Parquet tables written incrementally by a streaming query, one micro-batch at a time.

Nothing is overwritten. When Spark retries a batch after a failure, the new attempt writes to its own
directory, and readers use exactly one committed attempt per batch.

Superseded directories are deleted by the process that wrote them, but retained for one extra generation so that
retried batches and active readers can still read them. Directories written before a process restart are never deleted.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from omicweave.operators.keyed import first_per_key
from omicweave.session import IntSetting
from omicweave.sources import filesystem

BATCHES_PER_SNAPSHOT = IntSetting("spark.omicweave.batchesPerSnapshot", 20)


class Batch(NamedTuple):
    """The ID and output directory of a committed batch."""

    number: int
    folder: str


_written_batches: dict[str, list[Batch]] = defaultdict(list)


@dataclass(frozen=True)
class BatchFolders:
    """Per-batch output directories, laid out as ``<path>/batch=<number>/attempt=<id>``."""

    path: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to a new attempt directory and read it back."""
        attempt_dir = f"{self.path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        df.write.parquet(attempt_dir)
        _written_batches[self.path].append(Batch(batch_id, attempt_dir))
        return df.sparkSession.read.schema(df.schema).parquet(attempt_dir)

    def release(self, spark: SparkSession, before_batch_id: int) -> None:
        """Delete the directories this process wrote for batches earlier than ``before_batch_id``."""
        written_batches = _written_batches[self.path]
        while written_batches and written_batches[0].number < before_batch_id:
            fs, attempt_dir = filesystem.resolve(spark, written_batches.pop(0).folder)
            fs.delete(attempt_dir, True)
            if not fs.listStatus(attempt_dir.getParent()):
                fs.delete(attempt_dir.getParent(), False)

    def finished(
        self, spark: SparkSession, as_of: int | None = None
    ) -> Iterator[Batch]:
        """Yield the committed batches up to and including ``as_of``, latest first."""
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in filesystem.list_names(spark, self.path)
        )
        for batch_id in sorted(
            (n for n in batch_ids if as_of is None or n <= as_of), reverse=True
        ):
            batch_dir = f"{self.path}/batch={batch_id}"
            for attempt in filesystem.list_names(spark, batch_dir):
                if filesystem.exists(spark, f"{batch_dir}/{attempt}/_SUCCESS"):
                    yield Batch(batch_id, f"{batch_dir}/{attempt}")
                    break

    def newest(self, spark: SparkSession, as_of: int | None = None) -> Batch:
        """Return the latest committed batch up to ``as_of``, or raise ``FileNotFoundError`` if there is none."""
        batch = next(self.finished(spark, as_of), None)
        if batch is None:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        return batch


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table at ``path`` with one current row per value of ``keys``.

    Each batch writes only its changed rows. The current row for a key is the first when sorted by the SQL
    expression ``order``, by default the one from the latest ``batch``. The table is periodically compacted into a
    full snapshot, which bounds the number of directories a reader has to merge; older directories are then deleted.
    """

    path: str
    keys: Sequence[str]
    order: str = "-batch"

    @property
    def changes(self) -> BatchFolders:
        """The changelog, holding the rows upserted by each batch."""
        return BatchFolders(f"{self.path}/kind=changes")

    @property
    def snapshots(self) -> BatchFolders:
        """The periodic full snapshots of the table."""
        return BatchFolders(f"{self.path}/kind=snapshot")

    def write(
        self,
        changes: DataFrame,
        batch_id: int,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Upsert a batch's changed rows, one per key, and return them. ``prune`` filters the rows of a snapshot."""
        spark = changes.sparkSession
        written_df = self.changes.write(changes, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT.get(spark) == 0:
            self.snapshots.write(prune(self.read(spark, batch_id)), batch_id)
            if previous_snapshot := next(
                self.snapshots.finished(spark, batch_id - 1), None
            ):
                self.changes.release(spark, previous_snapshot.number)
                self.snapshots.release(spark, previous_snapshot.number)
        return written_df

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state after batch ``as_of``."""
        versions = self.versions(spark, as_of)
        value_columns = [
            name for name in versions.columns if name not in (*self.keys, "batch")
        ]
        return first_per_key(versions, self.keys, self.order, value_columns)

    def versions(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return the latest snapshot and all later changes, not deduplicated; sufficient for key existence checks."""
        as_of = self.changes.newest(spark, as_of).number
        batches = self.changes.finished(spark, as_of)
        if snapshot := next(self.snapshots.finished(spark, as_of), None):
            batches = [
                snapshot,
                *takewhile(lambda batch: batch.number > snapshot.number, batches),
            ]
        reader = spark.read.option("basePath", self.path)
        return reader.parquet(*(batch.folder for batch in batches)).drop(
            "kind", "attempt"
        )


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute"), or else processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame, table: UpsertTable, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into a table."""

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.write(changes, batch_id)

    return start(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        interval,
    )
