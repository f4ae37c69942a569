"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss, and gives the optimizer actual sizes
instead of estimates. Each application uses its own subdirectory of ``spark.checkpoint.dir``;
only that subdirectory is deleted when the application exits.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from omicweave.functions.expressions import named_columns
from omicweave.sources import filesystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_dirs: dict[str, str] = {}
_app_scratch_dirs_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()
_intermediate_paths: ContextVar[list[str]] = ContextVar("by_products")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access until the application exits."""
    with _app_scratch_dirs_lock:
        root = _get_checkpoint_root(spark)
        if root not in _app_scratch_dirs:
            _app_scratch_dirs[root] = _create_app_scratch_dir(spark, root)
    return f"{_app_scratch_dirs[root]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return _write_and_read_back(frame, new_scratch_path(frame.sparkSession, "table"))


def materialize_observed(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect ``metrics``, given as SQL aggregates, during the write."""
    return IterationState().advance(frame, **metrics)


class IterationState:
    """Checkpointed state of an iterative computation. Only the latest version is kept on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(
        self, frame: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next version and return it with its observed metrics. Earlier versions become unreadable."""
        spark = frame.sparkSession
        path = new_scratch_path(spark, "state")
        observation = Observation()
        observed_df = (
            frame.observe(observation, *named_columns(**metrics)) if metrics else frame
        )
        materialized_df = _write_and_read_back(observed_df, path)
        if self._path:
            _delete_scratch_path(spark, self._path)
        self._path = path
        return materialized_df, observation.get if metrics else {}

    def advance_by(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of ``step`` as the next version, then delete the intermediate tables it materialized."""
        paths = []
        token = _intermediate_paths.set(paths)
        try:
            frame = step()
        finally:
            _intermediate_paths.reset(token)
        materialized_df, _ = self.advance(frame)
        for path in paths:
            _delete_scratch_path(frame.sparkSession, path)
        return materialized_df


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, scratch_path)
    fs.delete(hadoop_path, True)


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    _intermediate_paths.get([]).append(path)
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as a write finishes, unless the user has set the option explicitly."""
    with _active_writes_lock:
        manages_conf = (
            spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            if manages_conf:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="omicweave-"))
    return sc.getCheckpointDir()


def _create_app_scratch_dir(spark: SparkSession, root: str) -> str:
    scratch_dir = f"{root}/omicweave-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir
