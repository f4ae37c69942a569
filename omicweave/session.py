"""SparkSession defaults, library settings and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet is far smaller on disk than in memory, so inflate size estimates to avoid oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Recording the Python call site of every column operation slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class IntSetting(NamedTuple):
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


def build_session(
    app_name: str = "omicweave",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
