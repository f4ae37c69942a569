"""Distribute this package to the executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from omicweave.sources import filesystem
from omicweave.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped when running from an archive, which is assumed to have been distributed with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        filesystem.write_bytes_atomic(spark, zip_path, buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
