"""Make this package importable in the executors' Python workers, wherever it is installed on the driver."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillroll.paths import SharedPath
from tillroll.scratch import scratch_dir

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        zip_path = SharedPath(spark, f"{scratch_dir(spark, 'package')}.zip")
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
