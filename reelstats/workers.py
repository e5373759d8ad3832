"""Make this package importable in the executors' Python workers without installing it there."""

from __future__ import annotations

import io
import uuid
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reelstats.storage.files import write_bytes
from reelstats.storage.scratch import get_checkpoint_dir

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship the zipped sources to executors via the checkpoint directory, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    path = f"{get_checkpoint_dir(spark)}/{__package__}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
