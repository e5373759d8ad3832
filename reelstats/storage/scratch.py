"""Intermediate tables in the cluster's shared checkpoint directory.

A staged table is computed once no matter how often it is read, truncates the lineage of iterative
jobs and survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelstats.storage.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A staged table is only read by the job that wrote it, so it needs no _SUCCESS marker.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_scope_folder.get() or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a new directory and delete it on exit.

    DataFrames created in the block may depend on those tables, so write them out before it exits.
    """
    folder = OwnedFolder(spark, new_scratch_path(spark, "scope"))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame to Parquet and return a scan of the written files."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.option(_SUCCESS_MARKER_SETTING, False).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Stage a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = [
        metric.alias(name) for metric, name in zip(metrics, names, strict=True)
    ]
    staged_df = stage(df.observe(observation, *aliased_metrics), label)
    return staged_df, [observation.get[name] for name in names]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelstats-", ignore_cleanup_errors=True)
