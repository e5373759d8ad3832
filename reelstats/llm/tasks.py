"""Run vectorized code in Spark's Python workers on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.workers import distribute_package

# Bytes of text per sub-batch, unless a single row is larger. Working arrays use 30 times this.
SUB_BATCH_BYTES = 2 * 1024 * 1024
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to workers and cap the Arrow batch size if no limit is configured.

    Each batch is held in both the JVM and Python, and both copies are outside the executor heap.
    """
    distribute_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * SUB_BATCH_BYTES)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    text: str = "text",
    piece_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to sub-batches of `df`. It must return the columns of `schema` in order."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _split_batch(batch[text], piece_bytes):
                yield to_record_batch(func(batch[row_slice]), output_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    piece_bytes: int = SUB_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps text to a `schema` struct, with fields returned by `func`.

    `func` is broadcast, so it can be a model's bound method if the caller limits the model's size.
    """
    prepare_workers(spark)
    output_schema = arrow_schema(schema)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_func.value(texts[row_slice])
            for row_slice in _split_batch(texts, piece_bytes)
        ]
        return pa.concat_arrays(
            [
                to_record_batch(columns, output_schema).to_struct_array()
                for columns in results
            ]
        )

    return arrow_udf(process_texts, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each group to produce `schema` columns. The caller must bound group sizes."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(group), output_schema))

    return df.groupBy(key).applyInArrow(process_group, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _split_batch(texts: pa.Array, piece_bytes: int) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    sub_batch_ids = (np.cumsum(sizes) - sizes) // piece_bytes
    starts = np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]
