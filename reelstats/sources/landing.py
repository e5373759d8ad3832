"""Read and write landing tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.schemas import LANDING_TABLE_SCHEMAS
from reelstats.storage.files import exists


def read_table(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(LANDING_TABLE_SCHEMAS[name]).parquet(
        f"{landing}/{name}.parquet"
    )


def has_table(spark: SparkSession, landing: str, name: str) -> bool:
    """Return whether a landing table exists."""
    return exists(spark, f"{landing}/{name}.parquet")


def read_tables(spark: SparkSession, landing: str, *names: str) -> list[DataFrame]:
    """Read several landing tables, in the order given."""
    return [read_table(spark, landing, name) for name in names]


def append_table(df: DataFrame, landing: str, name: str) -> None:
    """Append rows to a landing table, matching columns to its declared schema by name."""
    df.to(LANDING_TABLE_SCHEMAS[name]).write.mode("append").parquet(
        f"{landing}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, landing: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream; `files_per_batch` rate-limits backlog processing."""
    # By default, Spark skips a new file whose timestamp is over a week older than the latest file's.
    reader = spark.readStream.schema(LANDING_TABLE_SCHEMAS[name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{landing}/{{{name}.parquet}}")
