"""A Parquet table partitioned by run, so that each run is read and written independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType


class RunTable:
    """A table with a fixed `schema`, partitioned by `run_id`.

    Input columns are matched to the schema by name, and missing columns are filled with nulls.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def replace_runs(self, df: DataFrame) -> None:
        """Overwrite the partition of each run in `df`, which must contain complete runs."""
        writer = self._conform(df).write.partitionBy("run_id").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._path)

    def append(self, df: DataFrame) -> list[int]:
        """Append rows to their partitions and return the affected run IDs."""
        observation = Observation()
        observed_df = self._conform(df).observe(
            observation, collect_set("run_id").alias("run_ids")
        )
        observed_df.write.partitionBy("run_id").mode("append").parquet(self._path)
        return sorted(observation.get["run_ids"])

    def read(self) -> DataFrame:
        """Read all runs."""
        return self._scan([self._path])

    def read_runs(self, run_ids: Sequence[int]) -> DataFrame:
        """Read the given stored runs without listing files in other partitions."""
        return self._scan([f"{self._path}/run_id={run_id}" for run_id in run_ids])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _conform(self, df: DataFrame) -> DataFrame:
        unknown_columns = [
            name for name in df.columns if name not in self._schema.names
        ]
        if unknown_columns:
            raise ValueError(f"{self._path} has no columns {unknown_columns}")
        return df.to(self._schema)
