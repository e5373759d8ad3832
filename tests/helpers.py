"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.schemas import LANDING_TABLE_SCHEMAS


def make_df(
    spark: SparkSession, records: Iterable, schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_failing_df(spark: SparkSession, column: str = "value") -> DataFrame:
    """Create a single-partition DataFrame with one string column that raises when evaluated."""
    failing_expr = when(col("id") == 0, raise_error("made-up outage")).otherwise("")
    return spark.range(1, numPartitions=1).select(failing_expr.alias(column))


def write_landing_file(folder: Path, name: str, records: Iterable[Mapping]) -> str:
    """Append one Parquet file to a landing table and return the landing directory."""
    table_folder = folder / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(records), to_arrow_schema(LANDING_TABLE_SCHEMAS[name])
    )
    pq.write_table(table, table_folder / f"{uuid4().hex}.parquet")
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls first and timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [_values_equal(value) for value in row],
    )


def run_sql(sql: str, landing: str) -> pa.Table:
    """Run a DuckDB query against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for path in Path(landing).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, landing: str) -> None:
    """Assert that `df` matches the SQL result: column names, order, types and unordered rows."""
    actual = df.toArrow()
    expected = run_sql(sql, landing)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(rows(actual), rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, with a float tolerance since summation order may vary."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_equal(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
