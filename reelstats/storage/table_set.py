"""Parquet tables that are replaced atomically as a set.

A plain overwrite deletes a table before writing, so a failure loses the table, and a failure
between two tables leaves them on different snapshots. A table set therefore has blue/green sides:

    <path>/blue/<table>/    <path>/blue/release.json
    <path>/green/<table>/   <path>/green/release.json

Readers use the side with the higher release number. A refresh overwrites the inactive side and
commits by writing its `release.json` last. Concurrent writers are not supported. A reader's files
remain valid until the second refresh after it started. `attach` and `publish` expose the tables to
SQL under stable names.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstats.storage import files

logger = logging.getLogger(__name__)

SIDES = ("blue", "green")


class TableLoadError(RuntimeError):
    """Raised when table writes fail. `failures` maps each failed table's name to its exception."""

    def __init__(self, failures: Mapping[str, BaseException]) -> None:
        super().__init__(
            f"could not load {', '.join(failures)}; all tables keep their contents"
        )
        self.failures = dict(failures)


@dataclass(frozen=True)
class Release:
    """Metadata for a committed refresh: its number, run ID, table schemas and sizes in bytes."""

    number: int
    run_id: int | None
    schemas: dict[str, dict[str, Any]]
    sizes: dict[str, int]


def _overwrite_parquet(table: DataFrame, folder: str) -> None:
    table.write.mode("overwrite").parquet(folder)


class TableSet:
    """A set of named tables stored under one base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._database_file = f"{path}/database.txt"

    def release(self) -> Release | None:
        """Return the current release, or None if nothing has been committed yet."""
        releases = filter(None, map(self._read_release, SIDES))
        return max(releases, key=lambda release: release.number, default=None)

    def location(self, name: str) -> str:
        """Return a table's data directory in the current release."""
        return self._table_folder(self._current().number, name)

    def read(self, name: str) -> DataFrame:
        """Read a table from the current release."""
        return self._read_table(self._current(), name)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables from the same release, keyed by name."""
        release = self._current()
        return {name: self._read_table(release, name) for name in release.schemas}

    def attach(self) -> None:
        """Register the current tables as temporary views. No persistent catalog is required."""
        for name, table in self.read_all().items():
            table.createOrReplaceTempView(_quote_identifier(name))

    def publish(self, database: str) -> None:
        """Expose each table as the catalog view `<database>.<name>`, updated on every refresh.

        Other applications see the views only if they share a persistent catalog with this one.
        """
        self._point_views(database)
        files.write_text(self.spark, self._database_file, database)
        in_memory = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        if (
            in_memory
            and self.spark.catalog.getDatabase(database).catalog == "spark_catalog"
        ):
            logger.warning(
                "the catalog is kept in memory, so the views in %s end with this application; "
                "others must attach %s themselves",
                database,
                self.path,
            )

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        run_id: int | None = None,
        *,
        resume: bool = False,
        overwrite: Callable[[DataFrame, str], None] = _overwrite_parquet,
    ) -> None:
        """Write the tables concurrently and commit them as a new release.

        Every write is attempted. If any fails, nothing is committed and `TableLoadError` lists the
        failed tables; the call is safe to retry. With `resume`, tables that the failed attempt
        completed for the same run are skipped, so that run's data must not have changed.
        A custom `overwrite` may write another format, which callers then read via `location`.
        """
        previous_release = self.release()
        release_number = previous_release.number + 1 if previous_release else 0
        success_marker = (
            None if run_id is None else f"release {release_number} of run {run_id}"
        )

        def write_table(name: str) -> int:
            folder = self._table_folder(release_number, name)
            marker_path = f"{folder}/_receipt"
            if (
                resume
                and success_marker
                and files.read_text(self.spark, marker_path) == success_marker
            ):
                logger.info("keeping %s from the earlier attempt", folder)
            else:
                overwrite(tables[name], folder)
                if success_marker:
                    files.write_text(self.spark, marker_path, success_marker)
            return files.get_total_bytes(self.spark, folder)

        with ThreadPoolExecutor(len(tables)) as pool:
            # Wrap per table so that each thread gets its own copy of the caller's job properties.
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), name
                )
                for name in tables
            }
        failures = {
            name: error
            for name, future in futures.items()
            if (error := future.exception())
        }
        if failures:
            raise TableLoadError(failures) from next(iter(failures.values()))

        release = Release(
            number=release_number,
            run_id=run_id,
            schemas={name: table.schema.jsonValue() for name, table in tables.items()},
            sizes={name: future.result() for name, future in futures.items()},
        )
        files.write_text(
            self.spark,
            self._release_file(_get_side(release_number)),
            json.dumps(asdict(release)),
        )
        logger.info("released %s in %s", ", ".join(tables), self.path)
        if database := files.read_text(self.spark, self._database_file):
            self._point_views(database)

    def _point_views(self, database: str) -> None:
        release = self._current()
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for name in release.schemas:
            view = f"{database}.{_quote_identifier(name)}"
            folder = _quote_identifier(
                files.qualify_path(self.spark, self._table_folder(release.number, name))
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW IDENTIFIER(?) AS SELECT * FROM parquet.{folder}",
                [view],
            )

    def _current(self) -> Release:
        release = self.release()
        if release is None:
            raise FileNotFoundError(f"no tables have been loaded into {self.path}")
        return release

    def _read_release(self, side: str) -> Release | None:
        path = self._release_file(side)
        text = files.read_text(self.spark, path)
        if text is None:
            return None
        try:
            return Release(**json.loads(text))
        except json.JSONDecodeError:
            logger.warning("ignoring the unfinished release %s", path)
            return None

    def _read_table(self, release: Release, name: str) -> DataFrame:
        schema = StructType.fromJson(release.schemas[name])
        return self.spark.read.schema(schema).parquet(
            self._table_folder(release.number, name)
        )

    def _table_folder(self, release_number: int, name: str) -> str:
        return f"{self.path}/{_get_side(release_number)}/{name}"

    def _release_file(self, side: str) -> str:
        return f"{self.path}/{side}/release.json"


def _get_side(release_number: int) -> str:
    return SIDES[release_number % len(SIDES)]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_table(table: DataFrame, path: str, name: str) -> DataFrame:
    """Write a DataFrame as a single-table set and read it back."""
    table_set = TableSet(table.sparkSession, path)
    table_set.replace({name: table})
    return table_set.read(name)
