"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible path."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Marker files and staging directories that Spark writes alongside the data.
_WRITER_MARKERS = ("_SUCCESS", "_temporary", ".spark-staging-*")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_matching_file(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob matches at least one file, ignoring directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return any(status.isFile() for status in file_system.globStatus(hadoop_path) or ())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically for every client."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def check_replaceable(spark: SparkSession, folder: str, *output_globs: str) -> None:
    """Raise if `folder` contains anything other than the job's `output_globs` and writer markers.

    Spark's overwrite mode deletes everything in the directory, so a mistyped path would lose data.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    allowed_globs = ",".join([*output_globs, *_WRITER_MARKERS])
    _, allowed_pattern = _resolve_hadoop_path(spark, f"{folder}/{{{allowed_globs}}}")
    if len(file_system.listStatus(hadoop_path)) > len(
        file_system.globStatus(allowed_pattern)
    ):
        raise FileExistsError(f"{folder} holds files that this job did not write")


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the part files in `folder` so that their suffix matches their actual format."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*{old_suffix}")

    def rename_part_file(status: JavaObject) -> None:
        src = status.getPath()
        _, dst = _resolve_hadoop_path(
            spark, src.toString().removesuffix(old_suffix) + new_suffix
        )
        if not file_system.rename(src, dst):
            raise OSError(f"could not rename {src.toString()}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename_part_file, file_system.globStatus(pattern)))


class OwnedFolder:
    """A directory created by this process, so removing it never deletes pre-existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
