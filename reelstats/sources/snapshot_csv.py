"""Read and write the CSV snapshot passed from the fetch job to the load job.

A snapshot is a folder of files, each with a header and records of the 19 snapshot columns. Fields
may span lines, so the files are not splittable. The writers limit records per file for that reason.

They also keep two snapshots under one path, as a `TableSet` does: a new one is written alongside
the current one and replaces it only when it is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from reelstats.functions.measures import finite
from reelstats.functions.parsing import parse_as
from reelstats.schemas import BIGINT, DOUBLE, SNAPSHOT_SCHEMA, STRING, struct
from reelstats.storage import files
from reelstats.storage.table_set import SIDES, TableLoadError, TableSet

# About one input split of typical records.
RECORDS_PER_FILE = 200_000
# The parser preallocates this many fields per record when reading externally written files.
MAX_FOREIGN_FIELDS = 250_000

_TABLE_NAME = "snapshot"
_RAW_RECORD_COLUMN = "raw_record"

# CSV header names for the snapshot columns, in schema order.
HEADER = (
    "video_id",
    "channelTitle",
    "title",
    "description",
    "tags",
    "publishedAt",
    "viewCount",
    "likeCount",
    "favouriteCount",
    "commentCount",
    "duration",
    "definition",
    "caption",
    "publishDayName",
    "durationSecs",
    "tagsCount",
    "likeRatio",
    "commentRatio",
    "titleLength",
)

# Embedded quotes are doubled and only a line feed ends a record. Backslashes, carriage returns and
# leading or trailing spaces are treated as data.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The same CSV dialect as regexes. The quantifiers are possessive, so matching takes linear time and
# constant stack space. An unclosed quote extends to the end of its file.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_TRUNCATED_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
_DECLARED_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(HEADER) - 1}}}+"
)


class EmptySnapshotError(ValueError):
    """Raised when there are no rows to export. Loading such a snapshot would empty the warehouse."""


def read_snapshot(
    spark: SparkSession, path: str, with_file_id: bool = False
) -> DataFrame:
    """Read a snapshot with the declared schema, matching fields by position.

    `path` is a folder that this module wrote, or any CSV file or folder of them, with LF or CRLF
    line endings. Empty, missing or unparseable fields become null and extra fields are ignored, so
    malformed records do not fail the read. Set `with_file_id` if `unpack_files` wrote with that
    option.

    Raises `FileNotFoundError` if the path has no committed snapshot.
    """
    prefix_columns = {"file_id": BIGINT} if with_file_id else {}
    column_types = {**prefix_columns, **dict.fromkeys(HEADER, STRING)}
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="PERMISSIVE", charToEscapeQuoteEscaping='"'
    )
    table_set = TableSet(spark, path)
    if table_set.release():
        raw_df = reader.csv(table_set.location(_TABLE_NAME), struct(**column_types))
    elif _has_committed_files(spark, path):
        reader = reader.options(
            maxColumns=MAX_FOREIGN_FIELDS,
            columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
            columnPruning=False,
        )
        raw_df = _strip_crlf(
            reader.csv(path, struct(**column_types, **{_RAW_RECORD_COLUMN: STRING}))
        )
    else:
        raise FileNotFoundError(f"{path} holds no finished snapshot")
    typed_columns = [
        parse_as(col(name), field.dataType).alias(field.name)
        for name, field in zip(HEADER, SNAPSHOT_SCHEMA, strict=True)
    ]
    return raw_df.select(*prefix_columns, *typed_columns)


def write_snapshot(
    snapshot: DataFrame,
    path: str,
    run_id: int | None = None,
    *,
    allow_empty: bool = False,
) -> None:
    """Write wide rows as the snapshot under `path`, atomically replacing the previous one.

    If the write fails, or has no rows and `allow_empty` is not set, the previous snapshot is kept.
    The format cannot represent NaN or infinity, so those values are written as null.
    """

    def overwrite(df: DataFrame, folder: str) -> None:
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.mode(
            "overwrite"
        )
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(folder)
        if not (allow_empty or observation.get["rows"]):
            raise EmptySnapshotError(
                f"there are no rows to replace the snapshot in {path} with"
            )

    columns = [
        finite(col(field.name)) if field.dataType == DOUBLE else col(field.name)
        for field in SNAPSHOT_SCHEMA
    ]
    _replace_snapshot(snapshot.select(*columns).toDF(*HEADER), path, run_id, overwrite)


def export_run(feed_df: DataFrame, run_id: int, path: str) -> None:
    """Write one run of the feed with `write_snapshot`. An empty run raises before any write."""
    run_df = feed_df.filter(col("run_id") == run_id)
    if run_df.isEmpty():
        raise EmptySnapshotError(f"the feed has no rows of run {run_id}")
    write_snapshot(run_df, path, run_id)


def split_records(snapshot_files: DataFrame) -> DataFrame:
    """Split CSV files stored as table rows into raw `record`s, skipping headers and blank lines.

    CRLF line endings are detected from each file's header.
    """
    records = posexplode(regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0))
    is_crlf = substring_index("csv_text", "\n", 1).endswith("\r").alias("crlf")
    record = col("record")
    stripped_record = when(col("crlf"), _strip_trailing_cr(record)).otherwise(record)
    return (
        snapshot_files.select("file_id", "csv_text", is_crlf)
        .select("file_id", "crlf", records.alias("record_no", "record"))
        .withColumn("record", stripped_record)
        .filter((col("record_no") > 0) & (record != ""))
        .drop("crlf")
    )


def split_fields(record: Column) -> Column:
    """Split a raw record into an array of all its fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the result is empty."""
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def unpack_files(
    snapshot_files: DataFrame, path: str, with_file_id: bool = False
) -> None:
    """Write CSV files stored as table rows back out as a snapshot, replacing the previous one.

    The declared fields of each record are copied verbatim, even if malformed, but into evenly sized
    files: millions of small files would cost more to list than to read, and a huge one would be
    read by one task. With `with_file_id`, each record is prefixed with its source file id.
    """

    def overwrite(df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            folder
        )

    prefix_columns = ["file_id"] if with_file_id else []
    records_df = split_records(snapshot_files).withColumn(
        "record", regexp_extract("record", _DECLARED_FIELDS_PATTERN, 0)
    )
    record = col("record")
    # Close any quote left open by a truncated file, so later records are not parsed into that field.
    repaired_record = when(
        record.rlike(_TRUNCATED_RECORD_PATTERN), concat(record, lit('"'))
    ).otherwise(record)
    # The lower 33 bits of this id are the row number within the partition.
    is_first_in_file = monotonically_increasing_id() % (1 << 33) % RECORDS_PER_FILE == 0
    header = when(is_first_in_file, ",".join([*prefix_columns, *HEADER]))
    lines_df = records_df.select(
        concat_ws("\n", header, concat_ws(",", *prefix_columns, repaired_record))
    )
    _replace_snapshot(lines_df, path, None, overwrite)


def _replace_snapshot(
    df: DataFrame,
    path: str,
    run_id: int | None,
    overwrite: Callable[[DataFrame, str], None],
) -> None:
    files.check_replaceable(df.sparkSession, path, *SIDES)
    try:
        TableSet(df.sparkSession, path).replace(
            {_TABLE_NAME: df}, run_id, overwrite=overwrite
        )
    except TableLoadError as error:
        raise error.failures[_TABLE_NAME] from None


def _has_committed_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a `_SUCCESS` marker, or data files and no write in progress."""
    if files.exists(spark, f"{path}/_SUCCESS") or files.has_matching_file(spark, path):
        return True
    write_in_progress = files.exists(spark, f"{path}/_temporary")
    return not write_in_progress and files.has_matching_file(spark, f"{path}/[!_.]*")


def _strip_crlf(parsed_df: DataFrame) -> DataFrame:
    """Remove the carriage return that a CRLF line ending leaves in a record's last field.

    In a record with missing fields, the last one may be quoted text that itself ends in a carriage
    return. The two cases can only be distinguished from the raw record, which the parser keeps in
    the corrupt record column.
    """
    raw_record = regexp_replace(_RAW_RECORD_COLUMN, r"\A[\r\n]++|\r?\n?\z", "")
    is_blank_line = col(HEADER[0]).eqNullSafe("\r") & col(
        _RAW_RECORD_COLUMN
    ).eqNullSafe("")
    non_blank_df = parsed_df.withColumn(_RAW_RECORD_COLUMN, raw_record).filter(
        ~is_blank_line
    )
    *leading_columns, last_column = HEADER
    column_exprs = {
        name: when(col(_RAW_RECORD_COLUMN).isNull(), col(name)).otherwise(
            unquote_field(get(_RAW_RECORD_COLUMN, position))
        )
        for position, name in enumerate(leading_columns)
    }
    return non_blank_df.withColumn(
        _RAW_RECORD_COLUMN, split_fields(col(_RAW_RECORD_COLUMN))
    ).withColumns({**column_exprs, last_column: _strip_trailing_cr(col(last_column))})


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
