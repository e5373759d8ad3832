"""Read and write WARC 1.1 archives with payload deduplication.

A *capture* is a fetched page: `page_id`, `url`, `date`, `http_header` and `payload`. A payload's
first capture becomes a `response` record, and duplicates become `revisit` records that refer to it.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from reelstats.llm.corpus import deduplicate_by_id, text_or_empty
from reelstats.llm.tasks import (
    SUB_BATCH_BYTES,
    arrow_schema,
    map_texts,
    to_record_batch,
)
from reelstats.operators.joins import salted_join, stage_lookup, summary_join
from reelstats.storage.files import change_suffixes
from reelstats.storage.scratch import stage
from reelstats.workers import distribute_package

# Smaller payloads take less space than the revisit headers needed to reference them.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)

# Maps `read_archives` columns to WARC header fields. The page id is an extension field.
_HEADER_COLUMNS = {
    "page_id": "warc-page-id",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _HEADER_COLUMNS),
        "http_header binary",
        "payload binary",
    ]
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def pages_to_captures(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to captures dated `fetched_at` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Line breaks, tabs and
    spaces in URLs are percent-encoded, and a missing URL becomes `urn:page:<id>`.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = text_or_empty("url")
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(url, lit("")), concat(lit("urn:page:"), "page_id")).alias(
            "url"
        ),
        lit(date).alias("date"),
        lit(HTML_RESPONSE_HEADER).alias("http_header"),
        text_or_empty("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = 10_000,
    gzip_level: int = 1,
) -> None:
    """Write one record per capture to `.warc.gz` files in a new directory, with new WARC headers.

    Among identical payloads of at least `min_revisit_bytes`, the capture with the lowest `page_id`
    becomes the response and the rest become revisits. Captures with a null id are dropped and the
    rest are deduplicated by id. Empty input produces a directory with no records. Each record is a
    separate gzip member.

    Only headers are shuffled by digest. Spark commits the files, so task retries add no duplicates.
    """
    captures = deduplicate_by_id(captures, "page_id", "payload").withColumn(
        "digest", sha2("payload", 256)
    )
    revisits = stage_lookup(_find_revisits(captures, min_revisit_bytes), "revisits")
    records = captures.join(revisits.join_side, "page_id", "left").select(
        _record().alias("record")
    )

    def compress_batch(batch: pa.RecordBatch) -> list:
        return [
            [
                _gzip_without_last_byte(record, gzip_level)
                for record in batch["record"].to_pylist()
            ]
        ]

    gzip_members = map_texts(records, compress_batch, "member binary", text="record")
    gzip_members.select(col("member").cast("string")).write.options(
        maxRecordsPerFile=records_per_file, compression="none"
    ).text(output_dir, lineSep="\0")
    change_suffixes(captures.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from `.warc` and `.warc.gz` files, one task per file.

    Returns the capture columns plus `record_type`, `record_id` and the header's `stated_digest`.
    A missing page id defaults to the hash of the record id. A corrupt file raises an error.
    """
    distribute_package(spark)
    schema = arrow_schema(_RECORD_SCHEMA)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                try:
                    for rows in _iter_record_batches(content.as_py()):
                        yield to_record_batch(list(zip(*rows, strict=True)), schema)
                except (EOFError, OSError, KeyError, ValueError, zlib.error) as error:
                    raise ValueError(
                        f"{path} is not a whole WARC file: {error!r}"
                    ) from error

    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )
    records = files.select("path", "content").mapInArrow(parse_files, _RECORD_SCHEMA)
    page_id = coalesce(col("page_id").try_cast("long"), xxhash64("record_id"))
    return records.withColumn("page_id", page_id)


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join each revisit to the response with the same `stated_digest` and the lowest `page_id`.

    Adds that id as `refers_to` and copies `inherited_cols` from the response to the revisit. These
    columns are null if no response matches. Response records keep their own values.
    """
    is_revisit = col("record_type") == "revisit"
    digests = (
        records.filter(col("stated_digest").isNotNull())
        .groupBy("stated_digest")
        .agg(
            F.min(when(~is_revisit, col("page_id"))).alias("page_id"),
            count_if(is_revisit).alias("_revisits"),
        )
        .filter(col("_revisits") > 0)
    )
    originals = (
        records.filter(~is_revisit)
        .join(
            stage_lookup(digests, "revisited-digests").join_side,
            ["page_id", "stated_digest"],
        )
        .dropDuplicates(["page_id", "stated_digest"])
        .select(
            "stated_digest",
            "_revisits",
            col("page_id").alias("refers_to"),
            *inherited_cols,
        )
    )
    resolved = salted_join(
        records.filter(is_revisit).drop("refers_to", *inherited_cols),
        stage(originals, "originals"),
        ["stated_digest"],
        "left",
        weight="_revisits",
        spread_by="page_id",
    )
    responses = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return responses.unionByName(resolved.drop("_revisits"))


def rewrite_archives(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Deduplicate existing archives into a new directory and return the unresolved revisits.

    Revisits with no matching response cannot be rewritten because their payload is unknown.
    """
    resolved = resolve_revisits(
        stage(read_archives(spark, input_dir), "records"), "payload"
    )
    write_archives(resolved.filter(col("payload").isNotNull()), output_dir)
    return resolved.filter(col("payload").isNull())


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` of each capture with a duplicate payload, and the `original` header."""
    eligible = captures.filter(F.length("payload") >= min_bytes)
    headers = stage(
        eligible.select("page_id", "digest", "url", "date"), "capture-headers"
    )
    payloads = headers.groupBy("digest").agg(
        F.min(struct("page_id", "url", "date")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = stage_lookup(payloads.filter(col("copies") > 1), "repeated-payloads")
    return (
        summary_join(
            headers, duplicates, ["digest"], weight="copies", spread_by="page_id"
        )
        .filter(col("page_id") != col("original.page_id"))
        .select("page_id", "original")
    )


def _record() -> Column:
    """Serialize a capture as a binary WARC record, omitting null header fields."""
    original = col("original")
    is_revisit = original.isNotNull()
    original_id = _record_id(original.page_id, original.url, original.date)
    block = when(is_revisit, col("http_header")).otherwise(
        concat("http_header", "payload")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), col("date")),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, original_id),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": original.date,
        "Content-Type": when(
            F.length("http_header") > 0, "application/http; msgtype=response"
        ),
        "Content-Length": F.length(block),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    blank_line = lit(b"\r\n\r\n")
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, blank_line, block, blank_line)


def _record_id(*key_cols: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's record id."""
    return regexp_replace(
        md5(concat_ws(" ", *key_cols)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark restores as the line separator.

    A gzip member ends with its uncompressed size, whose last byte is nonzero from 16 MiB upward.
    In that case an empty member is appended so that the output still ends in a zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _iter_record_batches(content: bytes) -> Iterator[list[tuple]]:
    """Yield one file's response and revisit records in batches of a few megabytes."""
    stream = io.BytesIO(content)
    rows, batch_bytes = [], 0
    for fields, block in _iter_records(
        gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
    ):
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        body_offset = 0
        if fields.get("content-type", "").startswith("application/http"):
            blank_line = _BLANK_LINE_PATTERN.search(block)
            body_offset = blank_line.end() if blank_line else len(block)
        rows.append(
            (
                *map(fields.get, _HEADER_COLUMNS.values()),
                block[:body_offset],
                block[body_offset:],
            )
        )
        batch_bytes += len(block)
        if batch_bytes >= SUB_BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    if rows:
        yield rows


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise EOFError("the last record is cut off")
        yield fields, block
