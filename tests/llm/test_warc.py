"""Tests for reading and writing WARC files. All pages, URLs and corrupt files are synthetic."""

import gzip
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from reelstats.llm import queries, sql, warc
from tests.helpers import assert_matches_sql, make_df, rows
from tests.llm.texts import random_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5


def round_trip_archives(spark, records, archive_dir):
    pages_df = with_clashing_columns(make_df(spark, records, PAGES_SCHEMA))
    captures_df = warc.pages_to_captures(pages_df, datetime(2024, 6, 1, tzinfo=UTC))
    warc.write_archives(captures_df, str(archive_dir), records_per_file=3)
    return warc.read_archives(spark, str(archive_dir))


def read_gzip_members(archive_dir):
    """Yield each decompressed gzip member from the archives in a directory."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def make_external_record(record_type, name, digest, block):
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.org/{name}\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http;\r\n"
        f" msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )


def test_sample_matches_sql(spark, sample_landing):
    result = queries.warc_revisits(spark, sample_landing)
    assert_matches_sql(result, sql.ARCHIVED_PAYLOADS_SQL, sample_landing)


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, either_join
):
    payloads = [
        "x" * 99,
        "é" * 50,
        WARC_LIKE_PAYLOAD,
        "",
        None,
        random_text(50, seed=1),
    ]
    records = [(20 - i, f"u{i}", html) for i, html in enumerate(payloads * 5)]
    make_df(spark, records, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.warc_revisits(spark, str(tmp_path))
    assert_matches_sql(result, sql.ARCHIVED_PAYLOADS_SQL, str(tmp_path))
    assert result.filter("record_type = 'revisit'").count() == 12


def test_round_trip_preserves_payloads(spark, tmp_path):
    large_html = "<p>long</p>" * 1_600_000
    records = [
        (1, "a b\r\nX: y", WARC_LIKE_PAYLOAD),
        (2, None, WARC_LIKE_PAYLOAD),
        (3, "http://é", None),
        (4, "u", large_html),
    ]
    archived_df = round_trip_archives(
        spark,
        [*records, records[0], (None, "no id", WARC_LIKE_PAYLOAD)],
        tmp_path / "out",
    )
    resolved_df = warc.resolve_revisits(archived_df, "payload")
    assert rows(resolved_df, "page_id", "url", "refers_to", "payload") == [
        (1, "a%20b%0D%0AX:%20y", None, WARC_LIKE_PAYLOAD.encode()),
        (2, "urn:page:2", 1, WARC_LIKE_PAYLOAD.encode()),
        (3, "http://é", None, b""),
        (4, "u", None, large_html.encode()),
    ]


def test_records_are_gzip_members_and_revisit_references_response(spark, tmp_path):
    round_trip_archives(
        spark,
        [(1, "http://a/", "x" * 100), (2, "http://b/", "x" * 100)],
        tmp_path / "out",
    )
    response, revisit = sorted(
        member.decode() for member in read_gzip_members(tmp_path / "out")
    )
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith("x" * 100 + "\r\n\r\n") and "x" * 100 not in revisit
    record_id = re.search(r"WARC-Record-ID: (<urn:uuid:[0-9a-f-]{36}>)", response)[1]
    assert {
        f"WARC-Refers-To: {record_id}",
        "WARC-Refers-To-Target-URI: http://a/",
        "WARC-Refers-To-Date: 2024-06-01T00:00:00Z",
        f"WARC-Profile: {warc.REVISIT_PROFILE}",
        f"Content-Length: {len(warc.HTML_RESPONSE_HEADER)}",
    } <= set(revisit.split("\r\n"))


def test_external_archives_are_rewritten_with_new_headers(spark, tmp_path):
    header = "HTTP/1.1 404 Gone\r\n\r\n"
    body = "b" * 200
    (tmp_path / "one.warc").write_text(
        make_external_record("request", "asked", "-", "GET /")
        + make_external_record("response", "first", "B", header + body)
        + make_external_record("revisit", "orphan", "UNKNOWN", header)
    )
    second_archive = make_external_record("revisit", "again", "B", header)
    second_archive += make_external_record(
        "response", "whole-again", "B", header + body
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(second_archive.encode()))

    unresolved_df = warc.rewrite_archives(spark, str(tmp_path), str(tmp_path / "new"))
    assert rows(unresolved_df, "url") == [("http://example.org/orphan",)]
    rewritten_df = warc.read_archives(spark, str(tmp_path / "new"))
    assert rows(rewritten_df, "record_type", "http_header", "payload") == [
        ("response", header.encode(), body.encode()),
        *[("revisit", header.encode(), b"")] * 2,
    ]
    assert all(
        digest.startswith("sha256:")
        for (digest,) in rows(rewritten_df, "stated_digest")
    )


def test_truncated_file_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_text(
        make_external_record("response", "a", "A", "x" * 50)[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        rows(warc.resolve_revisits(round_trip_archives(spark, [], tmp_path / "out")))
        == []
    )
