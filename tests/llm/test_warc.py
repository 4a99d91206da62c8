"""Test WARC round trips. All pages, forged records and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
import pytest

from quayside.llm import queries
from quayside.llm.warc import extract_page_id, read_warc, write_warc
from tests.llm.support import generate_text, run_sample_sql, with_conflicting_columns
from tests.support import assert_tables_equal, collect_sorted_rows

DATE = "2024-03-09T00:00:00Z"


def make_warc_record(record_id: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


FORGED_RECORDS = make_warc_record("forged", b"not a record of the archive") * 20


def pages(spark, rows):
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(2))


def test_round_trip_returns_every_page(spark, sample):
    expected_sql = """SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
            IF(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
        FROM (SELECT *, IF(strlen(html) < 1000, page_id, max(page_id) OVER (PARTITION BY html)) original FROM pages)"""
    assert_tables_equal(
        queries.warc_round_trip(spark, sample), run_sample_sql(expected_sql)
    )


def test_round_trip_handles_revisits_and_edge_case_rows(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    html_rows = [
        (1, large_html),
        (9, large_html),
        (-3, large_html),
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    html_rows += [(None, "<p>"), (8, generate_text(1, 300_000))]
    pages(spark, [(n, None, html) for n, html in html_rows]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = sorted(
        ((n, (html or "").encode()) for n, html in html_rows),
        key=lambda row: (row[0] is None, row[0]),
    )
    assert collect_sorted_rows(queries.warc_round_trip(spark, str(tmp_path))) == [
        (
            n,
            len(data),
            hashlib.sha1(data).hexdigest(),
            *(("revisit", 9) if n in (1, -3) else ("response", None)),
        )
        for n, data in payloads
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_ignores_records_embedded_in_payloads_at_any_split_offset(
    spark, tmp_path, compress
):
    htmls = [
        (
            FORGED_RECORDS.decode()[: -4 if n % 2 else None]
            if n % 3
            else generate_text(n, 300) + "WARC/1.1\r\n"
        )
        for n in range(24)
    ]
    pages_df = pages(
        spark,
        [
            (n, f"http://example.org/ü {n}\r\nWARC/1.0", html)
            for n, html in enumerate(htmls)
        ],
    )
    output_dir = str(tmp_path / "a folder")
    files_df = write_warc(
        pages_df,
        output_dir,
        date=DATE,
        revisit_from_bytes=None,
        compress=compress,
        max_file_bytes=5000,
    )
    records_df = read_warc(spark, output_dir, range_bytes=257).select(
        extract_page_id("record_id"), "target_uri", "payload"
    )
    uri_template = "http://example.org/%C3%BC%20{}%0D%0AWARC/1.0"
    assert collect_sorted_rows(records_df) == [
        (n, uri_template.format(n), html.encode()) for n, html in enumerate(htmls)
    ]
    assert files_df.count() > 2 and sum(row.records for row in files_df.collect()) == 24


def test_reads_nested_and_corrupt_external_archives(spark, tmp_path):
    nested_archive = gzip.compress(make_warc_record("inner", b"x")) * 9
    gzip_members = [
        gzip.compress(make_warc_record(record_id, nested_archive), compresslevel=0)
        for record_id in ("a", "b")
    ]
    valid_record = make_warc_record("c", b"\x00\xff")
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record("d", FORGED_RECORDS)[:-50]
    )
    (tmp_path / "other.warc").write_bytes(b"<html>" + FORGED_RECORDS)
    (tmp_path / "one_member.warc.gz").write_bytes(gzip.compress(valid_record * 200_000))
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), range_bytes=300).select(
        "record_id", "offset", "record_type", "payload"
    )
    assert collect_sorted_rows(records_df) == [
        ("a", 0, "resource", nested_archive),
        ("b", len(gzip_members[0]), "resource", nested_archive),
        ("c", 0, "resource", b"\x00\xff"),
        (None, 0, "unreadable", None),
        (None, 0, "unreadable", None),
        (None, len(valid_record), "unreadable", None),
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_round_trips_long_url_and_payload_with_repeated_magic_bytes(
    spark, tmp_path, compress
):
    page = (
        1,
        "http://example.org/" + "a" * 50_000,
        "WARC/1.1\r\n" * 20_000 + " " * 9_000_000,
    )
    write_warc(
        pages(spark, [page, (2, "b", "c")]).coalesce(1),
        str(tmp_path / "out"),
        date=DATE,
        compress=compress,
    )
    records_df = read_warc(spark, str(tmp_path / "out")).select(
        extract_page_id("record_id"), "target_uri", "payload"
    )
    assert collect_sorted_rows(records_df) == [
        (*page[:2], page[2].encode()),
        (2, "b", b"c"),
    ]


def test_serialized_record_format(spark, tmp_path):
    write_warc(
        pages(spark, [(1, "http://example.org/", "hi")]),
        f"file://{tmp_path}/out",
        date=DATE,
    )
    [file] = (tmp_path / "out").iterdir()
    warc_header, http_header, payload, remainder = gzip.decompress(
        file.read_bytes()
    ).split(b"\r\n\r\n")
    assert warc_header.decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:quayside:page:1>",
        f"WARC-Date: {DATE}",
        "WARC-Target-URI: http://example.org/",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_header) + 6}",
    ]
    assert http_header.startswith(b"HTTP/1.1 200 OK") and (payload, remainder) == (
        b"hi",
        b"",
    )


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        write_warc(pages(spark, []), output_dir, date=DATE).isEmpty()
        and read_warc(spark, output_dir).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), output_dir, date=DATE)
