"""Write web pages to WARC archives, and read archives in parallel by byte range.

A range's first record boundary cannot be determined locally, because payloads may contain the magic bytes
or even whole records. Each task therefore emits every well-formed candidate with its successor's offset.
The real records are those reachable from the start of the file by following successors. They are found by
pointer jumping, first within each range and then across ranges using joins.

Tasks open files directly through PyArrow, so archives can be on HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns
from quayside.functions.joins import lookup_join
from quayside.llm.bloom import build_bloom_filter
from quayside.llm.tasks import map_rows
from quayside.llm.warc_format import (
    FileRange,
    Record,
    build_record,
    resolve_uri,
    split_http,
)
from quayside.session import checkpointed
from quayside.sources.files import Folder

UNREADABLE = "unreadable"

_ID_PREFIX = "urn:quayside:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TASK_BYTES = 64 * 2**20
_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_sha1 string, headers map<string, string>, http_headers map<string, string>, payload binary"
)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record id written by :func:`write_warc`. Other ids return null."""
    return F.regexp_extract(record_id, rf"^<{_ID_PREFIX}(-?\d+)>$", 1).try_cast("long")


def _build_page_record(
    date: str,
    compress: bool,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None = None,
) -> bytes:
    is_revisit = original_id is not None
    record_id = uuid.uuid4().urn if page_id is None else f"{_ID_PREFIX}{page_id}"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, string.punctuation) if url else record_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Refers-To": f"<{_ID_PREFIX}{original_id}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return build_record(
        fields, http_header if is_revisit else http_header + payload, compress
    )


def _write_files(
    folder: str, date: str, compress: bool, max_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write a task's files to hidden temporary paths and commit each by renaming, so retries are idempotent."""
    filesystem, root = resolve_uri(folder)
    records = (_build_page_record(date, compress, *page) for page in pages)
    for file_idx, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():05}-{file_idx:03}.warc{'.gz' if compress else ''}"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        count = 0
        size = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for record in chain([first_record], records):
                count, size = count + 1, size + file.write(record)
                if size >= max_bytes:
                    break
        filesystem.move(temp_path, f"{root}/{name}")
        yield f"{folder}/{name}", count, size


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Set ``original`` on each duplicate page to the largest ``page_id`` with the same payload.

    Only likely duplicates are shuffled. The join key includes their own id, so a common payload causes no skew.
    """
    digest_expr = "unhex(sha2(payload, 256))"
    digests = checkpointed(
        pages.filter(f"length(payload) >= {min_bytes}").selectExpr(
            "page_id", f"{digest_expr} AS digest"
        )
    )
    groups = checkpointed(
        aggregate(
            digests, ["digest"], original="max(page_id)", pages="count(*)"
        ).filter("pages > 1")
    )
    duplicates = lookup_join(digests, groups.drop("pages"), ["digest"], "inner").filter(
        "page_id < original"
    )
    duplicates = checkpointed(duplicates.distinct())
    candidates, non_candidates = build_bloom_filter(duplicates, "page_id").split(pages)
    resolved = with_columns(candidates, digest=digest_expr).join(
        duplicates.hint("merge"), ["page_id", "digest"], "left"
    )
    return resolved.unionByName(non_candidates, allowMissingColumns=True).select(
        *pages.columns, "original"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    date: str,
    revisit_from_bytes: int | None = 1000,
    compress: bool = True,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``folder``, which must not exist.

    Returns each file's ``path``, ``records`` and ``bytes``. ``date`` is the capture time in ISO format.
    Payloads of at least ``revisit_from_bytes`` are deduplicated: the largest ``page_id`` is stored as a
    response and the rest as revisit records that refer to it. Pass None to disable deduplication.
    With ``compress``, each record is a separate gzip member.

    A null ``html`` is written as an empty payload. A missing ``url`` defaults to the record id, and other URLs
    are percent-encoded as needed for a header. A page without an id becomes a response with a random record id.
    Duplicate rows each get a record. Memory use scales with the largest page, not with file size.
    """
    folder = folder.rstrip("/")
    if Folder(pages.sparkSession, folder).exists(""):
        raise FileExistsError(folder)
    filesystem, root = resolve_uri(folder)
    filesystem.create_dir(root)
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    if revisit_from_bytes is not None:
        payloads = _mark_duplicate_payloads(payloads, revisit_from_bytes)
    write_partition = partial(_write_files, folder, date, compress, max_file_bytes)
    return checkpointed(
        map_rows(
            payloads.sortWithinPartitions("page_id"),
            write_partition,
            "path string, records long, bytes long",
        )
    )


def _iter_file_ranges(
    ranges: Iterator[tuple], range_bytes: int
) -> Iterator[tuple[str, int, int, FileRange]]:
    """For each (path, offset), read the file from that offset to the end of the byte range containing it."""
    for path, offset in ranges:
        filesystem, file_path = resolve_uri(path)
        end = (offset // range_bytes + 1) * range_bytes
        with filesystem.open_input_file(file_path) as file:
            yield path, offset, min(end, file.size()), FileRange(
                file, offset, end - offset
            )


def find_range_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find each offset's first successor outside ``offsets``, which must be sorted."""
    pointers = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return successors[pointers]


def _find_candidates(range_bytes: int, ranges: Iterator[tuple]) -> Iterator[tuple]:
    for path, _, _, file_range in _iter_file_ranges(ranges, range_bytes):
        candidates = (
            (offset, file_range.record_at(offset, with_block=False))
            for offset in file_range.magic_offsets()
        )
        links = np.array(
            [(offset, record.successor) for offset, record in candidates if record],
            np.int64,
        ).reshape(-1, 2)
        for (offset, successor), exit_offset in zip(
            links.tolist(), find_range_exits(*links.T).tolist()
        ):
            yield path, offset, successor, exit_offset


def _find_range_entries(
    file_starts: DataFrame, candidates: DataFrame, range_bytes: int, max_ranges: int
) -> DataFrame:
    """Return the ``path`` and ``offset`` at which the record chain from each file's start enters each range.

    After n iterations, pointers span 2**n ranges and the first 2**n entry points of each chain are known.
    """
    join_keys = ["path", "offset"]
    pointers = candidates.filter(
        f"exit div {range_bytes} > offset div {range_bytes}"
    ).select(*join_keys, "exit")
    entries = file_starts.union(pointers.select("path", "exit")).distinct()
    pointers = pointers.join(entries.hint("merge"), join_keys, "left_semi")
    reachable = file_starts
    for _ in range((max_ranges - 1).bit_length()):
        pointers = checkpointed(pointers).hint("merge")
        reachable = checkpointed(
            reachable.union(
                reachable.join(pointers, join_keys).select("path", "exit")
            ).distinct()
        )
        next_pointers = pointers.toDF("path", "exit", "beyond")
        pointers = pointers.join(next_pointers, ["path", "exit"]).selectExpr(
            *join_keys, "beyond AS exit"
        )
    return reachable


def _declared_sha1(fields: dict[str, str]) -> str | None:
    algorithm, _, value = fields.get("warc-payload-digest", "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and len(value) == 32
        and not value.strip(string.ascii_uppercase + "234567")
    ):
        return base64.b32decode(value).hex()
    return value.lower() if algorithm == "SHA1" else None


def _record_columns(record: Record) -> tuple:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    header_values = (
        fields.get(f"warc-{name}")
        for name in ("type", "record-id", "refers-to", "target-uri")
    )
    return (
        *header_values,
        _declared_sha1(fields),
        fields,
        *(split_http(record.block) if is_http else (None, record.block)),
    )


def _read_ranges(range_bytes: int, entries: Iterator[tuple]) -> Iterator[tuple]:
    for path, offset, end, file_range in _iter_file_ranges(entries, range_bytes):
        while offset < end:
            if not (record := file_range.record_at(offset, with_block=True)):
                yield path, offset, *_record_columns(
                    Record({"warc-type": UNREADABLE}, None, end)
                )
                break
            yield path, offset, *_record_columns(record)
            offset = record.successor


def read_warc(
    spark: SparkSession, path: str, *, range_bytes: int = 2 * 2**20
) -> DataFrame:
    """Read plain or per-record gzipped archives from ``path`` (a file, folder or glob), one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``target_uri``,
    the declared ``payload_sha1`` in hex, all ``headers``, ``http_headers`` and ``payload``. A corrupt or
    truncated file produces one row of type ``unreadable`` at the offset from which the rest of the file
    cannot be verified. Empty files and folders produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("path", "length")
    )
    total_bytes, max_file_bytes = files.selectExpr(
        "coalesce(sum(length), 0)", "coalesce(max(length), 1)"
    ).first()
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    ranges = files.selectExpr(
        "path", f"explode(sequence(0, length - 1, {range_bytes})) AS offset"
    ).repartition(num_partitions)
    candidate_schema = "path string, offset long, successor long, exit long"
    candidates = checkpointed(
        map_rows(ranges, partial(_find_candidates, range_bytes), candidate_schema)
    )
    entries = _find_range_entries(
        files.selectExpr("path", "0L AS offset"),
        candidates,
        range_bytes,
        -(-max_file_bytes // range_bytes),
    )
    return map_rows(
        entries.repartition(num_partitions),
        partial(_read_ranges, range_bytes),
        _RECORD_SCHEMA,
    )
