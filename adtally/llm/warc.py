"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

from __future__ import annotations

import functools
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.support import files
from adtally.llm.support.frames import broadcast_if_small, text_bytes
from adtally.llm.support.scratch import ScratchSpace, store, write_table
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch,
    monotonic_ids,
)
from adtally.llm.warc_format import (
    Record,
    RecordError,
    gzip_member,
    read_records,
    sha1_base32,
)
from adtally.operators.joins import join_summary
from adtally.sources.folders import Folder

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20

_RECORDS_SCHEMA = """
    file string, offset bigint, length bigint, record_type string, record_id string,
    refers_to_record string, page_id bigint, url string, captured_at string,
    payload_bytes bigint, payload_digest string, problem string
"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime(1970, 1, 1),
    revisit_from_bytes: int = 0,
    archive_bytes: int = 1 << 28,
    level: int = 6,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return the archive manifest.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least
    `revisit_from_bytes` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisits of it. Null ids sort last, and rows with the same id and payload as the
    response are also responses. A null url is written as about:blank, and spaces and control
    characters are percent-encoded. Other columns are ignored. Empty input gives an empty manifest.

    Only ids and digests are shuffled to find the revisits. `captured_at` is in UTC.
    """
    spark = pages.sparkSession
    folder = files.validate_output_folder(spark, folder)
    content = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        text_bytes("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    page_key = F.struct(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("content_hash")
    )
    with ScratchSpace(spark, "revisits") as scratch:
        candidates = content.where(F.length("payload") >= revisit_from_bytes)
        revisits = scratch.store(
            _find_revisits(scratch.store(candidates.select(page_key.alias("page"))))
        )
        keyed_pages = content.select(page_key.alias("page"), "url", "payload")
        with_original_id = keyed_pages.join(
            broadcast_if_small(revisits), "page", "left"
        )
        records = with_original_id.select("page.*", "url", "payload", "original_id")
        date = f"{captured_at.replace(microsecond=0, tzinfo=None).isoformat()}Z"
        write = functools.partial(_write_partition, folder, date, archive_bytes, level)
        manifest = map_batches(
            records, write, "file string, n_records bigint, file_bytes bigint"
        )
        return write_table(manifest, f"{folder}/{files.MANIFEST}")


def read_archives(
    spark: SparkSession, folder: str, strict: bool = True, with_payloads: bool = True
) -> DataFrame:
    """Return one row per WARC record in `folder`. Each archive is read sequentially by one task.

    Reads the archives listed in the manifest, or all `*.warc.gz` files if there is none. Every
    record's framing and its block and payload digests are verified. A corrupt record fails the job
    if `strict`; otherwise it yields a row with its location and `problem`, and reading continues.
    `payload_digest` is a Base32 SHA-1. A revisit carries its original's digest but no payload.
    """
    location = Folder(spark, folder)
    if location.exists(files.MANIFEST):
        archives = spark.read.parquet(f"{location.path}/{files.MANIFEST}").select(
            F.concat(F.lit(f"{location.path}/"), "file").alias("path"), "file_bytes"
        )
    else:
        reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{_SUFFIX}")
        archives = reader.load(location.path).selectExpr("path", "length AS file_bytes")
    read = functools.partial(_read_partition, strict)
    schema = f"{_RECORDS_SCHEMA}, payload binary" if with_payloads else _RECORDS_SCHEMA
    return map_batches(files.repartition_by_file_size(archives), read, schema)


def resolve_captures(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, resolving each revisit to its original response.

    Revisits are joined to responses on the referenced record id and payload digest. Each gets the
    response's `payload_bytes`, and its page id as `refers_to`. Both are null if there is no match.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit")).drop(
        "payload"
    )
    captures = store(captures, "captures")
    responses = captures.where(F.col("record_type") == "response")
    join_keys = ["refers_to_record", "payload_digest"]
    originals = (
        responses.withColumn("refers_to_record", F.col("record_id"))
        .groupBy(join_keys)
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = captures.where(F.col("record_type") == "revisit").drop("payload_bytes")
    revisits = join_summary(revisits, originals, join_keys, "left")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return duplicate pages with `original_id`, the smallest page id that has the same payload."""
    page_hashes = pages.select("page", "page.*")
    originals = (
        page_hashes.groupBy("content_hash")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original_id"))
    duplicates = join_summary(page_hashes, originals, "content_hash").where(
        ~is_original
    )
    return duplicates.select("page", "original_id").distinct()


def _write_partition(
    folder: str, date: str, archive_bytes: int, level: int, batches: Batches
) -> Iterator[Columns]:
    batches = rebatch(batches, "payload", _BATCH_BYTES)
    pages = (page for batch in batches for page in batch.to_pylist())
    members = (_serialize_page(date, level, **page) for page in pages)
    for file_number, first_member in zip(monotonic_ids(), members):
        file_name = files.attempt_file_name(file_number, _SUFFIX)
        n_records = 0
        file_bytes = 0
        with files.create_file(f"{folder}/{file_name}") as archive:
            for member in itertools.chain([first_member], members):
                file_bytes += archive.write(member)
                n_records += 1
                if file_bytes >= archive_bytes:
                    break
        yield {
            "file": [file_name],
            "n_records": [n_records],
            "file_bytes": [file_bytes],
        }


def _serialize_page(
    date: str,
    level: int,
    page_id: int | None,
    content_hash: bytes,
    url: bytes,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id is not None
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url.decode(errors="replace")
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content_hash),
        "WARC-Date": date,
        "WARC-Target-URI": uri or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, content_hash) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    return gzip_member(fields, block, level)


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    """Build a deterministic record id, so a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_hash.hex()}').urn}>"


def _read_partition(strict: bool, batches: Batches) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        buffer, buffered_bytes = [], 0
        with files.open_file(path) as archive:
            for record in read_records(archive):
                if record.problem and strict:
                    raise RecordError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                buffer.append(record)
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield _record_columns(path, buffer)
                    buffer, buffered_bytes = [], 0
        yield _record_columns(path, buffer)


def _record_columns(path: str, records: list[Record]) -> Columns:
    def get_header_values(name: str) -> list[str | None]:
        return [record.fields.get(name) for record in records]

    payloads = [record.payload for record in records]
    return {
        "file": [path] * len(records),
        "offset": [record.offset for record in records],
        "length": [record.length for record in records],
        "record_type": get_header_values("warc-type"),
        "record_id": get_header_values("warc-record-id"),
        "refers_to_record": get_header_values("warc-refers-to"),
        "page_id": [
            _parse_int_or_none(value) for value in get_header_values("warc-page-id")
        ],
        "url": get_header_values("warc-target-uri"),
        "captured_at": get_header_values("warc-date"),
        "payload_bytes": [
            None if payload is None else len(payload) for payload in payloads
        ],
        "payload_digest": [
            (
                digest and digest.partition(":")[2]
                if payload is None
                else sha1_base32(payload)
            )
            for payload, digest in zip(
                payloads, get_header_values("warc-payload-digest")
            )
        ],
        "problem": [record.problem for record in records],
        "payload": payloads,
    }


def _parse_int_or_none(value: str | None) -> int | None:
    """Parse a bigint or return None, since other crawlers use other id formats in WARC-Page-ID."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None
