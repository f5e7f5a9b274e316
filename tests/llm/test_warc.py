from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import shutil

import pytest
from pyspark.errors import PythonException

from adtally.errors import ConflictError
from adtally.llm.warc import resolve_captures, read_archives, write_archives
from adtally.llm.warc_format import gzip_member, read_records
from tests.llm.corpus import generate_text, table
from tests.support import to_multiset

EDGE_CASE_PAYLOAD = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\x00😀"
PAGES = [
    (5, "http://example.com/a", EDGE_CASE_PAYLOAD),
    (3, "http://example.com/b c\r\nWARC-Type: revisit", EDGE_CASE_PAYLOAD),
    (None, "http://example.com/é", EDGE_CASE_PAYLOAD),
    *[(8, None, None)] * 2,
    *[(9, "", "")] * 2,
    (-(2**63), "http://example.com/long", generate_text(1, 200_000)),
    (8, "http://example.com/same-id", "other"),
    (None, None, "only without an id"),
]


def member(payload: bytes, **fields: str) -> bytes:
    return gzip_member({"WARC-Type": "resource", **fields}, payload, 6)


def expected_captures(min_revisit_bytes: int) -> list[tuple]:
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            other_id for other_id, _, text in PAGES if (text or "") == (html or "")
        ]
        canonical_id = min(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        is_revisit = len(payload) >= min_revisit_bytes and page_id != canonical_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return rows


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, least_bytes):
    archive_dir = str(tmp_path / "web archives")
    pages = table(spark, "pages", PAGES)
    manifest = write_archives(
        pages, archive_dir, revisit_from_bytes=least_bytes, archive_bytes=500
    )
    assert manifest.count() > 3

    records = read_archives(spark, archive_dir)
    captures = resolve_captures(records).collect()
    assert to_multiset([row[:5] for row in captures]) == to_multiset(
        expected_captures(least_bytes)
    )
    assert "http://example.com/b%20c%0D%0AWARC-Type:%20revisit" in {
        row.url for row in captures
    }
    stored_payloads = {
        bytes(row.payload)
        for row in records.where("record_type = 'response'").collect()
    }
    assert stored_payloads == {(html or "").encode() for *_, html in PAGES}
    with pytest.raises(ConflictError):
        write_archives(pages, archive_dir)


def test_ignores_orphan_files_from_failed_attempts(spark, tmp_path):
    write_archives(table(spark, "pages", PAGES[:3]), str(tmp_path))
    shutil.copy(next(tmp_path.glob("*.warc.gz")), tmp_path / "part-lost.warc.gz")
    assert read_archives(spark, str(tmp_path)).count() == 3


def test_each_record_is_a_standard_gzip_member_at_its_offset():
    payloads = [
        b"",
        random.Random(1).randbytes(300_000),
        b"\0" * 5_000_000,
        b"\r\n\r\n",
    ]
    archive = b"".join(map(member, payloads))
    records = list(read_records(io.BytesIO(archive)))
    assert [record.payload for record in records] == payloads
    for record in records:
        decompressed = gzip.decompress(archive[record.offset :][: record.length])
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            record.payload + b"\r\n\r\n"
        )


def test_parses_folded_fields_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest: sha256:{digest}\r\nNote: a\r\n b\r\nCONTENT-LENGTH: 3"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode()))
    )
    assert (record.payload, record.fields["note"], record.problem) == (
        b"abc",
        "a b",
        None,
    )


def altered(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(b"payload")).replace(old, new))


# Deliberately corrupted records, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block does not match": altered(b"payload", b"pAyload"),
    "payload does not match": member(
        b"payload", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
    ),
    "unknown algorithm": altered(b"sha1:", b"crc:"),
    "does not end where": altered(b"Length: 7", b"Length: 6"),
    "where Content-Length says": altered(b"Length: 7", b"Length: 999999999999"),
    "no number": altered(b"Length: 7", b"Length: -7"),
    "no WARC record": altered(b"WARC/1.1", b"HTTP/1.1"),
    "no end": gzip.compress(b"WARC/1.1"),
    "incorrect data check": member(b"payload")[:-8] + bytes(8),
    "incorrect header check": b"junk \x1f\x8b\x08 junk" * 9000,
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_corrupt_record_is_reported_without_affecting_others(problem):
    archive = member(b"before") + CORRUPT_RECORDS[problem] + member(b"after")
    before, corrupt, after = read_records(io.BytesIO(archive))
    assert (before.payload, corrupt.payload, after.payload) == (
        b"before",
        None,
        b"after",
    )
    assert problem in corrupt.problem and corrupt.length == len(
        CORRUPT_RECORDS[problem]
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "other.warc.gz").write_bytes(member(b"whole") + member(b"cut")[:-20])
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.problem for row in rows] == [None, "the archive ends inside a record"]
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(tmp_path)).collect()
