"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class RecordError(ValueError):
    """Raised when a gzip member does not contain exactly one complete, uncorrupted WARC record."""


@dataclass(frozen=True)
class Record:
    """A record read from the `length`-byte gzip member at `offset`. Field names are lowercased."""

    offset: int
    length: int
    fields: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting null fields."""
    framing = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    fields = {**fields, **framing}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records in order, holding only one in memory at a time.

    A corrupt member yields a record with only its location and `problem`, then reading resumes at
    the next member.
    """
    reader = _GzipMemberReader(file)
    while reader.has_more():
        offset = reader.offset
        try:
            fields, block = _parse_record(reader.inflate())
            payload = _verified_payload(fields, block)
        except (RecordError, zlib.error) as error:
            reader.resume_after(offset)
            yield Record(offset, reader.offset - offset, problem=str(error))
        else:
            yield Record(offset, reader.offset - offset, fields, payload)


class _GzipMemberReader:
    """A cursor over the gzip members of a file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._unread = b""

    @property
    def offset(self) -> int:
        return self._file.tell() - len(self._unread)

    def has_more(self) -> bool:
        self._unread = self._unread or self._file.read(_READ_BYTES)
        return bool(self._unread)

    def inflate(self) -> Iterator[bytes]:
        """Decompress the next member in bounded chunks, regardless of its compression ratio."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            had_input = self.has_more()
            chunk = decompressor.decompress(self._unread, _READ_BYTES)
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if not (chunk or had_input):
                raise RecordError("the archive ends inside a record")
            yield chunk

    def resume_after(self, offset: int) -> None:
        """Seek to the first gzip member after `offset` that starts a WARC record, or to EOF."""
        while True:
            self._file.seek(offset + 1)
            buffer = self._file.read(_READ_BYTES)
            magic_index = buffer.find(_GZIP_MAGIC)
            if magic_index == 0 and _is_record_start(buffer):
                self._unread = buffer
                return
            if magic_index < 0 and len(buffer) < _READ_BYTES:
                self._unread = b""
                return
            offset += (
                max(magic_index, 1)
                if magic_index >= 0
                else len(buffer) - len(_GZIP_MAGIC)
            )


def _is_record_start(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WBITS).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False


def _parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """A member's fields and block. Only Content-Length says where the block ends."""
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        chunk = next(chunks, None)
        if chunk is None or len(content) > _MAX_HEADER_BYTES:
            raise RecordError("the header has no end")
        content += chunk
    fields = _parse_header(content[:header_end].decode(errors="replace"))
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise RecordError("Content-Length is missing or no number")
    start = header_end + len(_BLANK_LINE)
    end = start + int(length)
    for chunk in chunks:
        content += chunk
        if len(content) > end + len(_BLANK_LINE):
            break
    if content[end:] != _BLANK_LINE:
        raise RecordError("the block does not end where Content-Length says")
    return fields, bytes(memoryview(content)[start:end])


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    if not version.startswith("WARC/"):
        raise RecordError("the member holds no WARC record")
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _verified_payload(fields: Mapping[str, str], block: bytes) -> bytes | None:
    """Verify the digests and return the block without any HTTP header, or None for a revisit."""
    _verify_digest("block", fields.get("warc-block-digest"), block)
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest("payload", fields.get("warc-payload-digest"), payload)
    return payload


def _verify_digest(part_name: str, labelled_digest: str | None, content: bytes) -> None:
    if labelled_digest is None:
        return
    label, _, expected_digest = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise RecordError(f"the {part_name} digest uses the unknown algorithm {label}")
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    if expected_digest.upper().rstrip("=") not in encoded_digests:
        raise RecordError(f"the {part_name} does not match its digest")
