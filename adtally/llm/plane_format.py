"""Token id file format that transposes each block into bit or byte planes before compression.

Corresponding bits or bytes of adjacent ids are far more similar than the bytes within one id, and
the high-order ones are mostly zero. All numbers are little-endian:

    chunks      one zstandard frame per plane for each block of ids, least significant plane first
    index       int64 start offset of each frame, followed by the end offset of the last frame
    documents   int64 triples: document id, null flag (1 if the id is null), token count
    trailer     see `_TRAILER`
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"IDPLANE1"

# Bits per id, bits per plane, ids per block, id count, document count, index offset, magic bytes.
_TRAILER = struct.Struct("<BBIQQQ8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout: `block_ids` ids of `id_bits` bits each, split into 1-bit or 8-bit planes."""

    id_bits: int
    plane_bits: int
    block_ids: int

    def __post_init__(self) -> None:
        if (
            not 1 <= self.id_bits <= 32
            or self.plane_bits not in (1, 8)
            or self.block_ids < 1
        ):
            raise ValueError(
                "ids have up to 32 bits, planes 1 or 8, and blocks at least one id"
            )

    @property
    def n_planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def split(self, ids: np.ndarray) -> Iterator[bytes]:
        for shift in range(0, self.id_bits, self.plane_bits):
            plane = (ids >> shift).astype(np.uint8)
            yield (plane if self.plane_bits == 8 else np.packbits(plane & 1)).tobytes()

    def join(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, "<u4")
        for plane_idx, plane_bytes in enumerate(planes):
            plane = np.frombuffer(plane_bytes, np.uint8)
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=n_ids)
            )
            ids |= values.astype(np.uint32) << plane_idx * self.plane_bits
        return ids


class PlaneWriter:
    """Appends documents to an open file, buffering less than one block of ids."""

    def __init__(self, file: BinaryIO, layout: PlaneLayout, level: int = 3) -> None:
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._offsets = [0]
        self._documents: list[bytes] = []
        self.n_ids = self.n_documents = 0

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append document table rows and all their token ids."""
        self._documents.append(documents.astype("<i8").tobytes())
        self.n_documents += len(documents)
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        layout = self._layout
        sizes = (
            layout.id_bits,
            layout.plane_bits,
            layout.block_ids,
            self.n_ids,
            self.n_documents,
        )
        index = np.array(self._offsets, "<i8").tobytes()
        trailer = _TRAILER.pack(*sizes, self._offsets[-1], _MAGIC)
        self._file.write(b"".join([index, *self._documents, trailer]))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.split(block):
            bytes_written = self._file.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Reads any range of token ids from a file, decompressing only the overlapping chunks."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = file.seek(0, 2)
        trailer = self._read(max(file_size - _TRAILER.size, 0), file_size)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("this is no complete file of token id planes")
        *layout_fields, self.n_ids, n_documents, index_offset, _ = _TRAILER.unpack(
            trailer
        )
        self.layout = PlaneLayout(*layout_fields)
        metadata = np.frombuffer(
            self._read(index_offset, file_size - _TRAILER.size), "<i8"
        )
        self._offsets, documents = np.split(metadata, [len(metadata) - 3 * n_documents])
        self.documents = documents.reshape(-1, 3)

    def ids(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"the ids {start} to {stop} are not among the file's {self.n_ids}"
            )
        block_size = self.layout.block_ids
        blocks = [
            self._block(block_idx)
            for block_idx in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = self.layout.n_planes
        offsets = self._offsets[block_idx * n_planes :][: n_planes + 1]
        chunk = self._read(offsets[0], offsets[-1])
        frames = (
            chunk[start:end] for start, end in itertools.pairwise(offsets - offsets[0])
        )
        planes = [self._decompressor.decompress(frame) for frame in frames]
        return self.layout.join(
            planes, min(block_size, self.n_ids - block_idx * block_size)
        )

    def _read(self, start: int, stop: int) -> bytes:
        self._file.seek(int(start))
        return self._file.read(int(stop - start))
