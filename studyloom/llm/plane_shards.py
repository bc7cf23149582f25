"""Shard file format that stores token ids as separately compressed bit or byte planes.

Ids are split into fixed-size chunks. Each chunk is transposed so that the same bit or byte of every
id is contiguous, and each resulting plane is written as one checksummed zstandard frame. All-zero
planes are omitted, so a small vocabulary has no overhead for unused high-order planes. The file
layout is as follows, with all numbers little-endian:

    planes           for each chunk, least significant first
    chunk index      uint32: compressed size of each plane of each chunk
    document index   int64: id and token count of each document
    footer           ids per chunk, bits per plane, chunk count, document count and magic bytes
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

from studyloom.llm.tokens import ID_TYPE

_MAGIC = b"IDPLANE1"
_FOOTER = struct.Struct("<IIQQ8s")
_SIZE_TYPE = np.dtype("<u4")
_DOCUMENT_TYPE = np.dtype("<i8")
_ID_BITS = 8 * ID_TYPE.itemsize


@dataclass(frozen=True)
class ShardLayout:
    """Chunking and compression settings. `plane_bits` is 1 for bit planes and 8 for byte planes."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "A chunk needs at least one id, and a plane has 1 or 8 bits."
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each plane within a token id."""
        return range(0, _ID_BITS, self.plane_bits)


class ShardWriter:
    """Writes documents to a stream, buffering at most one chunk plus the indexes."""

    def __init__(self, stream: pa.NativeFile, layout: ShardLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._pending = np.zeros(0, ID_TYPE)
        self._sizes: list[int] = []
        self._documents = [np.zeros((0, 2), _DOCUMENT_TYPE)]

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in `ids`."""
        self._documents.append(
            np.column_stack([doc_ids, lengths]).astype(_DOCUMENT_TYPE)
        )
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush buffered ids, write the indexes and footer, and return the document index."""
        if len(self._pending):
            self._write_chunk()
        layout = self._layout
        doc_index = np.concatenate(self._documents)
        counts = len(self._sizes) // len(layout.shifts), len(doc_index)
        self._stream.write(np.array(self._sizes, _SIZE_TYPE).tobytes())
        self._stream.write(doc_index.tobytes())
        self._stream.write(
            _FOOTER.pack(layout.chunk_ids, layout.plane_bits, *counts, _MAGIC)
        )
        return doc_index

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for shift in self._layout.shifts:
            plane = (chunk >> shift).astype(np.uint8)
            if self._layout.plane_bits == 1:
                plane = np.packbits(plane & 1)
            frame = self._compressor.compress(plane) if plane.any() else b""
            self._sizes.append(self._stream.write(frame))


class ShardReader:
    """Random-access reader that decodes only the chunks overlapping the requested range."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        chunk_ids, plane_bits, n_chunks, n_documents, _ = _FOOTER.unpack(footer)
        self._file = file
        self._layout = ShardLayout(chunk_ids, plane_bits)
        chunk_index_bytes = n_chunks * len(self._layout.shifts) * _SIZE_TYPE.itemsize
        index_bytes = chunk_index_bytes + 2 * n_documents * _DOCUMENT_TYPE.itemsize
        indexes = file.read_at(index_bytes, file.size() - _FOOTER.size - index_bytes)
        sizes = np.frombuffer(indexes[:chunk_index_bytes], _SIZE_TYPE).astype(np.int64)
        self._sizes = sizes.reshape(n_chunks, len(self._layout.shifts))
        self._offsets = np.cumsum(np.append(0, self._sizes.sum(axis=1)))
        self.doc_ids, self.lengths = (
            np.frombuffer(indexes[chunk_index_bytes:], _DOCUMENT_TYPE).reshape(-1, 2).T
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._chunk = lru_cache(maxsize=1)(self._decode)

    def read(self, start: int, length: int) -> bytes:
        """Read `length` token ids starting at position `start`."""
        return b"".join(self._parts(start, start + length))

    def _parts(self, start: int, end: int) -> Iterator[np.ndarray]:
        size = self._layout.chunk_ids
        for chunk_idx in range(start // size, -(-end // size)):
            yield self._chunk(chunk_idx)[
                max(0, start - chunk_idx * size) : end - chunk_idx * size
            ]

    def _decode(self, chunk_idx: int) -> np.ndarray:
        ids = np.zeros(self._layout.chunk_ids, ID_TYPE)
        decompressor = zstandard.ZstdDecompressor()
        self._file.seek(self._offsets[chunk_idx])
        for shift, size in zip(
            self._layout.shifts, self._sizes[chunk_idx], strict=True
        ):
            if size:
                plane = np.frombuffer(
                    decompressor.decompress(self._file.read(size)), np.uint8
                )
                if self._layout.plane_bits == 1:
                    plane = np.unpackbits(plane)[: len(ids)]
                ids[: len(plane)] |= plane.astype(ID_TYPE) << shift
        return ids
