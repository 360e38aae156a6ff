"""Token files in the Zstandard seekable format, which any zstd tool can also decompress sequentially.

A file contains one independent frame per document, a skippable frame listing the document ids, and the seek table.
The table stores each frame's compressed size, decompressed size and checksum (the low 32 bits of the XXH64 of its
content). Integers are little-endian.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers for the two skippable frames and the seek table footer, plus the footer's checksum flag.
_ID_LIST_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class SeekableWriter:
    """Appends documents to ``stream`` with ``id_bytes`` bytes per token. Only the index is held in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self._stream = stream
        self._token_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor()
        self._entries = bytearray()
        self._doc_ids = array("q")
        self.n_bytes = self.n_tokens = 0

    def append(self, doc_id: int, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._token_type).tobytes()
        self._add_frame(self._compressor.compress(content), content)
        self._doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the id list, prefixed with its checksum and the bytes per token, followed by the seek table."""
        id_payload = np.array(
            [self._token_type.itemsize, *self._doc_ids], "<i8"
        ).tobytes()
        self._add_frame(
            _skippable_frame(
                _ID_LIST_MAGIC, xxhash.xxh64_digest(id_payload) + id_payload
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer))

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )
        self.n_bytes += len(frame)


def read_seek_table(file: pa.NativeFile) -> dict[str, np.ndarray]:
    """Return each document's id and ``read_frame`` arguments, reading only the end of the file."""
    footer_pos = file.size() - _FOOTER_BYTES
    n_frames, flags, magic = struct.unpack(
        _FOOTER, file.read_at(_FOOTER_BYTES, max(footer_pos, 0)).ljust(_FOOTER_BYTES)
    )
    table_pos = footer_pos - n_frames * _ENTRY_BYTES
    if (flags, magic) != (
        _HAS_CHECKSUMS,
        _FOOTER_MAGIC,
    ) or not 0 < table_pos < footer_pos:
        raise CorruptFileError("the file does not end in a seek table")
    entries = (
        np.frombuffer(file.read_at(footer_pos - table_pos, table_pos), "<u4")
        .reshape(-1, 3)
        .astype(np.int64)
    )
    offsets = np.cumulative_sum(entries[:, 0], include_initial=True)
    if offsets[-1] + _HEADER_BYTES != table_pos:
        raise CorruptFileError("the frames in the seek table do not add up to the file")
    id_frame = file.read_at(int(entries[-1, 0]), int(offsets[-2]))[_HEADER_BYTES:]
    if id_frame[:8] != xxhash.xxh64_digest(id_frame[8:]):
        raise CorruptFileError("the list of ids does not match its checksum")
    id_payload = np.frombuffer(id_frame[8:], "<i8")
    frame_bytes, content_bytes, checksums = entries[:-1].T
    return {
        "doc_id": id_payload[1:],
        "n_tokens": content_bytes // id_payload[0],
        "frame_offset": offsets[:-2],
        "frame_bytes": frame_bytes,
        "checksum": checksums,
    }


def read_frame(
    file: pa.NativeFile,
    decompressor: zstandard.ZstdDecompressor,
    n_tokens: int,
    frame_offset: int,
    frame_bytes: int,
    checksum: int,
) -> np.ndarray:
    """Read, decompress and validate one document's token ids. The document must have at least one token."""
    try:
        content = decompressor.decompress(file.read_at(frame_bytes, frame_offset))
    except zstandard.ZstdError as error:
        raise CorruptFileError(
            f"the frame at byte {frame_offset} cannot be decompressed"
        ) from error
    if _checksum(content) != checksum:
        raise CorruptFileError(
            f"the frame at byte {frame_offset} does not match its checksum"
        )
    return np.frombuffer(content, f"<u{len(content) // n_tokens}")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFF_FFFF


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content
