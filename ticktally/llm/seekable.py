"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table records each frame's compressed size, decompressed size and checksum. The table and
user metadata are stored in skippable frames, so any Zstandard tool can decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from ticktally.llm.arrays import lengths_to_offsets

# Magic numbers for the two skippable frames and the seek table footer.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# Struct formats for a skippable frame header, a seek table entry and the seek table footer.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(ValueError):
    """Raised when a frame or the seek table fails an integrity check."""


class FrameWriter:
    """Appends frames to a stream. The file is valid once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        self._put(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        metadata += _checksum_bytes(metadata)
        self._put(struct.pack(_HEADER, METADATA_MAGIC, len(metadata)) + metadata, b"")
        num_frames = len(self._entries) // struct.calcsize(_ENTRY)
        table = self._entries + struct.pack(
            _FOOTER, num_frames, CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, SEEK_TABLE_MAGIC, len(table)) + table)

    def _put(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads the seek table and metadata (``note``) eagerly, and reads data frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        entries = self._seek_table()
        self._bounds = lengths_to_offsets(entries[:, 0]).tolist()
        self._checksums = entries[:, 2].tolist()
        self.sizes = entries[:-1, 1].astype(np.int64)
        metadata_frame = self._stored(len(self.sizes))
        self.note = metadata_frame[struct.calcsize(_HEADER) : -4]
        if metadata_frame[-4:] != _checksum_bytes(self.note):
            raise CorruptFileError("the note fails its checksum")

    def read(self, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (
            len(content) != self.sizes[index]
            or _checksum(content) != self._checksums[index]
        ):
            raise CorruptFileError(f"frame {index} fails its checksum")
        return content

    def _seek_table(self) -> np.ndarray:
        end = self._file.size() - struct.calcsize(_FOOTER)
        if end >= 0:
            footer = self._file.read_at(struct.calcsize(_FOOTER), end)
            num_frames, *signature = struct.unpack(_FOOTER, footer)
            length = num_frames * struct.calcsize(_ENTRY)
            if signature == [CHECKSUM_FLAG, SEEKABLE_MAGIC] and 0 < length <= end:
                return np.frombuffer(
                    self._file.read_at(length, end - length), "<u4"
                ).reshape(-1, 3)
        raise CorruptFileError("the file does not end in a seek table")

    def _stored(self, index: int) -> bytes:
        start, end = self._bounds[index : index + 2]
        return self._file.read_at(end - start, start)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _checksum_bytes(content: bytes) -> bytes:
    return _checksum(content).to_bytes(4, "little")
