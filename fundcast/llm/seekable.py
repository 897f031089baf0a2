"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from fundcast.llm.batches import counts_to_offsets

# The format's magic numbers, checksum flag, and seek table header, entry and footer layouts.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = np.dtype([("stored_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = "<IBI"
_FOOTER_SIZE = struct.calcsize(_FOOTER)


class CorruptFileError(ValueError):
    """Raised when a file has no valid seek table or a frame is corrupt."""


def write_frames(file: BinaryIO, chunks: Iterable[bytes]) -> None:
    """Write each chunk as one compressed frame, followed by the seek table."""
    compressor = zstandard.ZstdCompressor()
    entries = []
    for chunk in chunks:
        frame = compressor.compress(chunk)
        file.write(frame)
        entries.append((len(frame), len(chunk), _checksum(chunk)))
    footer = struct.pack(_FOOTER, len(entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    seek_table = np.array(entries, _ENTRY).tobytes() + footer
    file.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Random-access frame reader. ``offsets`` holds each frame's start in the decompressed file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_SIZE
        footer = (
            file.read_at(_FOOTER_SIZE, footer_offset)
            if footer_offset > 0
            else bytes(_FOOTER_SIZE)
        )
        n_frames, *signature = struct.unpack(_FOOTER, footer)
        table_size = n_frames * _ENTRY.itemsize
        if signature != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC] or table_size > footer_offset:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        self._file = file
        self._entries = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), _ENTRY
        )
        self._stored_offsets = counts_to_offsets(self._entries["stored_size"])
        self._decompressor = zstandard.ZstdDecompressor()
        self.offsets = counts_to_offsets(self._entries["size"])

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and validate its size and checksum against the seek table."""
        compressed_size, size, checksum = self._entries[frame_index].tolist()
        compressed = self._file.read_at(
            compressed_size, self._stored_offsets[frame_index]
        )
        try:
            content = self._decompressor.decompressobj().decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"frame {frame_index} fails its checksum")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
