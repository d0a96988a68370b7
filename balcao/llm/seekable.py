"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table stores frame sizes in a trailing skippable frame, so any Zstandard decoder can read
the file sequentially. A reader that uses the table fetches and decompresses only the frames needed.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_SIZE = struct.calcsize(_ENTRY)
_FOOTER_SIZE = struct.calcsize(_FOOTER)


class BundleWriter:
    """Groups records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, frame_bytes: int) -> None:
        self.size = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._open_frame = bytearray()
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within that frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._frames), len(self._open_frame)
        self._open_frame += record
        self.size += len(record)
        return location

    def finish(self) -> bytes:
        """Flush the current frame and return the file contents, including the seek table."""
        self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        return b"".join(
            [*self._frames, struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)), table]
        )

    def _close_frame(self) -> None:
        if self._open_frame:
            self._frames.append(self._compressor.compress(self._open_frame))
            self._entries.append(
                struct.pack(_ENTRY, len(self._frames[-1]), len(self._open_frame))
            )
            self._open_frame.clear()


class BundleReader:
    """Provides random access to the records in an open file.

    Raises:
        ValueError: If the file does not end with a seek table, e.g. because it was truncated.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _FOOTER_SIZE
        footer = file.read_at(_FOOTER_SIZE, max(footer_start, 0)).ljust(_FOOTER_SIZE)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        table = file.read_at(
            n_frames * _ENTRY_SIZE, footer_start - n_frames * _ENTRY_SIZE
        )
        self._starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, table)),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frame, self._content = None, b""

    def read(self, frame_idx: int, offset: int, length: int) -> bytes:
        """Read one record. The last decompressed frame is cached for consecutive reads."""
        if frame_idx != self._frame:
            start, stop = self._starts[frame_idx : frame_idx + 2]
            self._content = self._decompressor.decompress(
                self._file.read_at(stop - start, start)
            )
            self._frame = frame_idx
        return self._content[offset : offset + length]
