"""Divide a gzipped archive into splits that tasks can read independently, without an index.

A split begins at the first gzip member in its byte range that starts a record. A payload may itself
be a gzipped archive, whose members appear verbatim in the outer member's stored (uncompressed)
blocks. Stored blocks have a maximum size, so a candidate boundary is accepted only if consecutive
members with valid checksums extend beyond that size or reach the end of the file.

Adjacent splits use the same rule to find their shared boundary. If a crafted payload passes this
check, the preceding split ends mid-record and fails, so records are never silently lost or
duplicated.
"""

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

from repocatalog.llm.warc_records import GZIP_MAGIC, RECORD_START, GzipMember
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

_STORED_BLOCK_BYTES = 0xFFFF
_SEARCH_CHUNK_BYTES = 1 << 16


class ArchiveSplit(io.RawIOBase):
    """Exposes the records that start in the byte range `[start, end)` as a standalone archive.

    Uncompressed and single-member gzip archives are read entirely by the split starting at 0.
    """

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._is_gzipped = self._read_at(0, len(GZIP_MAGIC)) == GZIP_MAGIC
        self._first = self._next_record(start, end) if start else 0
        self._length = (
            self._next_record(end, self._size) - self._first if self._first < end else 0
        )
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._length,
        }
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._length - self._position)
        data = (
            self._read_at(self._first + self._position, n_bytes) if n_bytes > 0 else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _read_at(self, position: int, n_bytes: int) -> bytes:
        self._file.seek(position)
        return self._file.read(n_bytes)

    def _next_record(self, start: int, end: int) -> int:
        """Return the first offset in the range where a member starts a record, or `end` if none."""
        rejected_offsets: set[int] = set()
        for position in self._gzip_headers(start, end) if self._is_gzipped else ():
            if position in rejected_offsets:
                continue
            ends = list(self._member_ends(position))
            if ends and (
                ends[-1] == self._size or ends[-1] - position > _STORED_BLOCK_BYTES
            ):
                return position
            rejected_offsets = set(ends)
        return end

    def _gzip_headers(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _SEARCH_CHUNK_BYTES):
            data = self._read_at(
                offset, min(_SEARCH_CHUNK_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, data)
            )

    def _member_ends(self, start: int) -> Iterator[int]:
        """Yield the end offsets of consecutive valid members if a record begins at `start`.

        Stops once their total size exceeds the maximum stored block size.
        """
        position = start
        with suppress(ValueError, zlib.error):
            while position < self._size and position - start <= _STORED_BLOCK_BYTES:
                self._file.seek(position)
                member = io.BufferedReader(GzipMember(self._file))
                if position == start and member.read(len(RECORD_START)) != RECORD_START:
                    return
                while member.read(_SEARCH_CHUNK_BYTES):
                    pass
                yield (position := member.raw.end)
