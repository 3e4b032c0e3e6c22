"""Encode and parse WARC 1.1 records (ISO 28500) in tasks of the `warc` data source."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

# Header values keyed by lowercase field name.
Headers = dict[str, str]

RECORD_START = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"

# A gzip header with one extra field, `sl`, holding the member's compressed and uncompressed sizes.
_GZIP_HEADER_PREFIX = GZIP_MAGIC + b"\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + len(_SKIP_FIELD) + _PAIR_BYTES

_INFLATE_CHUNK_BYTES = 1024
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record with a computed Content-Length.

    Null headers are omitted, and control characters in header values are percent-encoded.
    """
    header_lines = (
        f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    )
    header_text = (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n"
    )
    return b"".join((header_text.encode(), block, b"\r\n\r\n"))


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member whose header stores its size so readers can skip it."""
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack(
        _PAIR, _GZIP_HEADER_BYTES + len(compressed) + _PAIR_BYTES, len(record)
    )
    trailer = struct.pack(_PAIR, zlib.crc32(record), len(record))
    return b"".join((_GZIP_HEADER_PREFIX, _SKIP_FIELD, lengths, compressed, trailer))


def read_records(
    file: BinaryIO, needs_block: Callable[[Headers], bool]
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield `(headers, block)` for each record in an uncompressed or gzipped archive.

    Blocks rejected by `needs_block` are skipped and returned as None. Skipping requires
    decompression only for gzip members that do not store their length. Raises `ValueError` or a
    decompression error if the archive is corrupt.
    """
    while length := _member_length(_peek(file, _GZIP_HEADER_BYTES)):
        end = file.tell() + length
        member = io.BufferedReader(GzipMember(file), _INFLATE_CHUNK_BYTES)
        headers = _read_headers(member)
        if headers and needs_block(headers):
            # Decompress the entire member so that its checksum is verified.
            yield headers, _read_block(io.BytesIO(member.read()), headers)
        elif headers:
            yield headers, None
        _seek_to(file, end)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb") if _peek(file, 3) == GZIP_MAGIC else file
    )
    while headers := _read_headers(stream):
        end = stream.tell() + int(headers["content-length"])
        yield headers, _read_block(stream, headers) if needs_block(headers) else None
        _seek_to(stream, end)


def parse_http_response(headers: Headers, block: bytes) -> tuple[int | None, bytes]:
    """Return the HTTP status, if any, and the raw body, or `(None, block)` for non-HTTP records."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    status = _HTTP_STATUS.match(block)
    blank_line = _BLANK_LINE.search(block)
    return status and int(status[1]), block[blank_line.end() :] if blank_line else b""


def _peek(file: BinaryIO, n_bytes: int) -> bytes:
    data = file.read(n_bytes)
    file.seek(-len(data), io.SEEK_CUR)
    return data


def _seek_to(stream: BinaryIO, position: int) -> None:
    if stream.tell() != position:
        stream.seek(position - 1)
        if not stream.read(1):
            raise ValueError("The archive ends within a record.")


def _member_length(gzip_header: bytes) -> int:
    prefix = gzip_header[: len(_GZIP_HEADER_PREFIX)]
    extra = gzip_header[len(_GZIP_HEADER_PREFIX) :]
    has_length = (
        prefix[:4] == _GZIP_HEADER_PREFIX[:4] and extra[:-_PAIR_BYTES] == _SKIP_FIELD
    )
    return struct.unpack(_PAIR, extra[-_PAIR_BYTES:])[0] if has_length else 0


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Read the next record's headers, or return None at EOF. Repeated fields are comma-joined."""
    while (version := stream.readline(_INFLATE_CHUNK_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(RECORD_START):
        raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")) not in (
        "\r\n",
        "\n",
        "",
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t\r\n")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t\r\n")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not (line and headers.get("content-length", "").isdecimal()):
        raise ValueError("A record's header is cut off or has no Content-Length.")
    return headers


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise ValueError("The archive ends within a record.")
    return block


class GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    @property
    def end(self) -> int:
        """The member's end offset in the file. Only valid after it has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            if not compressed:
                raise ValueError("The archive ends within a record.")
            decompressed = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
