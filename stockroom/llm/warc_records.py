"""Build and parse individual WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import NativeFile

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 14
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]((?:\r\n(?:[\w-]+:|[ \t])[^\r\n]*)+)")
_FIELD_PATTERN = re.compile(r"\r\n([\w-]+):[ \t]*([^\r\n]*)")


class Record(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    """Build a response record with the payload, or a revisit record without it if ``original_id`` is given."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    is_revisit = original_id is not None
    block = http_header.encode() if is_revisit else http_header.encode() + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so that a reader can seek directly to it."""
    return zlib.compress(record, 3, _GZIP_WBITS)


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its header fields and body."""
    header, _, body = block.partition(_BLANK_LINE)
    return _fields(header), body


class Split:
    """A byte range of an archive, buffered in memory. Records that start in it may extend past its end."""

    def __init__(self, file: NativeFile, start: int, end: int, is_gzip: bool):
        self._file = file
        self._start = start
        self._end = end
        self._is_gzip = is_gzip
        self._size = file.size()
        self._data = file.read_at(end - start + _READ_CHUNK_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor offset) for every position where a well-formed record appears to start."""
        for match in re.finditer(
            re.escape(GZIP_MAGIC if self._is_gzip else PLAIN_MAGIC), self._data
        ):
            offset = self._start + match.start()
            if offset < self._end and (successor := self.successor(offset)):
                yield offset, successor

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if there is no complete record."""
        if self._is_gzip:
            return self._inflate(offset, None)
        frame = self._frame(offset)
        return frame and frame[2] + len(_BLANK_LINE)

    def read(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at ``offset`` and its end offset, or None if there is no complete record."""
        if not self._is_gzip:
            frame = self._frame(offset)
            return frame and (
                Record(frame[0], self._bytes(frame[1], frame[2] - frame[1])),
                frame[2] + len(_BLANK_LINE),
            )
        chunks = []
        end = self._inflate(offset, chunks)
        header, _, rest = b"".join(chunks).partition(_BLANK_LINE)
        fields, length = _parse_record_header(header)
        is_complete = end and length is not None and rest[length:] == _BLANK_LINE
        return (Record(fields, rest[:length]), end) if is_complete else None

    def _frame(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Return an uncompressed record's header fields and the start and end offsets of its block."""
        read_size = _READ_CHUNK_BYTES // 8
        while (
            header_length := (head := self._bytes(offset, read_size)).find(_BLANK_LINE)
        ) < 0:
            if (
                len(head) < read_size
                or not _HEADER_PATTERN.fullmatch(head[: head.rfind(b"\r\n")])
                and head.count(b"\r\n") > 1
            ):
                return None
            read_size *= 2
        fields, block_length = _parse_record_header(head[:header_length])
        start = offset + header_length + len(_BLANK_LINE)
        if (
            block_length is None
            or self._bytes(start + block_length, len(_BLANK_LINE)) != _BLANK_LINE
        ):
            return None
        return fields, start, start + block_length

    def _inflate(self, offset: int, chunks: list[bytes] | None) -> int | None:
        """Return the end offset of the gzip member at ``offset``, or None if it is corrupt or not a WARC record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        magic = b""
        while not decompressor.eof:
            compressed = self._bytes(offset, _READ_CHUNK_BYTES)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            magic = (magic + chunk[: len(PLAIN_MAGIC)])[: len(PLAIN_MAGIC)]
            if not compressed or not PLAIN_MAGIC.startswith(magic):
                return None
            if chunks is not None:
                chunks.append(chunk)
            offset += len(compressed)
        return offset - len(decompressor.unused_data) if magic == PLAIN_MAGIC else None

    def _bytes(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if count <= 0:
            return b""
        buffer_pos = offset - self._start
        return (
            self._data[buffer_pos : buffer_pos + count]
            if buffer_pos + count <= len(self._data)
            else self._file.read_at(count, offset)
        )


def _parse_record_header(header: bytes) -> tuple[dict[str, str], int | None]:
    """Parse a record header into its fields and block length. The length is None if the header is invalid."""
    fields = _fields(header) if _HEADER_PATTERN.fullmatch(header) else {}
    length = fields.get("content-length", "")
    return fields, int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    return {
        name.lower(): value.rstrip() for name, value in _FIELD_PATTERN.findall(unfolded)
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"
