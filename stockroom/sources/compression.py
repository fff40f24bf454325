"""Decompress a file while it downloads, which verifies its integrity and makes it splittable."""

import bz2
import gzip
import io
import lzma
import zlib
from collections.abc import Iterator
from itertools import chain

from stockroom.sources.addresses import CORRUPT_FILE_MESSAGE, FetchError

CHUNK_BYTES = 1 << 20
# Maps each file extension to its magic bytes and the function that opens it.
CODECS = {
    "gz": (b"\x1f\x8b", gzip.open),
    "bz2": (b"BZh", bz2.open),
    "xz": (b"\xfd7zXZ\x00", lzma.open),
}


def decompress_chunks(chunks: Iterator[bytes], extension: str) -> Iterator[bytes]:
    """Yield a file's decompressed content in chunks, raising ``FetchError`` if the file is corrupt.

    A file without its extension's magic bytes is assumed to have been decompressed in transit and is passed
    through unchanged.
    """
    magic_bytes, open_compressed = CODECS[extension]
    head = b""
    while len(head) < len(magic_bytes) and (chunk := next(chunks, None)) is not None:
        head += chunk
    if not magic_bytes.startswith(head[: len(magic_bytes)]):
        yield from chain([head], chunks)
        return
    try:
        with open_compressed(io.BufferedReader(_ChunkStream(head, chunks))) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk
    except (EOFError, OSError, zlib.error, lzma.LZMAError):
        raise FetchError(CORRUPT_FILE_MESSAGE) from None


class _ChunkStream(io.RawIOBase):
    def __init__(self, head: bytes, chunks: Iterator[bytes]):
        self._current = io.BytesIO(head)
        self._chunks = filter(None, chunks)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)
