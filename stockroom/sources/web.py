"""Resumable HTTP downloads that use range requests to recover from dropped connections."""

import re
import time
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse
from math import ceil
from typing import NamedTuple
from urllib.error import HTTPError, URLError
from urllib.parse import unquote, urlsplit
from urllib.request import (
    HTTPBasicAuthHandler,
    HTTPPasswordMgrWithPriorAuth,
    Request,
    build_opener,
)

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.session import ship_library
from stockroom.sources.addresses import FetchError
from stockroom.task_files import whole_file

CHUNK_BYTES = 1 << 20
MAX_RANGE_BYTES = 128 << 20
TIMEOUT_SECONDS = 60
FILE_CHANGED_MESSAGE = "The file changed while it was being fetched"
# Bytes per request when a task reads past the end of its range to complete its last line.
_OVERRUN_BYTES = 64 << 10

#: Takes a URI and request headers, and returns a response like ``urllib.request.urlopen`` does.
Opener = Callable[[str, Mapping[str, str]], AbstractContextManager[HTTPResponse]]


def open_url(uri: str, headers: Mapping[str, str]) -> HTTPResponse:
    """Send a request, moving any credentials in the URI to a Basic auth header."""
    parsed_uri = urlsplit(uri)
    url = parsed_uri._replace(netloc=parsed_uri.netloc.rpartition("@")[2]).geturl()
    password_manager = HTTPPasswordMgrWithPriorAuth()
    if parsed_uri.username is not None:
        user = unquote(parsed_uri.username)
        password = unquote(parsed_uri.password or "")
        password_manager.add_password(None, url, user, password, is_authenticated=True)
    opener = build_opener(HTTPBasicAuthHandler(password_manager))
    return opener.open(Request(url, headers=dict(headers)), timeout=TIMEOUT_SECONDS)


class FileVersion(NamedTuple):
    """A file's size and ETag or Last-Modified value, if the server reports them. Used to detect changes."""

    size: int | None
    tag: str | None


class _IncompleteTransferError(FetchError):
    pass


@dataclass(frozen=True)
class WebClient:
    """HTTP client with retries. Instances are serialized and sent to the executors.

    Transient failures are retried up to ``retries`` times, with exponential backoff starting at
    ``pause_seconds``. The retry count resets once an attempt has transferred at least 1 MiB.
    """

    opener: Opener = open_url
    retries: int = 5
    pause_seconds: float = 0.5
    #: Minimum range size when a download is split across all cores.
    min_range_bytes: int = 8 << 20

    def read(
        self,
        uri: str,
        start: int = 0,
        end: int | None = None,
        version: FileVersion | None = None,
    ) -> Iterator[bytes]:
        """Stream a file or byte range from a single file version, resuming interrupted transfers.

        If the server can't resume and resends the file, bytes already received are verified by checksum and skipped.
        """
        offset, checksum, failures = start, 0, 0
        while end is None or offset < end:
            resume_offset = offset
            headers = (
                {"Range": f"bytes={offset}-{'' if end is None else end - 1}"}
                if offset or end
                else {}
            )
            try:
                with self.opener(uri, headers) as response:
                    response_start, response_version = _parse_response_headers(response)
                    version = version or response_version
                    if response_start not in (offset, start):
                        raise FetchError(
                            "The server didn't send the range that was asked for"
                        )
                    if (
                        response_version != version
                        or response_start < offset
                        and _checksum(response, offset - response_start) != checksum
                    ):
                        raise FetchError(FILE_CHANGED_MESSAGE)
                    while chunk := response.read(
                        CHUNK_BYTES if end is None else min(CHUNK_BYTES, end - offset)
                    ):
                        offset, checksum = offset + len(chunk), zlib.crc32(
                            chunk, checksum
                        )
                        yield chunk
                    if (
                        offset < (end or version.size or 0)
                        or end is None
                        and getattr(response, "length", None)
                    ):
                        raise _IncompleteTransferError(
                            "The connection closed before the whole body had arrived"
                        )
                return
            except Exception as error:
                failures = 1 if offset - resume_offset >= CHUNK_BYTES else failures + 1
                self._pause_or_fail(error, failures)

    def probe(self, uri: str) -> FileVersion | None:
        """Return the file's version, or None if range requests are unsupported or the size is zero or unknown."""
        failures = 0
        while True:
            try:
                with self.opener(uri, {"Range": "bytes=0-0"}) as response:
                    version = _parse_response_headers(response)[1]
                    return (
                        version
                        if response.status == HTTPStatus.PARTIAL_CONTENT
                        and version.size
                        else None
                    )
            except Exception as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE
                ):
                    return None
                failures += 1
                self._pause_or_fail(error, failures)

    def read_lines(
        self, uri: str, start: int, end: int, version: FileVersion
    ) -> Iterator[bytes]:
        """Stream the bytes of all complete lines that start within a byte range."""
        found_line_start, last_byte = start == 0, b"\n"
        for chunk in self.read(uri, max(start - 1, 0), end, version):
            if not found_line_start:
                _, line_feed, chunk = chunk.partition(b"\n")
                found_line_start = bool(line_feed)
            last_byte = chunk[-1:] or last_byte
            yield chunk
        while last_byte != b"\n" and end < version.size:
            start = end
            end = min(end + _OVERRUN_BYTES, version.size)
            remainder, last_byte, _ = b"".join(
                self.read(uri, start, end, version)
            ).partition(b"\n")
            yield remainder + last_byte

    def _pause_or_fail(self, error: Exception, failures: int) -> None:
        if isinstance(error, HTTPError):
            is_retryable = error.code >= 500 or error.code in (
                HTTPStatus.REQUEST_TIMEOUT,
                HTTPStatus.TOO_MANY_REQUESTS,
            )
        else:
            is_retryable = isinstance(
                error,
                (
                    _IncompleteTransferError,
                    ConnectionError,
                    TimeoutError,
                    HTTPException,
                    URLError,
                ),
            )
        if not is_retryable or failures > self.retries:
            raise FetchError.of(error) from None
        time.sleep(self.pause_seconds * 2 ** (failures - 1))


def download_in_parts(
    spark: SparkSession, uri: str, output_dir: str, client: WebClient
) -> bool:
    """Download a text file to a new directory, one byte range per task, and return whether it was downloaded.

    Returns False if the file is small or the server doesn't support range requests. Parts are split on line
    boundaries and numbered, so concatenating them in name order reproduces the file exactly. Task retries are idempotent.
    """
    version = client.probe(uri)
    if version is None or version.size <= client.min_range_bytes:
        return False
    ship_library(spark)
    output_dir = storage.require_empty_output(spark, output_dir)
    part_size = max(
        min(
            ceil(version.size / spark.sparkContext.defaultParallelism), MAX_RANGE_BYTES
        ),
        client.min_range_bytes,
    )

    def fetch_part(start: int) -> tuple[int, str | None]:
        chunks = client.read_lines(
            uri, start, min(start + part_size, version.size), version
        )
        try:
            with whole_file(f"{output_dir}/{start // part_size:09d}") as part_file:
                return sum(map(part_file.write, chunks)), None
        except FetchError as error:
            return 0, str(error)

    def fetch_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, errors = zip(*map(fetch_part, batch["id"].to_pylist()))
            yield pa.record_batch(
                [pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
                ["size", "error"],
            )

    offsets = spark.range(0, version.size, part_size, ceil(version.size / part_size))
    total_size, error = (
        offsets.mapInArrow(fetch_parts, "size bigint, error string")
        .agg(F.sum("size"), F.max("error"))
        .first()
    )
    if error or total_size != version.size:
        raise FetchError(error or FILE_CHANGED_MESSAGE)
    return True


def _parse_response_headers(response: HTTPResponse) -> tuple[int, FileVersion]:
    """Return the response's starting byte offset and the file's version."""
    headers = response.headers
    start, size = 0, headers.get("Content-Length")
    if response.status == HTTPStatus.PARTIAL_CONTENT:
        start, size = re.fullmatch(
            r"bytes (\d+)-\d+/(?:(\d+)|\*)", headers["Content-Range"]
        ).groups()
    return int(start), FileVersion(
        size and int(size), headers.get("ETag") or headers.get("Last-Modified")
    )


def _checksum(response: HTTPResponse, size: int) -> int:
    checksum = 0
    while size:
        chunk = response.read(min(size, CHUNK_BYTES))
        if not chunk:
            raise _IncompleteTransferError(
                "The connection closed before the whole body had arrived"
            )
        checksum = zlib.crc32(chunk, checksum)
        size = size - len(chunk)
    return checksum
