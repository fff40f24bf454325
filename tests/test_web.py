"""Tests for HTTP downloads against a fake, unreliable web server. The URL and its credentials are dummy values."""

import gzip
import io
import re
from http.client import IncompleteRead
from pathlib import Path
from urllib.error import HTTPError

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from stockroom.plans.ingest.run import run_ingest
from stockroom.schema import FEED_COLUMNS
from stockroom.sources import web
from stockroom.sources.addresses import NOT_FOUND_MESSAGE, FetchError, Source
from stockroom.sources.feeds import SourceNotFoundError, read_feed
from stockroom.sources.web import WebClient
from tests.support import rows_of

URI = "https://reader:secret@host/export.csv?token=secret"
BODY = bytes(range(256)) * 4


def make_fake_opener(
    body: bytes, ranges: bool = True, most: int | None = None, tag: str | None = "1"
):
    """Return a fake opener that serves ``body`` and truncates every response to ``most`` bytes."""

    def opener(uri, headers):
        range_match = (
            re.fullmatch(r"bytes=(\d+)-(\d*)", headers.get("Range", ""))
            if ranges
            else None
        )
        start, end = (
            (int(range_match[1]), int(range_match[2] or len(body) - 1) + 1)
            if range_match
            else (0, len(body))
        )
        response = io.BytesIO(body[start:end][:most])
        response.status = 206 if range_match else 200
        response.headers = {"Content-Length": str(end - start), "ETag": tag}
        response.headers["Content-Range"] = f"bytes {start}-{end - 1}/{len(body)}"
        return response

    return opener


def make_scripted_client(*outcomes) -> tuple[WebClient, list]:
    """Return a client that replays ``outcomes`` in order, repeating the last, and a log of its Range headers."""
    requested_ranges = []

    def opener(uri, headers):
        outcome = outcomes[min(len(requested_ranges), len(outcomes) - 1)]
        requested_ranges.append(headers.get("Range"))
        if isinstance(outcome, Exception):
            raise outcome
        return outcome(uri, headers)

    return WebClient(opener, retries=4, pause_seconds=0), requested_ranges


def status(code: int) -> HTTPError:
    return HTTPError(URI, code, URI, None, None)


def test_interrupted_download_resumes_from_last_offset():
    client, requested_ranges = make_scripted_client(
        make_fake_opener(BODY, most=300),
        status(503),
        IncompleteRead(b""),
        make_fake_opener(BODY),
    )
    assert b"".join(client.read(URI)) == BODY and requested_ranges == [
        None,
        *["bytes=300-"] * 3,
    ]


def test_download_without_range_support_restarts_without_duplicating_bytes():
    client, _ = make_scripted_client(
        *(
            make_fake_opener(BODY, ranges=False, most=max_bytes)
            for max_bytes in (500, 200, None)
        )
    )
    assert b"".join(client.read(URI)) == BODY and client.probe(URI) is None


@pytest.mark.parametrize(
    "other",
    [
        make_fake_opener(BODY, tag="2"),
        make_fake_opener(BODY + b"!"),
        make_fake_opener(BODY[::-1], ranges=False),
    ],
)
def test_download_fails_if_file_changes_between_attempts(other):
    with pytest.raises(FetchError, match="changed"):
        list(make_scripted_client(make_fake_opener(BODY, most=300), other)[0].read(URI))


@pytest.mark.parametrize(
    "answer, attempts, message",
    [
        (
            make_fake_opener(BODY, most=1),
            5,
            "The connection closed before the whole body had arrived",
        ),
        (ConnectionResetError(URI), 5, "ConnectionResetError"),
        (status(403), 1, "HTTPError 403"),
        (status(404), 1, NOT_FOUND_MESSAGE),
    ],
)
def test_retries_are_bounded_and_errors_omit_url(answer, attempts, message):
    client, requested_ranges = make_scripted_client(answer)
    with pytest.raises(FetchError) as exc_info:
        list(client.read(URI))
    assert (len(requested_ranges), str(exc_info.value)) == (attempts, message)


@given(st.text("a\n", min_size=1).map(str.encode), st.integers(1, 9))
def test_range_reads_align_to_line_boundaries_and_reassemble_file(body, range_size):
    client = WebClient(make_fake_opener(body))
    file_version = client.probe(URI)
    offsets = range(0, len(body), range_size)
    parts = [
        b"".join(
            client.read_lines(
                URI, start, min(start + range_size, len(body)), file_version
            )
        )
        for start in offsets
    ]
    assert b"".join(parts) == body and all(
        part.endswith(b"\n") for part in list(filter(None, parts))[:-1]
    )


def test_parallel_download_recovers_from_dropped_connection_in_each_task(
    spark, tmp_path
):
    body = (
        b"".join(b"%d\n" % number for number in range(20_000))
        + b"x" * 200_000
        + b"\nlast"
    )
    full_opener = make_fake_opener(body)
    truncating_opener = make_fake_opener(body, most=1000)
    marker_dir = str(tmp_path)

    def opener(uri, headers):
        task_context = TaskContext.get()
        if (
            task_context is None
            or (
                marker := Path(marker_dir, f"task-{task_context.partitionId()}")
            ).exists()
        ):
            return full_opener(uri, headers)
        marker.touch()
        return truncating_opener(uri, headers)

    assert web.download_in_parts(
        spark, URI, f"{tmp_path}/copy", WebClient(opener, 1, 0, min_range_bytes=1000)
    )
    assert (
        b"".join(part.read_bytes() for part in sorted((tmp_path / "copy").iterdir()))
        == body
    )
    assert len(list(tmp_path.glob("task-*"))) == spark.sparkContext.defaultParallelism


def test_multiline_csv_is_ingested_and_failed_fetch_leaves_output_unchanged(
    spark, tmp_path
):
    note = '"' + "X,P,W,1,1,1,1,2026-01-01,B\r\n" * 20 + '"'
    rows = "".join(
        f'R{n % 50},P1,W1,{n},1,1,1,2026-01-05,"B\n{n}",{note}\r\n' for n in range(200)
    )
    body = f"{','.join(FEED_COLUMNS)},note\r\n{rows}".encode()

    def ingest(opener):
        client = WebClient(opener, 1, 0, min_range_bytes=1000)
        return run_ingest(
            spark, f"{tmp_path}/documents", URI, fetch=client, trace=["reports"]
        )

    result = ingest(make_fake_opener(body))
    with pytest.raises(
        FetchError,
        match=r"^Couldn't fetch https://host/export.csv: The connection closed",
    ):
        ingest(make_fake_opener(body, most=10))
    expected = sorted((f"R{n % 50}", f"B\n{n}", 4) for n in range(150, 200))
    assert (
        rows_of(result.documents.select("_id", "batch_number", "reports")) == expected
    )
    assert (
        result.summary.input_records == 200
        and "secret" not in (tmp_path / "pipeline_summary.json").read_text()
    )


def test_gzip_file_is_downloaded_unsplit_and_missing_file_raises(spark):
    client = WebClient(
        make_fake_opener(gzip.compress(b"a\n1\n"), most=10),
        pause_seconds=0,
        min_range_bytes=1,
    )
    assert rows_of(
        read_feed(spark, Source.resolve("https://host/feed.csv.gz"), fetch=client)
    ) == [("1",)]
    with pytest.raises(SourceNotFoundError):
        read_feed(
            spark, Source.resolve(URI), fetch=make_scripted_client(status(404))[0]
        )
