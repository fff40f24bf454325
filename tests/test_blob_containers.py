"""Tests for mixed-format container ingestion via a fake blob service. The key is a dummy; corruption is deliberate."""

import bz2
import gzip
import io
import json
import lzma

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockroom.plans.ingest.blobs import ingest_blobs, ingest_container
from stockroom.schema import FEED_COLUMNS
from stockroom.sources.addresses import (
    CORRUPT_FILE_MESSAGE,
    NOT_FOUND_MESSAGE,
    FetchError,
)
from stockroom.sources.compression import CHUNK_BYTES, decompress_chunks
from tests.support import rows_of, make_df

CONNECTION_STRING = "AccountName=shop;AccountKey=secret"


def report(inventory_id: str, available: int = 1, day: str = "2026-01-05") -> dict:
    return dict(
        zip(FEED_COLUMNS, (inventory_id, "P1", "W1", available, 0, 0, 5, day, "B1"))
    )


def to_csv_bytes(*reports: dict) -> bytes:
    return "\n".join(
        ",".join(map(str, row)) for row in (FEED_COLUMNS, *map(dict.values, reports))
    ).encode()


def to_parquet_bytes(*reports: dict) -> bytes:
    pq.write_table(pa.Table.from_pylist(list(reports)), buffer := io.BytesIO())
    return buffer.getvalue()


def make_fake_blob_service(blobs: dict[str, bytes | None]):
    class FakeBlobService:
        def names(self, account, container, prefix):
            if account.secret != "secret":
                raise PermissionError(account.secret)
            return (name for name in blobs if name.startswith(prefix))

        def read(self, account, container, name):
            if blobs[name] is None:
                raise FetchError(NOT_FOUND_MESSAGE)
            yield blobs[name][:1]
            yield blobs[name][1:]

    return FakeBlobService()


@pytest.mark.parametrize(
    "extension, pack",
    [("gz", gzip.compress), ("bz2", bz2.compress), ("xz", lzma.compress)],
)
def test_decompression_streams_chunks_and_detects_truncation(extension, pack):
    chunks = list(
        decompress_chunks(
            iter([pack(b"a" * 3 * CHUNK_BYTES), b"", pack(b"more")]), extension
        )
    )
    assert (
        b"".join(chunks) == b"a" * 3 * CHUNK_BYTES + b"more"
        and max(map(len, chunks)) <= CHUNK_BYTES
    )
    compressed = pack(b"some text")
    for size in range(1, len(compressed)):
        with pytest.raises(FetchError, match=CORRUPT_FILE_MESSAGE):
            list(decompress_chunks(iter([compressed[:size]]), extension))
    assert (
        b"".join(decompress_chunks(iter([b"p", b"lain text"]), extension))
        == b"plain text"
    )


def test_infers_format_from_blob_name_and_skips_corrupt_blobs(spark, tmp_path):
    large_csv = to_csv_bytes(*(report(f"lost-{n}") for n in range(100_000)))
    blobs = {
        "in/a#1.csv.gz": gzip.compress(
            to_csv_bytes(report("R1"), report("R2"), report(""))
        ),
        "in/b.JSON.bz2": bz2.compress(
            json.dumps(report("R2", 7, "2026-02-01")).encode()
        ),
        "in/B.parquet": to_parquet_bytes(
            report("R1"), report("R1"), report("R3", day="soon")
        ),
        "in/cut.csv.gz": gzip.compress(large_csv)[:-12],
        "in/cut.parquet": to_parquet_bytes(report("lost"))[:-12],
        "in/gone.csv": None,
        "in/notes.txt": b"nothing",
        "in/short.csv": b"inventory_id\nlost",
        "other.csv": to_csv_bytes(report("elsewhere")),
    }
    result = ingest_container(
        spark,
        "box",
        f"{tmp_path}/documents",
        CONNECTION_STRING,
        make_fake_blob_service(blobs),
        "in/",
    )
    with pytest.raises(
        FetchError, match="^Couldn't list the container: PermissionError$"
    ):
        ingest_container(
            spark,
            "box",
            f"{tmp_path}/documents",
            f"{CONNECTION_STRING}?",
            make_fake_blob_service(blobs),
        )

    assert rows_of(
        result.documents.select("_id", "stock.available", "blob_name", "reports")
    ) == [
        ("R1", 1, "in/B.parquet", 3),
        ("R2", 7, "in/b.JSON.bz2", 2),
    ]
    assert rows_of(result.quarantine.select("blob_name", "reasons")) == [
        ("in/B.parquet", ["bad_timestamp:last_updated"]),
        ("in/a#1.csv.gz", ["blank:inventory_id"]),
    ]
    skipped_files_df = spark.read.parquet(f"{tmp_path}/documents_files").filter(
        "status <> 'ok'"
    )
    assert rows_of(skipped_files_df.select("blob_name", "status", "error")) == [
        ("in/cut.csv.gz", "not_read", CORRUPT_FILE_MESSAGE),
        ("in/cut.parquet", "not_read", CORRUPT_FILE_MESSAGE),
        ("in/gone.csv", "not_found", NOT_FOUND_MESSAGE),
        ("in/notes.txt", "not_read", None),
        ("in/short.csv", "missing_columns", None),
    ]
    assert (result.summary.input_records, result.summary.invalid_records) == (7, 2)


def test_ingest_blobs_supports_compressed_and_parquet_files(spark, tmp_path):
    blobs = {
        "a.csv.gz": gzip.compress(to_csv_bytes(report('"R\n1"'))),
        "b": to_parquet_bytes(report("R2"), report("R3")),
    }
    rows = [(1, "az://box/a.csv.gz", "csv"), (2, "az://box/b", "parquet")]
    requests_df = make_df(
        spark, "file_id bigint, source_uri string, source_format string", rows
    )
    options = {
        "fetch": lambda blob, _: [blobs[blob["path"]]],
        "quoted_line_breaks": True,
    }
    results_df = ingest_blobs(
        requests_df, f"{tmp_path}/documents", {".*": CONNECTION_STRING}, **options
    )
    assert rows_of(results_df.drop("address", "credential")) == [
        (1, "ok", 1, 0, 1),
        (2, "ok", 2, 0, 2),
    ]
