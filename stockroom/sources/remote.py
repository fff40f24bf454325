"""Download feeds from HTTP and blob URIs to shared staging storage on the executors."""

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import uris
from stockroom.session import ship_library
from stockroom.sinks.files import write_table
from stockroom.sources.addresses import FetchError, delivery_kind
from stockroom.sources.blobs import AzureBlobService, BlobAccount
from stockroom.sources.compression import decompress_chunks
from stockroom.sources.web import WebClient
from stockroom.task_files import whole_file

# The standard environment variable that Azure tools read credentials from.
CONNECTION_STRING_VARIABLE = "AZURE_STORAGE_CONNECTION_STRING"
DEFAULT_SUFFIX = ".csv"

#: Takes a request row as a dict and yields the content of its ``source_uri`` in chunks.
Fetcher = Callable[[dict], Iterator[bytes]]

_MANIFEST_SCHEMA = """
    file_id bigint, kind string, suffix string, status string,
    size_bytes bigint, sha256 string, staged_path string, error string
"""


def blob_connection_string() -> str:
    """Return the blob storage connection string, or raise ``FetchError`` if it is not set."""
    connection_string = os.environ.get(CONNECTION_STRING_VARIABLE)
    if not connection_string:
        raise FetchError(
            f"Set {CONNECTION_STRING_VARIABLE} to read from az:// addresses"
        )
    return connection_string


def fetch_from_network(
    request: dict, client: WebClient = WebClient()
) -> Iterator[bytes]:
    """Download from blob storage or a web server, resuming interrupted HTTP transfers."""
    if request["kind"] != "blob":
        return client.read(request["source_uri"])
    _, container, path = re.match(
        uris.URI_PARTS_PATTERN, request["source_uri"]
    ).groups()
    return AzureBlobService().read(
        BlobAccount.parse(blob_connection_string()), container, path.lstrip("/")
    )


def fetch_recorded(request: dict) -> Iterator[bytes]:
    """Yield the request's recorded ``body``. Used to stage deliveries that were archived in a table."""
    if request["body"] is None:
        raise FetchError("No response was recorded")
    yield request["body"].encode()


def stage_remote_feeds(
    requests: DataFrame, staging_dir: str, fetch: Fetcher = fetch_from_network
) -> DataFrame:
    """Download each HTTP or blob (file_id, source_uri) to ``staging_dir/files`` and return a manifest.

    Tasks stream response bodies in chunks. A failed fetch is recorded and does not stop the others.
    The manifest is written eagerly to ``staging_dir/manifest``, so reading it does not repeat the
    downloads. It omits the URIs because they may contain credentials. Each staged file is named
    after its ``file_id`` plus the URI's extension, or the request's ``suffix`` if that column exists.
    Files are decompressed if the request specifies a ``compression``.
    """
    spark = requests.sparkSession
    ship_library(spark)
    suffix = (
        F.col("suffix")
        if "suffix" in requests.columns
        else uris.suffix(F.col("source_uri"))
    )
    remote_requests = requests.withColumns(
        {"kind": delivery_kind(), "suffix": F.coalesce(suffix, F.lit(DEFAULT_SUFFIX))}
    )
    remote_requests = remote_requests.filter(F.col("kind").isin("http", "blob"))
    folder = storage.qualify_path(spark, storage.join(staging_dir, "files"))
    # The URI list is small even when the downloads are slow, so repartition it to use all cores.
    repartitioned = remote_requests.repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    manifest = repartitioned.mapInArrow(
        partial(_stage_batches, folder, fetch), _MANIFEST_SCHEMA
    )
    return write_table(manifest, storage.join(staging_dir, "manifest"))


def _stage_batches(folder: str, fetch: Fetcher, batches: Iterator[pa.RecordBatch]):
    string_type, long_type = pa.string(), pa.int64()
    result_types = {
        "status": string_type,
        "size_bytes": long_type,
        "sha256": string_type,
        "staged_path": string_type,
        "error": string_type,
    }
    for batch in batches:
        requests = (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))
        results = [_stage_file(folder, fetch, request) for request in requests]
        columns = {name: batch[name] for name in ("file_id", "kind", "suffix")}
        for name, data_type in result_types.items():
            columns[name] = pa.array(
                [result.get(name) for result in results], data_type
            )
        yield pa.RecordBatch.from_pydict(columns)


def _stage_file(folder: str, fetch: Fetcher, request: dict) -> dict:
    # Spark infers the compression codec from the suffix, so keep it, but only if it is safe in a file name.
    suffix = request["suffix"] if re.fullmatch(r"\.\w{1,16}", request["suffix"]) else ""
    path = f"{folder}/{request['file_id']}{suffix}"
    digest, size = hashlib.sha256(), 0
    chunks = _chunks(fetch, request)
    compression = request.get("compression")
    try:
        with whole_file(path) as staged_file:
            for chunk in (
                decompress_chunks(chunks, compression) if compression else chunks
            ):
                size += staged_file.write(chunk)
                digest.update(chunk)
    except FetchError as error:
        return {"status": "failed", "error": str(error)}
    return {
        "status": "staged",
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "staged_path": path,
    }


def _chunks(fetch: Fetcher, request: dict) -> Iterator[bytes]:
    """Wrap source errors in ``FetchError`` to distinguish them from staging errors, which should fail the task."""
    try:
        yield from fetch(request)
    except Exception as error:
        raise FetchError.of(error) from None
