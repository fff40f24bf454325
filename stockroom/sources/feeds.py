"""Read a single inventory feed from any supported source URI."""

import os
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import uris
from stockroom.session import configure, pin_file_splits
from stockroom.sources import csv_records, remote
from stockroom.sources.addresses import NOT_FOUND_MESSAGE, FetchError, Source
from stockroom.sources.blobs import BlobAccount
from stockroom.sources.synthetic import DEFAULT_RECORDS, generate_synthetic_feed
from stockroom.sources.web import WebClient, download_in_parts

# Readers get no explicit schema, because the job must see the columns and types that were actually delivered.
READ_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        # Fail if headers differ between files, since their columns would otherwise be misaligned.
        # Use read_file_lines for such files.
        "enforceSchema": "false",
    },
    "json": {},
    "parquet": {},
}
# File extensions that Spark's readers recognize as compressed.
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# Splits of a multipart file share one sort key, in which this many low bits hold the byte offset within a part.
_PART_BITS = 36
_LINE_COLUMNS = ("file_id", "source_uri", "position", "line")


class SourceNotFoundError(FileNotFoundError):
    """Raised when the source path doesn't exist."""


@dataclass(frozen=True)
class Location:
    """A location where Spark can read a source, either in place or in shared staging."""

    spark: SparkSession
    source: Source
    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    #: Whether the files are consecutive parts of a single file, each named by its part number.
    is_in_parts: bool = False
    #: The file paths to read. If empty, all files at this location are read.
    only: Sequence[str] = field(default=(), repr=False)

    def load(self, file_format: str, **options: str) -> DataFrame:
        """Load this location with Spark's reader for the given format."""
        paths = list(map(storage.literal, self.only)) or self.path
        try:
            return self.spark.read.load(paths, file_format, **self.options, **options)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SourceNotFoundError(
                f"Nothing to read at {self.source.logged_uri}"
            ) from None

    def lines(self) -> DataFrame:
        """Read every LF-delimited ``line`` in splits, along with any partition columns from the directory names.

        ``file_id`` is a hash of the file's ``source_uri``. ``position`` orders the lines within a file and is
        stable across evaluations of this DataFrame.
        """
        pin_file_splits(self.spark)
        text_df = self.load("text", lineSep="\n")
        path = F.col("_metadata.file_path")
        split_offset = F.col("_metadata.file_block_start")
        if self.is_in_parts:
            part_number = F.col("_metadata.file_name").cast("bigint")
            path = F.lit(self.source.logged_uri)
            split_offset = F.shiftleft(part_number, _PART_BITS) + split_offset
        position = F.struct(
            split_offset.alias("file_block_start"),
            F.monotonically_increasing_id().alias("number"),
        )
        columns = zip((F.xxhash64(path), path, position, F.col("value")), _LINE_COLUMNS)
        return text_df.select(
            *(column.alias(name) for column, name in columns), *text_df.columns[1:]
        )

    def records(self) -> DataFrame:
        """Read like ``lines``, but strip line terminators and return each multiline CSV record as one row."""
        lines = self.lines().select(*_LINE_COLUMNS)
        if self.source.format == "csv" and csv_records.has_multiline_records(lines):
            return csv_records.assemble_records(lines)
        return csv_records.single_line_records(lines)

    def files(self) -> DataFrame:
        """List the ``path`` and ``file`` name of every file in Spark's file index for this location, even empty ones."""
        input_files = self.spark.createDataFrame(
            pa.table({"uri": pa.array(self.load("text").inputFiles(), pa.string())})
        )
        return input_files.select(
            uris.decode_file_uri(F.col("uri")).alias("path")
        ).withColumn("file", self.name_of(F.col("path")))

    def stamped_files(self) -> DataFrame:
        """List ``files`` with a ``stamp`` of size and modification time, null for empty files. No file is opened."""
        file_stats = (
            self.load("binaryFile")
            .filter("length > 0")
            .select(
                uris.decode_file_uri(F.col("_metadata.file_path")).alias("path"),
                F.struct(
                    F.col("length").alias("bytes"),
                    F.col("modificationTime").alias("changed_at"),
                ).alias("stamp"),
            )
        )
        return self.files().join(file_stats, "path", "left")

    def name_of(self, path: Column) -> Column:
        """Return a file's path relative to this directory, or its base name if this location isn't a directory."""
        base_dir = storage.join(
            (
                self.path
                if self.source.kind == "blob"
                else storage.qualify_path(self.spark, self.path)
            ),
            "",
        )
        relative_path = F.substr(path, F.lit(len(base_dir) + 1))
        return F.when(path.startswith(base_dir), relative_path).otherwise(
            F.substring_index(path, "/", -1)
        )


def read_feed(
    spark: SparkSession,
    source: Source,
    synthetic_records: int = DEFAULT_RECORDS,
    fetch: remote.Fetcher | WebClient = WebClient(),
) -> DataFrame:
    """Read the raw rows of a source: a file, a directory, a glob pattern or the built-in synthetic feed.

    Files of any size are read in splits, including multiline CSV. See ``locate`` for ``fetch``.
    """
    configure(spark)
    if source.kind == "synthetic":
        return generate_synthetic_feed(spark, synthetic_records)
    location = locate(spark, source, fetch)
    if source.format == "csv" and location.is_in_parts:
        return _materialize_parsed_csv(spark, location.records)
    if source.format == "csv" and csv_records.has_multiline_records(
        location.load("text"), "value"
    ):
        lines = location.lines()
        return _materialize_parsed_csv(
            spark,
            lambda: csv_records.assemble_records(lines),
            *lines.drop(*_LINE_COLUMNS).columns,
        )
    return location.load(source.format, **READ_OPTIONS[source.format])


def read_file_lines(
    spark: SparkSession, source: Source, fetch: remote.Fetcher | WebClient = WebClient()
) -> DataFrame:
    """Read the unparsed ``records`` of a source's text files, so each file can be parsed with its own schema."""
    return locate(spark, source, fetch).records()


def locate(
    spark: SparkSession, source: Source, fetch: remote.Fetcher | WebClient = WebClient()
) -> Location:
    """Resolve a source's location. Files and blobs are read in place; executors copy the rest to shared staging.

    A ``WebClient`` downloads plain text with parallel range requests, and other files in one resumable transfer.
    Pass a custom ``Fetcher`` instead to download whole files.
    """
    configure(spark)
    if source.kind in ("local", "cluster"):
        return Location(spark, source, file_location(source))
    if source.kind == "blob" and (
        blob_location := BlobAccount.parse(remote.blob_connection_string()).locate(
            source.uri
        )
    ):
        return Location(spark, source, *blob_location)
    try:
        return _download(spark, source, fetch)
    except FetchError as error:
        if str(error) == NOT_FOUND_MESSAGE:
            raise SourceNotFoundError(
                f"Nothing to read at {source.logged_uri}"
            ) from None
        raise FetchError(f"Couldn't fetch {source.logged_uri}: {error}") from None


def file_location(source: Source) -> str:
    """Return the path that Spark reads for a local or cluster source."""
    uri_parts = re.match(uris.URI_PARTS_PATTERN, source.uri)
    if source.kind == "local" and uri_parts:
        return f"file://{uri_parts[3]}"
    return (
        f"file://{os.path.expanduser(source.uri)}"
        if source.uri.startswith("~")
        else source.uri
    )


def _materialize_parsed_csv(
    spark: SparkSession, load_records: Callable[[], DataFrame], *keep_columns: str
) -> DataFrame:
    """Materialize the parsed CSV, since jobs read a feed several times. The intermediate records are discarded."""
    with storage.passing_tables(spark):
        return storage.store(
            csv_records.records_to_table(load_records(), *keep_columns),
            storage.create_scratch_folder(spark, "cells"),
            spark,
        )


def _download(
    spark: SparkSession, source: Source, fetch: remote.Fetcher | WebClient
) -> Location:
    uri = source.uri
    staging_dir = storage.create_scratch_folder(spark, "download")
    is_plain_text = (
        source.format != "parquet"
        and not source.logged_uri.lower().endswith(_COMPRESSED_SUFFIXES)
    )
    if isinstance(fetch, WebClient) and source.kind == "http" and is_plain_text:
        if download_in_parts(spark, uri, staging_dir, fetch):
            return Location(spark, source, staging_dir, is_in_parts=True)

    def fetch_source(request: dict):
        request = request | {"source_uri": uri}
        return (
            remote.fetch_from_network(request, fetch)
            if isinstance(fetch, WebClient)
            else fetch(request)
        )

    # Query plans end up in logs, so this DataFrame only holds the URI with its credentials removed.
    request_df = spark.range(1).select(
        F.col("id").alias("file_id"), F.lit(source.logged_uri).alias("source_uri")
    )
    result = remote.stage_remote_feeds(request_df, staging_dir, fetch_source).first()
    if result.status != "staged":
        raise FetchError(result.error)
    return Location(spark, source, result.staged_path)
