"""Run the inventory job on many blobs of mixed formats and report the outcome of each.

Executors copy the blobs to shared staging, decompressing them in transit. Each blob is then read with its own
schema. A blob's ``status`` is ok, not_found, missing_columns, or not_read if its format is unknown or it is
corrupt, in which case ``error`` reports the corruption. Only blobs with status ok contribute rows.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.cleansing import CHECKED_SCHEMA, cleanse_and_validate
from stockroom.operators.history import get_latest_reports_with_lineage
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RowNumber
from stockroom.plans.ingest.run import IngestResult, ingest_checked
from stockroom.session import configure, ship_library
from stockroom.sources import (
    compression,
    csv_records,
    deliveries,
    parquet_files,
    remote,
)
from stockroom.sources.addresses import (
    CORRUPT_FILE_MESSAGE,
    FORMATS,
    NOT_FOUND_MESSAGE,
    FetchError,
    Source,
    resolve_deliveries,
)
from stockroom.sources.blobs import AzureBlobService, BlobAccount, BlobService
from stockroom.sources.feeds import Location

#: Takes a request (a dict of its columns, including ``address``) and its account, and yields the blob's bytes.
BlobFetcher = Callable[[dict, BlobAccount], Iterator[bytes]]

_COMPRESSION_SUFFIX_PATTERN = rf"\.({'|'.join(compression.CODECS)})"
_NAMES_PER_BATCH = 5000


def fetch_blob(request: dict, account: BlobAccount) -> Iterator[bytes]:
    """Download a blob using the Azure client."""
    return AzureBlobService().read(account, request["container"], request["path"])


def ingest_container(
    spark: SparkSession,
    container: str,
    output_json: str,
    connection_string: str | None = None,
    service: BlobService = AzureBlobService(),
    prefix: str = "",
    quoted_line_breaks: bool = False,
    **options,
) -> IngestResult:
    """Ingest all blobs in a container whose names start with ``prefix`` as a single feed.

    Format and compression are inferred from the blob name, e.g. ``week-3.csv.gz``. Each document also includes
    the ``blob_name`` of its latest report (ties go to the first name in code point order) and its record's count
    of valid ``reports``. Rejected rows also include their blob name, and the folder ending in ``_files`` lists
    the outcome of every blob. CSV is parsed line by line unless ``quoted_line_breaks`` is set.

    The connection string is read from the environment by default. Corrupt or missing blobs don't affect the
    others, but any other fetch error aborts the run before anything is published.
    """
    account = BlobAccount.parse(connection_string or remote.blob_connection_string())
    blob_names = _list_blobs(
        configure(spark), lambda: service.names(account, container, prefix)
    )
    source_format = F.regexp_extract(
        F.lower("blob_name"),
        rf"\.({'|'.join(FORMATS)})(?:{_COMPRESSION_SUFFIX_PATTERN})?\z",
        1,
    )
    blobs = (
        Ordering.sample(blob_names, None, ["blob_name"])
        .with_columns(blob_names, file_id=RowNumber())
        .select(
            "*",
            F.concat(F.lit(f"az://{container}/"), "blob_name").alias("source_uri"),
            F.nullif(source_format, F.lit("")).alias("format"),
            _compression_from_name(F.col("blob_name")),
        )
    )
    blobs = storage.materialize(blobs, "blob-list")

    def fetch(blob: dict) -> Iterator[bytes]:
        return service.read(account, container, blob["blob_name"])

    checked, outcomes = _read_blobs(blobs, fetch, quoted_line_breaks)
    return ingest_checked(
        lookup_join(checked, blobs.select("file_id", "blob_name"), ["file_id"]),
        Source("blob", "mixed", f"az://{container}/{prefix}", None),
        output_json,
        file_checks=blobs.drop("source_uri").join(outcomes, "file_id"),
        trace=("blob_name", "reports"),
        **options,
    )


def ingest_blobs(
    requests: DataFrame,
    output_json: str,
    connection_strings: Mapping[str, str] | None = None,
    fetch: BlobFetcher = fetch_blob,
    quoted_line_breaks: bool = False,
    **options,
) -> DataFrame:
    """Ingest the blobs in ``requests`` (file_id, source_uri, source_format) as one feed and return their outcomes.

    ``connection_strings`` maps container name patterns to connection strings, and the first match is used.
    By default, the connection string from the environment is used for all containers. ``documents`` counts the
    documents whose latest report came from each blob, with ties attributed to the lowest ``file_id``.
    Otherwise behaves like ``ingest_container``.
    """
    configure(requests.sparkSession)
    connections_by_pattern = connection_strings or {
        ".*": remote.blob_connection_string()
    }
    accounts = [
        BlobAccount.parse(connection_string)
        for connection_string in connections_by_pattern.values()
    ]
    blobs = _resolve_blob_addresses(
        requests, list(connections_by_pattern), accounts
    ).select("*", _compression_from_name(F.col("path")))
    checked, outcomes = _read_blobs(
        blobs, lambda blob: fetch(blob, accounts[blob["account"]]), quoted_line_breaks
    )
    file_checks = blobs.select("file_id", "logged_uri").join(outcomes, "file_id")
    ingest_checked(
        checked,
        Source("blob", "mixed", "az://*", None),
        output_json,
        file_checks=file_checks,
        **options,
    )

    latest_reports = get_latest_reports_with_lineage(
        checked.filter(F.isnull("rejected")), "file_id"
    )
    per_file_stats = [
        outcomes.select("file_id", "status"),
        checked.groupBy("file_id").agg(
            F.count("*").alias("input_records"),
            F.count("rejected").alias("invalid_records"),
        ),
        latest_reports.groupBy("file_id").agg(F.count("*").alias("documents")),
    ]
    count_columns = ("input_records", "invalid_records", "documents")
    return reduce(
        lambda acc, df: acc.join(df, "file_id", "left"), per_file_stats, blobs
    ).select(
        "file_id",
        "address",
        "credential",
        "status",
        *(
            F.when(F.col("status") == "ok", F.coalesce(name, F.lit(0))).alias(name)
            for name in count_columns
        ),
    )


def _list_blobs(
    spark: SparkSession, list_names: Callable[[], Iterator[str]]
) -> DataFrame:
    """List blob names in a single task, since pagination is sequential, and stream them to storage."""
    schema = pa.schema({"blob_name": pa.string(), "error": pa.string()})

    def iter_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            names = iter(list_names())
            while batch := list(islice(names, _NAMES_PER_BATCH)):
                yield pa.record_batch([batch, [None] * len(batch)], schema=schema)
        except Exception as error:
            yield pa.record_batch([[None], [str(FetchError.of(error))]], schema=schema)

    ship_library(spark)
    listing = spark.range(0, 1, 1, 1).mapInArrow(
        iter_name_batches, "blob_name string, error string"
    )
    listing = storage.materialize(listing, "blob-names")
    if failure := listing.filter(F.isnotnull("error")).first():
        raise FetchError(f"Couldn't list the container: {failure.error}")
    return listing.select("blob_name")


def _compression_from_name(name: Column) -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(name), rf"{_COMPRESSION_SUFFIX_PATTERN}\z", 1),
        F.lit(""),
    ).alias("compression")


def _resolve_blob_addresses(
    requests: DataFrame, patterns: list[str], accounts: list[BlobAccount]
) -> DataFrame:
    """Filter to blob requests and add each one's ``account`` index, ``address`` and ``credential`` type."""
    blobs = (
        resolve_deliveries(requests, *requests.drop("file_id").columns)
        .filter("kind = 'blob'")
        .drop("error")
    )
    matches = (
        F.when(F.col("container").rlike(rf"(?s)^(?:{pattern})\z"), index)
        for index, pattern in enumerate(patterns)
    )
    no_match_error = F.raise_error(
        F.concat(
            F.lit("No connection string was given for the container of "), "logged_uri"
        )
    )
    account_index = F.col("account")
    return blobs.withColumn(
        "account", F.coalesce(*matches, no_match_error)
    ).withColumns(
        {
            "address": F.concat_ws(
                "/",
                F.lit([account.root for account in accounts])[account_index],
                "container",
                "path",
            ),
            "credential": F.lit([account.credential for account in accounts])[
                account_index
            ],
        }
    )


def _read_blobs(
    blobs: DataFrame, fetch: remote.Fetcher, quoted_line_breaks: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the ``cleanse_and_validate`` output for blobs with status ok, and every blob's status and findings."""
    staging_dir = storage.create_scratch_folder(blobs.sparkSession, "blobs")
    suffix = F.concat(
        F.lit("."),
        F.when(F.col("format").isin(*FORMATS), F.col("format")).otherwise("other"),
    )
    staged = remote.stage_remote_feeds(
        blobs.withColumn("suffix", suffix), staging_dir, fetch
    )
    if failure := staged.filter(
        ~F.col("error").isin(NOT_FOUND_MESSAGE, CORRUPT_FILE_MESSAGE)
    ).first():
        raise FetchError(
            f"Couldn't fetch the blob of file {failure.file_id}: {failure.error}"
        )

    downloaded = staged.filter(F.isnull("error"))
    lines = storage.materialize(
        _parse_staged_text(
            downloaded, storage.join(staging_dir, "files"), quoted_line_breaks
        ),
        "lines",
    )
    parquet_rows, parquet_checks = _read_staged_parquet(
        downloaded.filter("suffix = '.parquet'")
    )
    schema_checks = deliveries.check_file_schemas(lines).unionByName(
        parquet_checks, allowMissingColumns=True
    )
    status = (
        F.when(F.col("error") == NOT_FOUND_MESSAGE, "not_found")
        .when(F.isnotnull("error") | F.isnull("absent_columns"), "not_read")
        .when(F.size("absent_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    outcomes = staged.join(schema_checks, "file_id", "left").withColumn(
        "error", F.coalesce("error", "read_error")
    )
    outcomes = outcomes.select(
        "file_id", status.alias("status"), "error", "findings", "absent_columns"
    )
    outcomes = storage.materialize(outcomes, "checks")
    rows = cleanse_and_validate(
        lines.filter("is_row"), *deliveries.PROVENANCE_COLUMNS
    ).unionByName(parquet_rows, allowMissingColumns=True)
    return (
        lookup_join(
            rows,
            outcomes.filter("status <> 'ok'").select("file_id"),
            ["file_id"],
            "left_anti",
        ),
        outcomes,
    )


def _staged_id_from_path(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1).cast("bigint")


def _parse_staged_text(
    staged: DataFrame, folder: str, quoted_line_breaks: bool
) -> DataFrame:
    """Parse the staged text files, adding a blank placeholder line per file because Spark skips empty files."""
    spark, parsed_dfs = staged.sparkSession, []
    for text_format in deliveries.TEXT_FORMATS:
        lines = staged.filter(F.col("suffix") == f".{text_format}").selectExpr(
            "file_id",
            "staged_path AS source_uri",
            "named_struct('file_block_start', 0L, 'number', 0L) AS position",
            "string(NULL) AS line",
            "false AS is_broken",
        )
        pattern = storage.join(folder, f"*.{text_format}")
        if storage.exists(spark, pattern):
            # Use pathGlobFilter on the folder so that Spark doesn't look up each file individually.
            location = Location(
                spark,
                Source("cluster", text_format, pattern, pattern),
                folder,
                {"pathGlobFilter": f"*.{text_format}"},
            )
            records = (
                location.records()
                if quoted_line_breaks
                else csv_records.single_line_records(location.lines())
            )
            lines = records.withColumn(
                "file_id", _staged_id_from_path(F.col("source_uri"))
            ).unionByName(lines)
        parsed_dfs.append(
            deliveries.parse_file_lines(lines, text_format).drop("source_uri")
        )
    return reduce(DataFrame.unionByName, parsed_dfs)


def _read_staged_parquet(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read the staged Parquet files.

    Returns the materialized ``cleanse_and_validate`` output, and each file's findings and ``read_error``.
    """
    spark = staged.sparkSession
    footers = parquet_files.scan_footers(
        staged.select("file_id", F.col("staged_path").alias("path"))
    )
    scratch_dir = storage.create_scratch_folder(spark, "typed")
    for df in parquet_files.read_by_layout(
        footers, lambda path: {"file_id": _staged_id_from_path(path)}
    ):
        df.write.mode("append").parquet(scratch_dir)
    rows = spark.read.schema(f"{CHECKED_SCHEMA}, file_id bigint").parquet(scratch_dir)
    read_error = parquet_files.read_error(F.coalesce("count", F.lit(0))).alias(
        "read_error"
    )
    footers_with_counts = footers.join(
        rows.groupBy("file_id").count(), "file_id", "left"
    )
    return rows, footers_with_counts.select(
        "file_id", "findings", "absent_columns", read_error
    )
