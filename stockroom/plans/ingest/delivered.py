"""Run the inventory job and its validation checks on individual files delivered by warehouses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.documents import flatten
from stockroom.period import PERIOD_END
from stockroom.plans.ingest.feeds import documents_dir
from stockroom.plans.ingest.run import count_records, ingest_deliveries
from stockroom.sinks.files import write_json_lines
from stockroom.sources import deliveries, remote
from stockroom.sources.addresses import Source, delivery_format, resolve_deliveries
from stockroom.sources.tables import read_table


def inventory_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Publish the delivered CSV files as one feed, ignoring header order and case."""
    return _ingest_format(spark, data_dir, "csv", output_dir, run_at)


def inventory_ingest_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Publish the delivered JSON Lines files as one feed. Malformed lines are quarantined."""
    return _ingest_format(spark, data_dir, "json", output_dir, run_at)


def delivery_run_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a dry-run summary for each delivered file, as if it were ingested on its own."""
    summaries = summarize_deliveries(read_table(spark, data_dir, "feed_files"))
    output_dir = storage.resolve_output_folder(spark, output_dir, "deliveries")
    return write_json_lines(summaries, storage.join(output_dir, "summaries"))


def summarize_deliveries(files: DataFrame) -> DataFrame:
    """Return each file's status (ok, missing_columns or not_read) and, if it is ok, its record counts."""
    lines = storage.materialize(deliveries.parse_lines(files), "lines")
    counts = count_records(lines.filter("is_row"), "file_id")
    status = (
        F.when(F.col("absent_columns").isNull(), "not_read")
        .when(F.size("absent_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        files.select("file_id", delivery_format().alias("format"))
        .join(deliveries.check_file_schemas(lines), "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "format",
            status.alias("status"),
            *(
                F.when(status == "ok", F.coalesce(name, F.lit(0))).alias(name)
                for name in counts.drop("file_id").columns
            ),
        )
    )


def feed_schema_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing columns and type mismatches in every delivered CSV and JSON file."""
    lines = deliveries.parse_lines(read_table(spark, data_dir, "feed_files"))
    return deliveries.check_file_schemas(lines).select("file_id", F.inline("findings"))


def feed_source_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery's URI to a readable source or an error, along with the URI to use in logs."""
    return resolve_deliveries(read_table(spark, data_dir, "feed_files"))


def remote_feed_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetch: remote.Fetcher = remote.fetch_recorded,
) -> DataFrame:
    """Copy all web and blob deliveries to shared staging, and return each staged file's size and checksum.

    By default, the bodies archived in the table are staged. Pass ``remote.fetch_from_network`` to
    download them again.
    """
    requests = read_table(spark, data_dir, "feed_files").select(
        "file_id", "source_uri", "body"
    )
    staging_dir = storage.resolve_output_folder(spark, output_dir, "staging")
    manifest = remote.stage_remote_feeds(requests, staging_dir, fetch)
    return manifest.select(
        "file_id", "kind", "status", "suffix", "size_bytes", "sha256"
    )


def _ingest_format(
    spark: SparkSession,
    data_dir: str,
    source_format: str,
    output_dir: str | None,
    run_at: datetime,
) -> DataFrame:
    files = read_table(spark, data_dir, "feed_files")
    source = Source.resolve("feed_files", source_format)
    result = ingest_deliveries(
        files, source, documents_dir(spark, output_dir), run_at=run_at
    )
    return flatten(result.documents)
