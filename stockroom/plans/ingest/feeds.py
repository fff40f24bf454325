"""Run the inventory job on the shop's feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.cleansing import rejected_rows, valid_reports
from stockroom.operators.documents import flatten
from stockroom.period import PERIOD_END
from stockroom.plans.ingest.run import (
    SUMMARY_SCHEMA,
    read_with_last_load_action,
    collection_table,
    dry_run,
    run_ingest,
)
from stockroom.sinks.files import write_table
from stockroom.sources.addresses import Source
from stockroom.sources.tables import read_table, table_path


def inventory_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Publish one document per inventory record, built from its latest valid report in the feed."""
    source = table_path(data_dir, "inventory_feed")
    output_json = documents_dir(spark, output_dir)
    return flatten(
        run_ingest(spark, output_json, source, "parquet", run_at=run_at).documents
    )


def inventory_ingest_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Publish the typed scanner delivery. Column type mismatches are reported but don't fail the run."""
    source = table_path(data_dir, "inventory_typed")
    output_json = documents_dir(spark, output_dir)
    return flatten(
        run_ingest(spark, output_json, source, "parquet", run_at=run_at).documents
    )


def inventory_ingest_synthetic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Run the job on the built-in synthetic feed, scaled to the row count of the real feed."""
    record_count = read_table(spark, data_dir, "inventory_feed").count()
    output_json = documents_dir(spark, output_dir)
    return flatten(
        run_ingest(
            spark, output_json, synthetic_records=record_count, run_at=run_at
        ).documents
    )


def inventory_ingest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Publish the feed and upsert it into the stored collection with last-write-wins semantics."""
    output_dir = storage.resolve_output_folder(spark, output_dir, "ingest")
    collection = collection_table(spark, storage.join(output_dir, "collection"))
    collection.adopt(table_path(data_dir, "inventory_store"))
    source = table_path(data_dir, "inventory_feed")
    output_json = documents_dir(spark, output_dir)
    run_ingest(
        spark, output_json, source, "parquet", run_at=run_at, collection=collection
    )
    return flatten(read_with_last_load_action(collection))


def inventory_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Write run summaries for the text feed and the typed delivery, one JSON record each."""
    output_dir = storage.resolve_output_folder(spark, output_dir, "summaries")
    paths = []
    for table_name in ("inventory_feed", "inventory_typed"):
        summary = dry_run(
            read_table(spark, data_dir, table_name),
            Source.resolve(table_name, "parquet"),
            run_at,
        )
        paths.append(storage.join(output_dir, f"{table_name}_summary.json"))
        summary.write(spark, paths[-1])
    summaries = spark.read.schema(SUMMARY_SCHEMA).json(paths)
    return summaries.withColumn("schema_errors", F.array_join("schema_errors", ","))


def inventory_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows with their raw values and all rejection reasons, so they can be fixed and resent."""
    rejects = rejected_rows(read_table(spark, data_dir, "inventory_feed"), "load_no")
    output_dir = storage.resolve_output_folder(spark, output_dir, "quarantine")
    quarantine = write_table(rejects, storage.join(output_dir, "quarantine"))
    return quarantine.withColumn("reasons", F.array_join("reasons", ","))


def feed_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed history of all valid reports, deduplicated after cleansing."""
    return valid_reports(read_table(spark, data_dir, "inventory_feed")).distinct()


def documents_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory where a run with this output folder publishes its documents."""
    return storage.join(
        storage.resolve_output_folder(spark, output_dir, "ingest"), "documents"
    )
