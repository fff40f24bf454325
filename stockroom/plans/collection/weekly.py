"""Applying the feed's weekly loads in order, and rolling back the latest load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.documents import content, feed_documents, flatten
from stockroom.period import PERIOD_END
from stockroom.schema import DOCUMENT_SCHEMA
from stockroom.sinks.table import VersionedTable
from stockroom.sources.tables import read_table, read_tables, table_path


def open_collection_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the collection table, which tracks each document's ``last_load`` and how many ``loads`` wrote it.

    Each load commits one table version, whose ``progress`` is the last completed load number.
    """
    return VersionedTable(
        spark, path, "_id", f"{DOCUMENT_SCHEMA}, last_load int, loads bigint"
    )


def inventory_load_sequence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Apply the weekly loads to the collection in order. A rerun resumes after the last completed load."""
    collection = _apply_all_loads(spark, data_dir, output_dir, run_at)
    documents = flatten(collection.read()).drop("loaded_at")
    return documents.withColumn("loads", F.coalesce("loads", F.lit(0)))


def apply_loads(
    collection: VersionedTable, feed: DataFrame, run_at: datetime
) -> list[int]:
    """Upsert each pending load as a separate table version, and return the applied load numbers.

    A load's documents are built only from its own rows and overwrite stored documents, even newer
    ones. All loads are computed in one pass over the feed, and only changed documents are written.
    """
    version = collection.version()
    if version.progress is not None:
        feed = feed.filter(F.col("load_no") > version.progress)
    pending_loads = list_load_numbers(feed)
    if not pending_loads:
        return []
    documents = feed_documents(feed, run_at, "load_no").withColumnRenamed(
        "load_no", "last_load"
    )
    # Each record has one document per load, so the row number is its running load count.
    new_load_count = F.row_number().over(Window.partitionBy("_id").orderBy("last_load"))
    with_counts = documents.withColumn("loads", new_load_count)
    if version.progress is not None:
        previous_counts = collection.read(version).select(
            "_id", F.col("loads").alias("loads_before")
        )
        total_load_count = F.col("loads") + F.coalesce("loads_before", F.lit(0))
        with_counts = with_counts.join(previous_counts, "_id", "left").withColumn(
            "loads", total_load_count
        )
    collection.upsert_in_steps(with_counts, "last_load", pending_loads)
    return pending_loads


def list_load_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's sorted load numbers. Safe to collect: there is one per week, regardless of feed size."""
    return sorted(row.load_no for row in feed.select("load_no").distinct().collect())


def collection_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Roll back the latest load, and return the rollback action for each document it wrote."""
    return roll_back_last_load(_apply_all_loads(spark, data_dir, output_dir, run_at))


def roll_back_last_load(collection: VersionedTable) -> DataFrame:
    """Restore the collection to its state before the last completed load, which becomes pending again.

    Returns each affected ``_id`` with its ``action``: ``restore``, with the restored document and its
    source load, or ``delete`` if the rolled-back load had inserted it.
    """
    current_version = target_version = collection.version()
    if current_version.progress is not None:
        while target_version.includes(current_version.progress):
            target_version = collection.version(target_version.number - 1)
        collection.restore(target_version)
    affected = collection.read(current_version).filter(
        F.col("last_load") == F.lit(current_version.progress)
    )
    restored = flatten(collection.read())
    content_columns = restored.drop("_id", "loaded_at", "last_load", "loads").columns
    return (
        affected.select("_id")
        .join(restored.withColumn("action", F.lit("restore")), "_id", "left")
        .select(
            "_id",
            F.coalesce("action", F.lit("delete")).alias("action"),
            F.col("last_load").alias("from_load"),
            *content_columns,
        )
    )


def upsert_counts_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each weekly load inserts, changes or rewrites with only a new timestamp."""
    return count_load_changes(
        *read_tables(spark, data_dir, "inventory_feed", "inventory_store")
    )


def count_load_changes(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the changes that each load would make if applied in order, without applying any."""
    state = content().alias("state")
    incoming = feed_documents(feed, PERIOD_END, "load_no").select(
        "_id", "load_no", state
    )
    # Stored documents get a null load_no, so they sort first and act as the baseline.
    writes = inventory.select("_id", state).unionByName(
        incoming, allowMissingColumns=True
    )
    previous_state = F.lag("state").over(Window.partitionBy("_id").orderBy("load_no"))
    change_type = (
        F.when(previous_state.isNull(), "inserted")
        .when(previous_state == F.col("state"), "restamped")
        .otherwise("changed")
    )
    all_loads = feed.select("load_no").distinct()
    changes = writes.select("load_no", change_type.alias("effect")).unionByName(
        all_loads, allowMissingColumns=True
    )
    counts = changes.groupBy("load_no").agg(
        *(
            F.count_if(F.col("effect") == kind).alias(kind)
            for kind in ("inserted", "changed", "restamped")
        ),
        F.count("effect").alias("written"),
    )
    # An unpartitioned window is safe here because only one row per load remains.
    collection_size = F.sum("inserted").over(Window.orderBy("load_no"))
    return counts.withColumn("collection_size", collection_size).filter(
        F.col("load_no").isNotNull()
    )


def _apply_all_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_at: datetime
) -> VersionedTable:
    feed = read_table(spark, data_dir, "inventory_feed")
    output_dir = storage.resolve_output_folder(spark, output_dir, "loads")
    collection = open_collection_table(spark, storage.join(output_dir, "collection"))
    collection.adopt(table_path(data_dir, "inventory_store"))
    apply_loads(collection, feed, run_at)
    return collection
