"""One-off collection loads: conditional upserts, validated loads and writes to an external document store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import variants
from stockroom.functions.planning import once
from stockroom.functions.times import parse_iso
from stockroom.operators.documents import CONTENT_PATHS, feed_documents, flatten
from stockroom.operators.merge import count_upsert_changes, join_stored_and_incoming
from stockroom.operators.ranking import latest_per_key
from stockroom.operators.validation import find_violations, typed_document_columns
from stockroom.period import PERIOD_END
from stockroom.plans.ingest.run import (
    read_with_last_load_action,
    collection_table,
    load_documents,
)
from stockroom.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from stockroom.sinks.document_store import OutboxStore, open_store, upsert_documents
from stockroom.sinks.files import write_json_lines, write_table
from stockroom.sinks.table import VersionedTable
from stockroom.sources.exports import read_export
from stockroom.sources.tables import read_table, read_tables, table_path

logger = logging.getLogger(__name__)


def upsert_newer_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Upsert the feed into the collection without overwriting newer documents with stale records."""
    documents = feed_documents(read_table(spark, data_dir, "inventory_feed"), run_at)
    output_dir = storage.resolve_output_folder(spark, output_dir, "upsert")
    collection = collection_table(spark, storage.join(output_dir, "collection"))
    collection.adopt(table_path(data_dir, "inventory_store"))
    upsert_newer_documents(collection, storage.materialize(documents, "documents"))
    return flatten(read_with_last_load_action(collection))


def upsert_newer_documents(collection: VersionedTable, documents: DataFrame) -> None:
    """Upsert documents that are strictly newer. Stored documents with an unparseable timestamp are replaced."""
    stored_ts, incoming_ts = (
        parse_iso(F.col(f"{side}.last_updated")) for side in ("stored", "incoming")
    )
    load_documents(
        collection,
        documents,
        F.when(incoming_ts <= stored_ts, "skipped").otherwise("replaced"),
    )


def validated_collection_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming documents that pass validation and quarantine the invalid ones."""
    valid_df, invalid_df = validate_documents(
        read_table(spark, data_dir, "incoming_docs")
    )
    output_dir = storage.resolve_output_folder(spark, output_dir, "validated")
    write_table(invalid_df, storage.join(output_dir, "quarantine"))
    path = storage.join(output_dir, "collection")
    collection = VersionedTable(spark, path, "_id", f"{DOCUMENT_SCHEMA}, doc_no bigint")
    collection.adopt(table_path(data_dir, "inventory_store"))
    collection.upsert(valid_df)
    return flatten(collection.read())


def validate_documents(incoming_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate (doc_no, doc) rows.

    Returns the latest valid document per ``_id`` as typed columns, and the invalid documents with their violations.
    """
    violation = F.struct("path", "problem", "expected", "actual", "value")
    violations_df = (
        find_violations(incoming_df, "doc", "doc_no")
        .groupBy("doc_no")
        .agg(F.sort_array(F.collect_list(violation)).alias("violations"))
    )
    violations_df = storage.materialize(violations_df, "violations")
    valid_df = incoming_df.join(violations_df, "doc_no", "left_anti")
    parsed_df = valid_df.select(
        "doc_no", once(variants.parse(F.col("doc"))).alias("document")
    )
    typed_df = parsed_df.select(*typed_document_columns(F.col("document")), "doc_no")
    return latest_per_key(typed_df, ["_id"], ["doc_no"]), incoming_df.join(
        violations_df, "doc_no"
    )


def document_store_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
    address: str | None = None,
    database: str = "shop",
    collection: str = "inventory",
) -> DataFrame:
    """Upsert the feed's documents to the store at ``address``, or to an outbox, and return the write counts.

    For a document store, the counts come from its responses; rejected documents are not applied and are written
    to ``refused`` in the output directory. An outbox returns no responses, so its counts come from comparing the
    sent documents with the stored collection, which is assumed to match the target store's contents.
    """
    feed_df, stored_df = read_tables(
        spark, data_dir, "inventory_feed", "inventory_store"
    )
    output_dir = storage.resolve_output_folder(spark, output_dir, "store")
    store = open_store(
        spark, address or storage.join(output_dir, "outbox"), database, collection
    )
    documents = storage.materialize(feed_documents(feed_df, run_at), "documents")
    write_result, _, rejected_df = upsert_documents(documents, store)
    logger.info("Loaded %s: %s", store, write_result)
    if isinstance(store, OutboxStore):
        missing_batch_count = F.count_if(F.isnull("incoming.batch_number")).alias(
            "without_batch_number"
        )
        return count_upsert_changes(
            stored_df.select(*DOCUMENT_COLUMNS), documents, "_id", missing_batch_count
        )
    write_table(rejected_df, storage.join(output_dir, "refused"))
    sent, _, inserted, written = write_result
    counts = dict(
        sent=sent,
        inserted=inserted,
        modified=written - inserted,
        unchanged=sent - written,
        written=written,
    )
    return documents.agg(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        F.count_if(F.isnull("batch_number")).alias("without_batch_number"),
    )


def collection_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes a load of the full feed would make, without modifying the collection."""
    feed_df, stored_df = read_tables(
        spark, data_dir, "inventory_feed", "inventory_store"
    )
    return diff_documents(stored_df, feed_documents(feed_df, PERIOD_END))


def diff_documents(stored_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return an insert row for each new document and an update row for each field that would change."""

    def build_change_record(path: str, change_type: str):
        old_value, new_value = (
            F.col(f"{side}.{path}").cast("string") for side in ("stored", "incoming")
        )
        return F.struct(
            F.lit(path).alias("field"),
            F.lit(change_type).alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    updates = F.array(*(build_change_record(path, "update") for path in CONTENT_PATHS))
    changes = F.when(
        F.col("stored").isNull(), F.array(build_change_record("_id", "insert"))
    ).otherwise(updates)
    comparison_df = join_stored_and_incoming(
        stored_df, documents, "_id", "right"
    ).select("_id", F.inline(changes))
    return comparison_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def collection_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the collection unchanged as JSON Lines, one nested document per line, and return the exported lines."""
    path = storage.join(
        storage.resolve_output_folder(spark, output_dir, "export"), "documents"
    )
    write_json_lines(read_table(spark, data_dir, "inventory_store"), path)
    return read_export(spark, path).select(
        F.get_json_object("doc", "$._id").alias("_id"), "doc"
    )
