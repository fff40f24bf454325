"""Repairing the stored collection so that schema validation can be enabled."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import non_negative_units
from stockroom.operators.documents import feed_documents, flatten
from stockroom.period import PERIOD_END
from stockroom.plans.quality.documents import audit_collection
from stockroom.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, QUANTITIES
from stockroom.sinks.files import write_table
from stockroom.sinks.table import VersionedTable
from stockroom.sources.tables import read_table, table_path


class RepairError(RuntimeError):
    """The repaired collection still fails validation and was not published."""


def collection_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_END,
) -> DataFrame:
    """Repair the collection, and return each document with the ``action`` taken and its number of ``violations``.

    Unrepairable documents are moved to a quarantine table unchanged, along with their violations. The
    quarantine is partitioned by source table version, so a later repair doesn't overwrite earlier results.
    """
    output_dir = storage.resolve_output_folder(spark, output_dir, "repair")
    feed = read_table(spark, data_dir, "inventory_feed")
    collection = VersionedTable(
        spark, storage.join(output_dir, "collection"), "_id", DOCUMENT_SCHEMA
    )
    collection.adopt(table_path(data_dir, "inventory_store"))
    version = collection.version()
    results = storage.materialize(
        repair_documents(collection.read(version), feed_documents(feed, run_at)),
        "repair",
    )

    is_quarantined = F.col("action") == "set_aside"
    repaired = results.filter(~is_quarantined)
    if not audit_collection(
        repaired.filter("action <> 'kept'").select(*DOCUMENT_COLUMNS)
    ).isEmpty():
        raise RepairError("Some repaired documents still break the validator")
    quarantine_path = storage.join(output_dir, "quarantine", f"batch={version.number}")
    write_table(
        results.filter(is_quarantined).select(*DOCUMENT_COLUMNS, "faults"),
        quarantine_path,
    )
    collection.replace(repaired)
    return flatten(results).withColumn("violations", F.size("faults")).drop("faults")


def repair_documents(inventory: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each stored document after repair, with its ``action`` and its original violations in ``faults``.

    Valid documents are unchanged. Invalid documents that have a product, warehouse and timestamp are fixed
    using the feed's defaults. The rest are reloaded from the ``incoming`` document with the same ``_id``,
    or marked for quarantine if there is none.
    """
    violations = audit_collection(inventory).groupBy("_id")
    violations = violations.agg(
        F.sort_array(F.collect_list(F.struct("path", "problem", "value"))).alias(
            "faults"
        )
    )
    replacements = incoming.select("_id", F.struct(*DOCUMENT_COLUMNS).alias("fresh"))
    is_fixable = (
        F.isnotnull("product_id")
        & F.isnotnull("warehouse_id")
        & F.isnotnull("last_updated")
    )
    action = (
        F.when(F.isnull("faults"), "kept")
        .when(is_fixable, "mended")
        .when(F.isnotnull("fresh"), "reloaded")
        .otherwise("set_aside")
    )
    original = F.struct(*DOCUMENT_COLUMNS)
    stock = F.struct(
        *(
            non_negative_units(F.col("stock")[q.field], q.default).alias(q.field)
            for q in QUANTITIES
        )
    )
    fixed = original.withField(
        "inventory_id", F.coalesce("inventory_id", "_id")
    ).withField("stock", stock)
    document = (
        F.when(action == "mended", fixed)
        .when(action == "reloaded", F.col("fresh"))
        .otherwise(original)
    )
    return (
        inventory.join(violations, "_id", "left")
        .join(replacements, "_id", "left")
        .select(
            document.alias("document"),
            action.alias("action"),
            F.coalesce("faults", F.array()).alias("faults"),
        )
        .select("document.*", "action", "faults")
    )
