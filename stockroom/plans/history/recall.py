"""Trace supplier batches that may have been exposed to a recalled batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.graphs import breadth_first_search
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_table


def batch_recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all batches linked to a recalled batch by shared inventory records, directly or transitively."""
    return trace_recall(valid_reports(read_table(spark, data_dir, "inventory_feed")))


def trace_recall(reports: DataFrame, damage_threshold: int = 25) -> DataFrame:
    """Return each affected batch with its distance in ``hops`` from the nearest recalled ``source_batch``.

    A batch is recalled if any of its reports has at least ``damage_threshold`` damaged units.
    """
    batch_records = (
        reports.filter(F.col("batch_number") != "")
        .groupBy(F.col("batch_number").alias("node"), F.col(KEY_COLUMN).alias("group"))
        .agg(F.max("damaged_stock").alias("damaged"))
    )
    batch_records = storage.materialize(batch_records, "holdings")
    recalled_batches = (
        batch_records.filter(F.col("damaged") >= damage_threshold)
        .select("node")
        .distinct()
    )
    record_counts = batch_records.groupBy("node").agg(F.count("*").alias("records"))
    return (
        breadth_first_search(recalled_batches, batch_records.select("node", "group"))
        .join(record_counts, "node")
        .select(
            F.col("node").alias("batch_number"),
            "hops",
            F.col("source").alias("source_batch"),
            "records",
        )
    )
