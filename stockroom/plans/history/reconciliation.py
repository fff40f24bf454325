"""Reconcile scanner counts against the stock reported by the warehouses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.cleansing import cleanse, valid_reports
from stockroom.operators.ordering import Ordering, RunningMax
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_tables

_COMPARED_COLUMNS = ("product_id", "warehouse_id", "available_stock")


def scanner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scanner count with the feed as of the scan time to find missing, surplus and misplaced stock."""
    return reconcile_scans(
        *read_tables(spark, data_dir, "inventory_typed", "inventory_feed")
    )


def reconcile_scans(scans: DataFrame, feed: DataFrame) -> DataFrame:
    """Match one scan per record and timestamp to the latest report as of that time, with no lookback limit.

    ``status`` is the first match among unbooked, other_product, other_warehouse, short, over and
    agrees. Scans and reports are unioned into one timeline and the latest report is forward-filled,
    which avoids a join and needs only one shuffle.
    """

    def build_timeline(prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
        # Reports sort before scans on equal timestamps, so the as-of match is inclusive.
        report_events, scan_events = (
            prepare(df).select(
                KEY_COLUMN,
                "updated_at",
                F.lit(is_scan).alias("is_scan"),
                *_COMPARED_COLUMNS
            )
            for df, is_scan in ((feed, False), (scans, True))
        )
        return report_events.union(scan_events)

    ordering = Ordering.sample(
        build_timeline(cleanse), KEY_COLUMN, ["updated_at", "is_scan"]
    )
    report_struct = F.when(
        ~F.col("is_scan"), F.struct("updated_at", *_COMPARED_COLUMNS)
    )
    matched = ordering.with_columns(
        ordering.break_ties(build_timeline(valid_reports), _COMPARED_COLUMNS),
        book=RunningMax(report_struct),
    )
    difference = F.col("available_stock") - F.col("book.available_stock")
    status = (
        F.when(F.isnull("book"), "unbooked")
        .when(F.col("product_id") != F.col("book.product_id"), "other_product")
        .when(F.col("warehouse_id") != F.col("book.warehouse_id"), "other_warehouse")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("agrees")
    )
    return matched.filter("is_scan").select(
        KEY_COLUMN,
        F.col("updated_at").alias("scanned_at"),
        "product_id",
        "warehouse_id",
        F.col("available_stock").alias("scanned"),
        F.col("book.updated_at").alias("booked_at"),
        F.col("book.available_stock").alias("booked"),
        difference.alias("difference"),
        status.alias("status"),
    )
