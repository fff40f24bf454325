"""Audits that flag stored inventory records for manual review."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.numbers import ceil_div, floor_div
from stockroom.functions.text import is_empty
from stockroom.functions.times import seconds_between
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.documents import flatten, flatten_and_sanitize_stock
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RowNumber, Total
from stockroom.period import PERIOD_END
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_table, read_tables

_SECONDS_PER_DAY = 86_400


def orphan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records whose product isn't in the catalog. Loads don't enforce referential integrity."""
    return find_orphan_records(
        *read_tables(spark, data_dir, "inventory_store", "products")
    )


def find_orphan_records(
    store: DataFrame, products: DataFrame, product_key: str = "_id"
) -> DataFrame:
    """Anti-join the stored records against the catalog on the product id.

    Matching is exact, so null ids and ids that differ in case or padding are orphans.
    """
    catalog_ids = products.select(F.col(product_key).alias("product_id"))
    reason = F.when(is_empty(F.col("product_id")), "no_product_id").otherwise(
        "not_in_catalog"
    )
    return lookup_join(flatten(store), catalog_ids, ["product_id"], "left_anti").select(
        "_id", "product_id", "warehouse_id", "available", reason.alias("reason")
    )


def duplicate_inventory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock that may be double-counted: multiple records with the same product, warehouse and batch."""
    return find_duplicates(read_table(spark, data_dir, "inventory_store"))


def find_duplicates(store: DataFrame) -> DataFrame:
    """Return each product, warehouse and batch combination that has more than one record.

    Records missing any of these keys are excluded, since they can't be confirmed as duplicates.
    """
    group_keys = ("product_id", "warehouse_id", "batch_number")
    stock = flatten_and_sanitize_stock(store)
    for name in group_keys:
        stock = stock.filter(F.col(name) != "")
    groups = stock.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
        F.sum("available").alias("available"),
        F.max("available").alias("max_available"),
    )
    return groups.filter(F.col("records") > 1)


def stale_inventory(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Find stored records with no valid report in the last 30 days. They persist because loads never delete."""
    store, feed = read_tables(spark, data_dir, "inventory_store", "inventory_feed")
    return find_stale_records(store, valid_reports(feed), now)


def find_stale_records(
    store: DataFrame,
    reports: DataFrame,
    now: datetime,
    max_age: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return records that have no report or whose latest report is older than ``max_age``.

    Reports dated at or after ``now`` are attributed to clock skew and ignored.
    """
    last_report = F.col("last_report")
    last_report_times = (
        reports.filter(F.col("updated_at") < now)
        .groupBy(F.col(KEY_COLUMN).alias("_id"))
        .agg(F.max("updated_at").alias("last_report"))
    )
    days_since_report = floor_div(
        seconds_between(last_report, F.lit(now)), _SECONDS_PER_DAY
    )
    return (
        flatten(store)
        .join(last_report_times, "_id", "left")
        .filter(last_report.isNull() | (last_report < now - max_age))
        .select(
            "_id",
            "product_id",
            "warehouse_id",
            "available",
            "last_report",
            days_since_report.cast("int").alias("silent_days"),
        )
    )


def stock_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a deterministic 5% sample of each warehouse's records for a physical count."""
    return draw_stratified_sample(
        read_table(spark, data_dir, "inventory_store"), seed=seed
    )


def draw_stratified_sample(
    store: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` records per warehouse, taking those with the lowest seeded id hash.

    ``weight`` is the number of records that each sampled record represents. Change ``seed`` for a different sample.
    """
    hashed = flatten(store).select(
        "_id",
        "warehouse_id",
        "product_id",
        "available",
        F.xxhash64(F.lit(seed), "_id").alias("ticket"),
    )
    ranked = Ordering.sample(hashed, "warehouse_id", ["ticket", "_id"]).with_columns(
        hashed, place=RowNumber(), population=Total(F.lit(1))
    )
    sample_size = ceil_div(F.col("population"), sampling_interval)
    return (
        ranked.filter(F.col("place") <= sample_size)
        .withColumn("weight", F.col("population") / sample_size)
        .drop("ticket", "place")
    )
