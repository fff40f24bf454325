"""Point-in-time stock positions. Each record's latest report is carried forward regardless of its age."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.carts import distinct_adds
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.history import get_latest_reports, build_version_timeline
from stockroom.operators.ordering import Ordering, Lag, RunningSum, Total
from stockroom.period import MONTH_ENDS
from stockroom.schema import KEY_COLUMN, REPORT_COLUMNS
from stockroom.sources.tables import read_table, read_tables


def stock_as_of(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Reconstruct every record's position just before each month end."""
    return compute_positions_as_of(
        valid_reports(read_table(spark, data_dir, "inventory_feed")), cut_offs
    )


def compute_positions_as_of(
    reports: DataFrame, cut_offs: Sequence[datetime]
) -> DataFrame:
    """Return each record's latest report before each cut-off.

    Reports are deduplicated to one per record and interval first, so only those rows are exploded.
    """
    cut_offs = sorted(set(cut_offs))
    valid_from = F.col("first_cut_off")
    valid_to = F.col("following")
    first_cut_off = F.coalesce(
        *(F.when(F.col("updated_at") < cut_off, F.lit(cut_off)) for cut_off in cut_offs)
    )
    bucketed = reports.filter(F.col("updated_at") < cut_offs[-1]).withColumn(
        "first_cut_off", first_cut_off
    )
    latest_per_interval = get_latest_reports(bucketed, "first_cut_off").withColumn(
        "following",
        F.lead(valid_from).over(Window.partitionBy(KEY_COLUMN).orderBy(valid_from)),
    )
    as_of = F.col("as_of")
    return (
        latest_per_interval.withColumn("as_of", F.explode(F.lit(cut_offs)))
        .filter((as_of >= valid_from) & (valid_to.isNull() | (as_of < valid_to)))
        .select("as_of", *REPORT_COLUMNS)
    )


def daily_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's end-of-day stock for every day with a report from any warehouse."""
    return compute_end_of_day_totals(
        valid_reports(read_table(spark, data_dir, "inventory_feed"))
    )


def compute_end_of_day_totals(reports: DataFrame) -> DataFrame:
    """Compute warehouse totals as running sums of daily deltas, to avoid forward-filling every record.

    A record's last report of the day adds its stock to its warehouse, and is reversed on the next
    day on which the record reports. Every window partition has at most one row per day.
    """
    measures = {
        "records": F.lit(1),
        "available": F.col("available_stock"),
        "reserved": F.col("reserved_stock"),
        "damaged": F.col("damaged_stock"),
        "out_of_stock": (F.col("available_stock") == 0).cast("int"),
    }
    next_day = F.lead("day").over(Window.partitionBy(KEY_COLUMN).orderBy("day"))
    closing_reports = get_latest_reports(
        reports.withColumn("day", F.to_date("updated_at")), "day"
    )
    signed_entries = F.array(
        F.struct(F.col("day").alias("on"), F.lit(1).alias("sign")),
        F.struct(F.col("next_day").alias("on"), F.lit(-1).alias("sign")),
    )
    deltas = (
        closing_reports.withColumn("next_day", next_day)
        .select("*", F.inline(signed_entries))
        .filter(F.col("on").isNotNull())
        .groupBy("warehouse_id", F.col("on").alias("day"))
        .agg(
            *(
                F.sum(value * F.col("sign")).alias(name)
                for name, value in measures.items()
            )
        )
    )
    deltas = storage.materialize(deltas, "changes")

    days = deltas.select("day").distinct()
    calendar = Ordering.sample(days, None, ["day"]).with_columns(
        days, day_no=RunningSum(F.lit(1)), last_day_no=Total(F.lit(1))
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("day_no")
    end_day_no = F.coalesce(
        F.lead("day_no").over(warehouse_window) - 1, F.col("last_day_no")
    )
    stock_levels = deltas.join(calendar, "day").select(
        "warehouse_id",
        "day_no",
        end_day_no.alias("until"),
        *(F.sum(name).over(warehouse_window).alias(name) for name in measures),
    )
    return (
        stock_levels.filter(F.col("records") > 0)
        .withColumn("day_no", F.explode(F.sequence("day_no", "until")))
        .join(calendar, "day_no")
        .select("day", "warehouse_id", *measures)
    )


def stock_at_add_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's reported stock across warehouses at the time of each add-to-cart event."""
    return compute_stock_at_add_time(
        *read_tables(spark, data_dir, "cart_adds", "inventory_feed")
    )


def compute_stock_at_add_time(adds: DataFrame, feed: DataFrame) -> DataFrame:
    """As-of join cart adds to stock using a union and per-product running sums, which avoids a range join."""
    position = F.struct(
        "product_id", F.col("available_stock").cast("bigint").alias("available")
    )
    ordering, history = build_version_timeline(feed, "product_id", "available_stock")
    with_previous = ordering.with_columns(history, before=Lag(position))

    def build_delta(product_id: Column, records: Column, available: Column) -> Column:
        return F.struct(
            product_id.alias("product_id"),
            records.alias("records"),
            available.alias("available"),
        )

    previous = F.col("before")
    is_same_product = previous["product_id"] == F.col("product_id")
    addition = build_delta(F.col("product_id"), F.lit(1), position["available"])
    retraction = build_delta(previous["product_id"], F.lit(-1), -previous["available"])
    adjustment = build_delta(
        F.col("product_id"), F.lit(0), position["available"] - previous["available"]
    )
    row_deltas = F.when(previous.isNull(), F.array(addition)).when(
        is_same_product, F.array(adjustment)
    )
    deltas = with_previous.select(
        KEY_COLUMN,
        F.col("updated_at").alias("at"),
        F.inline(row_deltas.otherwise(F.array(addition, retraction))),
    ).filter((F.col("records") != 0) | (F.col("available") != 0))

    # Deltas have a null add_id, so they sort before adds with the same timestamp. The record key breaks ties.
    add_events = distinct_adds(adds, "product_id", "added_at").withColumnRenamed(
        "added_at", "at"
    )
    events = storage.materialize(
        deltas.unionByName(add_events, allowMissingColumns=True), "events"
    )
    totals = Ordering.sample(
        events, "product_id", ["at", "add_id", KEY_COLUMN]
    ).with_columns(
        events,
        records=RunningSum(F.col("records")),
        available=RunningSum(F.col("available")),
    )
    return totals.filter(F.col("add_id").isNotNull()).select(
        "add_id", "product_id", F.col("at").alias("added_at"), "records", "available"
    )
