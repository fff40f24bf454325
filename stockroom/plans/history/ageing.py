"""Ageing of on-hand stock, assuming first-in, first-out (FIFO) consumption."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import floor_div, total_value
from stockroom.operators.carts import join_catalog
from stockroom.operators.history import stock_changes
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RunningSum
from stockroom.operators.ranking import latest_per_key
from stockroom.period import PERIOD_END
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_tables


def stock_ageing(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Compute the age and value of available stock by receipt time, to identify slow-moving stock."""
    return compute_stock_age(
        *read_tables(spark, data_dir, "inventory_feed", "products"), now
    )


def compute_stock_age(feed: DataFrame, products: DataFrame, now: datetime) -> DataFrame:
    """Return one row per receipt (a first report or a stock increase) with ``units`` still on hand at ``now``.

    Under FIFO, on-hand stock comes from the latest receipts, so decreases don't need to be replayed:
    a running sum from newest to oldest allocates each record's latest stock to its receipts.
    ``stock_value`` is null for unlisted products and those with a null or negative price.
    """
    changes = storage.materialize(
        stock_changes(feed, "batch_number", before=now), "changes"
    )
    latest = changes.select(
        KEY_COLUMN, "updated_at", "product_id", "warehouse_id", "available_stock"
    )
    latest = latest_per_key(latest, [KEY_COLUMN], ["updated_at"]).drop("updated_at")
    receipts = changes.select(
        KEY_COLUMN,
        F.col("updated_at").alias("received_at"),
        (F.unix_micros(F.lit(now)) - F.unix_micros("updated_at")).alias("age"),
        "batch_number",
        F.coalesce("change", "available_stock").alias("received"),
    ).filter(F.col("received") > 0)
    totals = Ordering.sample(receipts, KEY_COLUMN, ["age"]).with_columns(
        receipts, since=RunningSum(F.col("received"))
    )
    units = F.least(
        "received", F.col("available_stock") - F.col("since") + F.col("received")
    )
    on_hand = (
        lookup_join(totals, latest, [KEY_COLUMN])
        .withColumn("units", units)
        .filter(F.col("units") > 0)
    )
    price = F.when(F.col("price") >= 0, F.col("price"))
    return join_catalog(on_hand, products, "left").select(
        KEY_COLUMN,
        "received_at",
        "product_id",
        "warehouse_id",
        "batch_number",
        F.col("units").cast("int"),
        floor_div(F.col("age"), timedelta(days=1) // timedelta(microseconds=1))
        .cast("int")
        .alias("age_days"),
        total_value(F.col("units"), price).alias("stock_value"),
    )
