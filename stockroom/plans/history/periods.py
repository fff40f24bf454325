"""Time intervals during which a record's state was unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.times import seconds_between
from stockroom.operators.history import build_version_timeline
from stockroom.schema import KEY_COLUMN, STATE_COLUMNS
from stockroom.sinks.files import write_table
from stockroom.sources.tables import read_table


def stock_history_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with one validity period for each state of each record."""
    periods = build_state_periods(read_table(spark, data_dir, "inventory_feed"))
    output_dir = storage.resolve_output_folder(spark, output_dir, "history")
    return write_table(periods, storage.join(output_dir, "periods"))


def build_state_periods(feed: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods per record. The last period has a null ``valid_to``."""
    ordering, history = build_version_timeline(feed)
    runs = ordering.runs(history, F.struct(*STATE_COLUMNS), "updated_at")
    return runs.select(
        KEY_COLUMN,
        F.col("updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
        *STATE_COLUMNS,
        F.col("length").alias("versions"),
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which a record was out of stock, and the restock that ended it."""
    return find_stockouts(read_table(spark, data_dir, "inventory_feed"))


def find_stockouts(feed: DataFrame) -> DataFrame:
    """Find runs of consecutive versions with zero available stock. Ongoing stockouts have a null ``ended_at``."""
    is_out_of_stock = F.col("available_stock") == 0
    ordering, history = build_version_timeline(
        feed, "product_id", "warehouse_id", "available_stock"
    )
    runs = ordering.runs(history, is_out_of_stock, "updated_at", "available_stock")
    started_at = F.col("updated_at")
    ended_at = F.col("next.updated_at")
    return runs.filter(is_out_of_stock).select(
        KEY_COLUMN,
        started_at.alias("started_at"),
        "product_id",
        "warehouse_id",
        F.col("length").alias("versions"),
        ended_at.alias("ended_at"),
        F.col("next.available_stock").alias("restocked_to"),
        seconds_between(started_at, ended_at).alias("duration_seconds"),
    )
