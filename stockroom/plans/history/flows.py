"""Stock inflows and outflows, derived from the deltas between a record's consecutive reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.times import week_start
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.history import outflow, stock_changes, versions
from stockroom.operators.joins import lookup_join
from stockroom.operators.medians import with_median
from stockroom.operators.ranking import latest_per_key
from stockroom.period import PERIOD_END
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_table


def stock_movements_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each product's weekly inflow and outflow, attributing each change to the later report."""
    return compute_weekly_movements(read_table(spark, data_dir, "inventory_feed"))


def compute_weekly_movements(feed: DataFrame) -> DataFrame:
    """Aggregate stock changes by product and week, with weeks starting on Monday.

    A record's first version is not a change, and any increase counts as a restock.
    """
    change = F.col("change")
    return (
        stock_changes(feed, "product_id")
        .filter(change.isNotNull())
        .groupBy("product_id", week_start(F.col("updated_at")).alias("week_start"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(change > 0).alias("restocks"),
            F.sum(F.greatest(change, F.lit(0))).alias("units_in"),
            F.sum(outflow(change)).alias("units_out"),
        )
    )


def days_of_cover(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Estimate how many days each record's stock will last at its trailing four-week outflow rate."""
    return estimate_days_of_cover(read_table(spark, data_dir, "inventory_feed"), now)


def estimate_days_of_cover(feed: DataFrame, now: datetime, days: int = 28) -> DataFrame:
    """Estimate ``cover_days`` from the total stock decrease over the last ``days``, or null if there was none.

    Reports timestamped at or after ``now`` are attributed to clock skew and ignored.
    """
    is_recent = F.col("updated_at") >= now - timedelta(days=days)
    history = stock_changes(feed, "product_id", "warehouse_id", before=now).select(
        KEY_COLUMN,
        "product_id",
        "warehouse_id",
        F.col("available_stock").alias("available"),
        F.when(is_recent, outflow(F.col("change"))).otherwise(0).alias("outflow"),
        "updated_at",
    )
    records = latest_per_key(
        history, [KEY_COLUMN], ["updated_at"], sums=["outflow"]
    ).drop("updated_at")
    cover_days = F.try_divide(
        F.col("available").cast("bigint") * days, F.col("outflow")
    )
    return records.withColumn("cover_days", cover_days)


def stock_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stock counts that are extreme outliers for their record, such as data entry errors."""
    return find_outliers(valid_reports(read_table(spark, data_dir, "inventory_feed")))


def find_outliers(
    reports: DataFrame, min_versions: int = 8, max_score: float = 10
) -> DataFrame:
    """Find versions more than ``max_score`` median absolute deviations (MAD) from their record's median.

    Medians are used because they are robust to outliers. They are computed exactly from a frequency
    table of stock counts, which stays small even for a hot key.
    """
    history = versions(reports, "available_stock").select(
        KEY_COLUMN, "updated_at", "available_stock"
    )
    history = storage.materialize(history, "versions")
    frequencies = history.groupBy(KEY_COLUMN, "available_stock").count()
    deviations = (
        with_median(frequencies, KEY_COLUMN, "available_stock", "count")
        .filter(F.col("total") >= min_versions)
        .withColumnRenamed("median", "median_available")
        .withColumn(
            "distance", F.abs(F.col("available_stock") - F.col("median_available"))
        )
    )
    with_mad = with_median(
        deviations, KEY_COLUMN, "distance", "count", tie_breaker="available_stock"
    )
    outliers = with_mad.select(
        KEY_COLUMN,
        "available_stock",
        "median_available",
        F.col("median").alias("spread"),
        (F.col("distance") / F.greatest(F.col("median"), F.lit(1.0))).alias("score"),
    ).filter(F.col("score") > max_score)
    return lookup_join(history, outliers, [KEY_COLUMN, "available_stock"]).select(
        KEY_COLUMN,
        "updated_at",
        "available_stock",
        "median_available",
        "spread",
        "score",
    )
