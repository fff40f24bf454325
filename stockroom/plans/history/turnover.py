"""Stock turnover and in-stock rate per product."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.history import outflow, build_version_timeline
from stockroom.operators.ordering import Ordering, Lag, RunningSum
from stockroom.period import PERIOD_END, PERIOD_START
from stockroom.sources.tables import read_table


def stock_turnover(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute each product's stock turnover and the fraction of the period it was in stock."""
    return compute_turnover(read_table(spark, data_dir, "inventory_feed"), start, end)


def compute_turnover(feed: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return turnover metrics for each product held by any record from ``start`` to ``end`` (exclusive).

    ``average_stock`` is the time-weighted stock across all warehouses, and ``in_stock_share`` is the fraction
    of the period with total stock above 0. ``units_out`` sums the stock decreases reported in the period.
    ``turnover`` is ``units_out`` divided by ``average_stock``, or null if the average is 0.

    Each delta applies until the period ends or another delta offsets it, so both averages are computed exactly
    from sums of delta times remaining time. This avoids an interval join between records.
    """
    deltas = storage.materialize(
        _compute_product_deltas(feed, start, end), "stock-changes"
    )
    stock_delta = F.col("change")
    stock_levels = Ordering.sample(deltas, "product_id", ["at"]).with_columns(
        deltas, level=RunningSum(stock_delta)
    )
    in_stock_delta = (F.col("level") > 0).cast("int") - (
        F.col("level") - stock_delta > 0
    ).cast("int")
    remaining_micros = (F.unix_micros(F.lit(end)) - F.unix_micros("at")).cast(
        "decimal(18,0)"
    )
    period_micros = (end - start) // timedelta(microseconds=1)
    product_metrics = stock_levels.groupBy("product_id").agg(
        (
            F.sum(stock_delta.cast("decimal(19,0)") * remaining_micros).cast("double")
            / period_micros
        ).alias("average_stock"),
        (F.sum(in_stock_delta * remaining_micros).cast("double") / period_micros).alias(
            "in_stock_share"
        ),
        F.sum("units_out").alias("units_out"),
        F.bool_or(F.col("records") > 0).alias("was_held"),
    )
    held_products = product_metrics.filter("was_held").drop("was_held")
    return held_products.withColumn(
        "turnover", F.try_divide("units_out", "average_stock")
    )


def _compute_product_deltas(
    feed: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return net unit and record count deltas per product and timestamp, clamping earlier timestamps to ``start``.

    Each version adds its record to its own product and subtracts it from the previous version's product.
    """
    ordering, history = build_version_timeline(
        feed, "product_id", "available_stock", before=end
    )
    units = F.col("available_stock").cast("bigint")
    versions = ordering.with_columns(
        history, was_of=Lag(F.col("product_id")), had=Lag(units)
    )
    units_out = F.when(
        F.col("updated_at") >= start, outflow(units - F.col("had"))
    ).otherwise(0)

    def build_delta(*values):
        field_names = ("product_id", "change", "records", "units_out")
        return F.struct(
            *(F.lit(value).alias(name) for value, name in zip(values, field_names))
        )

    deltas = F.array(
        build_delta(F.col("product_id"), units, 1, units_out),
        build_delta(F.col("was_of"), -F.col("had"), -1, 0),
    )
    return (
        versions.select(
            F.greatest("updated_at", F.lit(start)).alias("at"), F.inline(deltas)
        )
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id", "at")
        .agg(*(F.sum(name).alias(name) for name in ("change", "records", "units_out")))
    )
