"""Reorder alerts and inter-warehouse transfer planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.operators.carts import join_catalog
from stockroom.operators.documents import flatten_and_sanitize_stock
from stockroom.operators.ordering import Ordering, RowNumber
from stockroom.sources.tables import read_table, read_tables


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records at or below their reorder level, ranked by urgency within each warehouse."""
    return find_low_stock(*read_tables(spark, data_dir, "inventory_store", "products"))


def find_low_stock(store: DataFrame, products: DataFrame) -> DataFrame:
    """Return low-stock records with a 1-based ``priority`` per warehouse, by descending shortfall and then ``_id``.

    Records whose product isn't in the catalog are kept with a null name.
    """
    margin = F.col("margin")
    low_stock = (
        flatten_and_sanitize_stock(store)
        .select("_id", "warehouse_id", "product_id", "available", "reorder_level")
        .withColumn("margin", F.col("available") - F.col("reorder_level"))
        .filter(margin <= 0)
    )
    ranked = Ordering.sample(low_stock, "warehouse_id", ["margin", "_id"]).with_columns(
        low_stock, priority=RowNumber()
    )
    return join_catalog(ranked, products, "left").select(
        "_id",
        "warehouse_id",
        "product_id",
        "name",
        "available",
        "reorder_level",
        (-margin).alias("shortfall"),
        F.when(F.col("available") == 0, "out_of_stock")
        .otherwise("low")
        .alias("status"),
        "priority",
    )


def warehouse_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers that cover a warehouse's product shortages with surplus from other warehouses."""
    return plan_transfers(read_table(spark, data_dir, "inventory_store"))


def plan_transfers(store: DataFrame) -> DataFrame:
    """Greedily match the largest shortages with the largest surpluses for each product.

    Separate cumulative sums of a product's surpluses and shortages define interval boundaries. Each
    interval between consecutive boundaries maps to one source and one destination warehouse, and its
    length is the transfer quantity. This avoids a pairwise join, and the windows process only one row
    per warehouse.
    """
    balance = F.col("balance")
    has_surplus = F.col("balance") > 0
    balances = (
        flatten_and_sanitize_stock(store)
        .dropna(subset=["product_id", "warehouse_id"])
        .groupBy("product_id", "warehouse_id")
        .agg((F.sum("available") - F.sum("reorder_level")).alias("balance"))
        .filter(balance != 0)
    )
    product_window = Window.partitionBy("product_id")
    largest_first_window = product_window.orderBy(F.abs(balance).desc(), "warehouse_id")

    def cumsum_where(condition):
        return F.sum(F.when(condition, F.abs(balance))).over(largest_first_window)

    boundaries = (
        balances.withColumn(
            "end",
            F.when(has_surplus, cumsum_where(has_surplus)).otherwise(
                cumsum_where(~has_surplus)
            ),
        )
        .groupBy("product_id", "end")
        .agg(
            F.max(F.when(has_surplus, F.col("warehouse_id"))).alias("giver"),
            F.max(F.when(~has_surplus, F.col("warehouse_id"))).alias("taker"),
        )
    )
    descending_window = product_window.orderBy(F.desc("end"))
    transfers = boundaries.select(
        "product_id",
        F.last("giver", ignorenulls=True)
        .over(descending_window)
        .alias("from_warehouse"),
        F.last("taker", ignorenulls=True).over(descending_window).alias("to_warehouse"),
        (F.col("end") - F.lead("end", default=0).over(descending_window)).alias(
            "units"
        ),
    )
    return transfers.dropna()
