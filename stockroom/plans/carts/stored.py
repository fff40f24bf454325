"""Reports on shopping carts saved in browser storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import amount_or_zero
from stockroom.operators.carts import (
    cart_lines,
    decode_carts,
    malformed_carts,
    decode_cart_lines,
    join_catalog,
)
from stockroom.operators.documents import sum_available_by_product
from stockroom.operators.joins import lookup_join
from stockroom.sinks.files import write_table
from stockroom.sources.tables import read_table, read_tables


def cart_lines_in_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each stored cart's lines in the order added, and write malformed carts to a table."""
    decoded = decode_carts(read_table(spark, data_dir, "stored_carts"))
    output_dir = storage.resolve_output_folder(spark, output_dir, "carts")
    write_table(malformed_carts(decoded), storage.join(output_dir, "malformed_carts"))
    return cart_lines(decoded)


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each stored cart at its captured prices, and flag malformed carts."""
    return compute_cart_totals(read_table(spark, data_dir, "stored_carts"))


def compute_cart_totals(stored_carts: DataFrame) -> DataFrame:
    """Compute line counts and totals per cart. Map-side aggregation shuffles only one small row per cart."""
    is_well_formed = F.col("status") != "malformed"
    return (
        decode_carts(stored_carts)
        .groupBy("cart_id", "status")
        .agg(
            F.when(is_well_formed, F.count("line_no")).alias("line_count"),
            F.when(is_well_formed, F.count("line_no") - F.count("price")).alias(
                "unpriced_lines"
            ),
            F.when(is_well_formed, amount_or_zero(F.sum("price"))).alias("total"),
        )
    )


def cart_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each stored cart's total would change at current catalog prices."""
    return reprice_carts(*read_tables(spark, data_dir, "stored_carts", "products"))


def reprice_carts(stored_carts: DataFrame, products: DataFrame) -> DataFrame:
    """Total each cart at captured and current prices. For comparability, only lines with both prices are summed."""
    lines = decode_cart_lines(stored_carts).select(
        "cart_id", "product_id", F.col("price").alias("captured")
    )
    captured_price = F.col("captured")
    current_price = F.col("price")
    has_both_prices = captured_price.isNotNull() & current_price.isNotNull()
    return (
        join_catalog(lines, products, "left")
        .groupBy("cart_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~F.col("listed")).alias("unlisted_lines"),
            F.count_if(current_price > captured_price).alias("dearer_lines"),
            F.count_if(current_price < captured_price).alias("cheaper_lines"),
            amount_or_zero(F.sum(F.when(has_both_prices, captured_price))).alias(
                "stored_total"
            ),
            amount_or_zero(F.sum(F.when(has_both_prices, current_price))).alias(
                "current_total"
            ),
        )
    )


def cart_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the units in stored carts with the available stock for each product."""
    return check_cart_stock(
        *read_tables(spark, data_dir, "stored_carts", "inventory_store")
    )


def check_cart_stock(stored_carts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute demand and shortage per product, counting each cart line as one unit.

    ``blocked_carts`` counts the carts whose own demand exceeds the available stock.
    """
    units, carts = F.col("units"), F.col("carts")
    # Count carts per product and quantity, which leaves only a few rows even for a best seller.
    demand = (
        decode_cart_lines(stored_carts)
        .filter(F.col("product_id").isNotNull())
        .groupBy("cart_id", "product_id")
        .agg(F.count("*").alias("units"))
        .groupBy("product_id", "units")
        .agg(F.count("*").alias("carts"))
    )
    joined = lookup_join(
        demand, sum_available_by_product(inventory), ["product_id"], "left"
    ).fillna({"available": 0})
    total_demand = F.sum(units * carts)
    available = F.max("available")
    return joined.groupBy("product_id").agg(
        total_demand.alias("wanted"),
        F.sum(carts).alias("carts"),
        available.alias("available"),
        F.greatest(total_demand - available, F.lit(0)).alias("shortage"),
        F.sum(F.when(units > F.col("available"), carts).otherwise(0)).alias(
            "blocked_carts"
        ),
    )
