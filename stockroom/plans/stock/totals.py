"""Stock totals and inventory valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import amount_or_zero, total_value
from stockroom.functions.text import null_to_empty
from stockroom.operators.carts import join_catalog
from stockroom.operators.documents import (
    sum_available_by_product,
    flatten_and_sanitize_stock,
)
from stockroom.operators.ordering import Ordering, RowNumber, RunningSum, Total
from stockroom.sources.tables import read_table, read_tables

UNIT_KINDS = ("available", "reserved", "damaged")
# A product gets the first class for which higher-ranked products hold less than this percentage of total value.
ABC_CLASS_LIMITS = {"A": 80, "B": 95}


def stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock by product and warehouse, with subtotals for each and a grand total."""
    return roll_up_stock(read_table(spark, data_dir, "inventory_store"))


def roll_up_stock(store: DataFrame) -> DataFrame:
    """Aggregate stock at each grouping level. Every level sums to the grand total.

    Rolled-up ids are shown as ``*``, and null ids as empty strings.
    """
    keys = ("product_id", "warehouse_id")
    stock = flatten_and_sanitize_stock(store).withColumns(
        {name: null_to_empty(F.col(name)) for name in keys}
    )
    measures = [
        F.count("*").alias("records"),
        *(F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in UNIT_KINDS),
        F.count_if(F.col("available") <= F.col("reorder_level")).alias("low_records"),
    ]
    subtotals = stock.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*measures)
    # Compute the grand total separately, so that an empty collection still produces a total row.
    all_levels = subtotals.unionByName(stock.agg(*measures), allowMissingColumns=True)
    by_product, by_warehouse = (F.col(name).isNotNull() for name in keys)
    level = (
        F.when(by_product & by_warehouse, "product_warehouse")
        .when(by_product, "product")
        .when(by_warehouse, "warehouse")
        .otherwise("total")
    )
    return all_levels.select(level.alias("level"), *all_levels.columns).fillna(
        "*", list(keys)
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each warehouse's stock at catalog prices, and count the records and units without a valid price."""
    return compute_warehouse_values(
        *read_tables(spark, data_dir, "inventory_store", "products")
    )


def compute_warehouse_values(store: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the stock value per warehouse.

    A record is unpriced if its product isn't in the catalog or has a null or negative price.
    """
    stock_totals = (
        flatten_and_sanitize_stock(store)
        .groupBy(
            null_to_empty(F.col("warehouse_id")).alias("warehouse_id"), "product_id"
        )
        .agg(
            F.count("*").alias("records"),
            *(F.sum(kind).alias(kind) for kind in UNIT_KINDS),
        )
    )
    price = F.col("price")
    with_prices = join_catalog(stock_totals, products.filter(price >= 0), "left")

    def sum_unpriced(count):
        return F.sum(F.when(price.isNull(), count).otherwise(0))

    return with_prices.groupBy("warehouse_id").agg(
        F.sum("records").alias("records"),
        *(
            amount_or_zero(F.sum(total_value(F.col(kind), price))).alias(
                f"{kind}_value"
            )
            for kind in UNIT_KINDS
        ),
        sum_unpriced(F.col("records")).alias("unpriced_records"),
        sum_unpriced(sum(map(F.col, UNIT_KINDS))).alias("unpriced_units"),
    )


def abc_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the value of their available stock, and classify them as A, B or C."""
    return classify_products_abc(
        *read_tables(spark, data_dir, "inventory_store", "products")
    )


def classify_products_abc(store: DataFrame, products: DataFrame) -> DataFrame:
    """Classify products with a positive stock value, ranked by descending value. See ``ABC_CLASS_LIMITS``."""
    value = F.col("stock_value")
    product_values = join_catalog(sum_available_by_product(store), products).select(
        "product_id",
        F.col("available").alias("units"),
        total_value(F.col("available"), F.col("price")).alias("stock_value"),
    )
    product_values = storage.materialize(
        product_values.filter(value > 0), "values"
    ).withColumn("descending", -value)
    ranked = Ordering.sample(
        product_values, None, ["descending", "product_id"]
    ).with_columns(
        product_values,
        position=RowNumber(),
        so_far=RunningSum(value),
        total=Total(value),
    )
    running_sum = F.col("so_far")
    total = F.col("total")
    classes = (
        F.when((running_sum - value) * 100 < total * limit, name)
        for name, limit in ABC_CLASS_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        "units",
        "stock_value",
        "position",
        (running_sum.cast("double") / total.cast("double")).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def damaged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier batches with a damage rate of at least 10%, and count the products and warehouses affected."""
    return find_damaged_batches(read_table(spark, data_dir, "inventory_store"))


def find_damaged_batches(store: DataFrame, min_percent: int = 10) -> DataFrame:
    """Return batches in which at least ``min_percent`` percent of the units are damaged.

    A batch's units are the sum of its available, reserved and damaged units across all warehouses.
    """
    units, damaged = F.col("units"), F.col("damaged")
    batches = (
        flatten_and_sanitize_stock(store)
        .filter(F.col("batch_number") != "")
        .groupBy("batch_number")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("warehouse_id").alias("warehouses"),
            F.sum(sum(F.col(kind).cast("bigint") for kind in UNIT_KINDS)).alias(
                "units"
            ),
            F.sum("damaged").alias("damaged"),
        )
    )
    meets_threshold = (
        damaged.cast("decimal(38,0)") * 100 >= units.cast("decimal(38,0)") * min_percent
    )
    return batches.filter((units > 0) & meets_threshold).withColumn(
        "damage_rate", damaged / units
    )
