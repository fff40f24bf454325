"""Transform add-to-cart events into cart lines, saved carts and stock allocations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import floor_div
from stockroom.operators import carts
from stockroom.operators.documents import flatten_and_sanitize_stock
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RowNumber, RunningSum
from stockroom.schema import AMOUNT_TYPE
from stockroom.sinks.files import write_table
from stockroom.sources.tables import read_tables

# Bin size, in queue positions, for the range join between adds and inventory documents.
_BLOCK_SIZE = 64


def price_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and price each cart's adds, with a running total. Products missing from the catalog are dropped."""
    return price_cart_adds(*read_tables(spark, data_dir, "cart_adds", "products"))


def price_cart_adds(adds_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Build priced cart lines, numbered by timestamp and then ``add_id``.

    Redelivered events are deduplicated, and a null price counts as zero in the running total.
    """
    priced_df = carts.join_catalog(carts.distinct_adds(adds_df), products_df)
    lines_df = carts.cart_add_ordering(adds_df, "cart_id").with_columns(
        priced_df, line_no=RowNumber(), running_total=RunningSum(F.col("price"))
    )
    return lines_df.select(
        "add_id",
        "cart_id",
        F.col("line_no").cast("int"),
        *carts.LINE_COLUMNS,
        F.col("running_total").cast(AMOUNT_TYPE),
    )


def cart_add_and_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_lines: int | None = None,
) -> DataFrame:
    """Append new adds to the stored carts, write the result, and return the saved cart lines.

    Output goes to a separate directory and the stored carts are not modified, so reruns are
    idempotent. Each cart is written as one row unless ``page_lines`` enables pagination.
    """
    tables = read_tables(spark, data_dir, "stored_carts", "cart_adds", "products")
    updated_df, malformed_df = append_cart_adds(*tables, page_lines)
    output_dir = storage.resolve_output_folder(spark, output_dir, "carts")
    write_table(malformed_df, storage.join(output_dir, "malformed_carts"))
    return carts.decode_cart_lines(
        write_table(updated_df, storage.join(output_dir, "carts"))
    )


def append_cart_adds(
    stored_carts_df: DataFrame,
    adds_df: DataFrame,
    products_df: DataFrame,
    page_lines: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded carts with their adds appended, and the malformed carts unchanged.

    Existing lines keep their prices. Adds to a malformed cart are skipped, since overwriting it
    would destroy data that might still be recoverable.
    """
    is_malformed = F.col("status") == "malformed"
    decoded_df = storage.materialize(carts.decode_carts(stored_carts_df), "restored")
    malformed_df = carts.malformed_carts(decoded_df)

    cart_stats_df = decoded_df.groupBy("cart_id").agg(
        F.count("line_no").alias("length"),
        F.bool_or(is_malformed).alias("is_malformed"),
    )
    new_lines_df = (
        lookup_join(
            price_cart_adds(adds_df, products_df), cart_stats_df, ["cart_id"], "left"
        )
        .filter(~F.coalesce("is_malformed", F.lit(False)))
        .withColumn(
            "line_no", (F.coalesce("length", F.lit(0)) + F.col("line_no")).cast("int")
        )
    )
    existing_lines_df = carts.cart_lines(decoded_df)
    lines_df = existing_lines_df.union(new_lines_df.select(existing_lines_df.columns))
    cart_ids_df = (
        decoded_df.select("cart_id").union(adds_df.select("cart_id")).distinct()
    )
    return (
        carts.encode_carts(
            cart_ids_df.join(malformed_df, "cart_id", "left_anti"), lines_df, page_lines
        ),
        malformed_df,
    )


def cart_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate one unit of stock to each add in FIFO order, including unfulfilled adds in the result."""
    return allocate_stock(*read_tables(spark, data_dir, "cart_adds", "inventory_store"))


def allocate_stock(adds_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Assign each add to an inventory document by its position in the product's queue.

    A product's documents are consumed in ``_id`` order, so each covers a contiguous range of positions.
    """
    valid_adds_df = adds_df.filter(F.col("product_id").isNotNull())
    queue_df = carts.cart_add_ordering(valid_adds_df, "product_id").with_columns(
        carts.distinct_adds(valid_adds_df), queue_position=RowNumber()
    )
    available = F.col("available")
    in_stock_df = (
        flatten_and_sanitize_stock(inventory_df)
        .filter(available > 0)
        .select("product_id", "_id", "warehouse_id", available)
    )
    supply_df = Ordering.sample(in_stock_df, "product_id", ["_id"]).with_columns(
        in_stock_df, last=RunningSum(available)
    )

    # A product's add count bounds its queue length, so stock beyond that needn't be exploded into bins.
    max_demand_df = valid_adds_df.groupBy("product_id").agg(
        F.count("*").alias("longest")
    )
    range_start = F.col("last") - available + 1
    range_end = F.least("last", "longest")
    ranges_df = (
        lookup_join(supply_df, max_demand_df, ["product_id"])
        .filter(range_start <= range_end)
        .select(
            F.col("product_id").alias("stocked_product"),
            F.explode(
                F.sequence(
                    floor_div(range_start, _BLOCK_SIZE),
                    floor_div(range_end, _BLOCK_SIZE),
                )
            ).alias("block"),
            range_start.alias("first"),
            range_end.alias("last"),
            F.col("_id").alias("served_by"),
            "warehouse_id",
        )
    )
    position = F.col("queue_position")
    join_condition = (
        (F.col("product_id") == F.col("stocked_product"))
        & (floor_div(position, _BLOCK_SIZE) == F.col("block"))
        & position.between(F.col("first"), F.col("last"))
    )
    return queue_df.join(ranges_df, join_condition, "left").select(
        "add_id", "cart_id", "product_id", "queue_position", "served_by", "warehouse_id"
    )
