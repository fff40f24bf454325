"""Publishing and refreshing the storefront listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.documents import flatten_and_sanitize_stock
from stockroom.operators.merge import merge
from stockroom.operators.ranking import latest_per_key
from stockroom.schema import PRICE_TYPE, PRODUCT_SCHEMA
from stockroom.sinks.files import write_table
from stockroom.sinks.table import VersionedTable
from stockroom.sources.exports import extract_product_listings
from stockroom.sources.tables import read_table, read_tables, table_path


def catalog_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the storefront listing from the full product export, skipping malformed documents."""
    listing = extract_product_listings(
        read_table(spark, data_dir, "product_exports"), "export_no"
    )
    output_dir = storage.resolve_output_folder(spark, output_dir, "catalog")
    return write_table(listing, storage.join(output_dir, "listing"))


def catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the newer product export into the catalog, and return each product with its merge action."""
    exports = read_table(spark, data_dir, "product_exports")
    path = storage.join(
        storage.resolve_output_folder(spark, output_dir, "catalog"), "catalog"
    )
    catalog = VersionedTable(
        spark, path, "_id", f"{PRODUCT_SCHEMA}, action string, old_price {PRICE_TYPE}"
    )
    catalog.adopt(table_path(data_dir, "products"))
    catalog.replace(merge_export(catalog.read().drop("action", "old_price"), exports))
    return catalog.read().withColumnRenamed("_id", "product_id")


def merge_export(products: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert the latest exported document for each ID. The export may be partial, so no products are deleted."""
    exported = extract_product_listings(exports, "export_no").withColumnRenamed(
        "product_id", "_id"
    )
    latest = latest_per_key(exported, ["_id"], ["export_no"]).select(products.columns)
    on_match = F.when(F.col("stored") == F.col("incoming"), "unchanged").otherwise(
        "modified"
    )
    return merge(
        products, latest, "_id", on_match, F.col("stored.price").alias("old_price")
    )


def catalog_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every product with its stock across warehouses and the status to show shoppers."""
    return classify_availability(
        *read_tables(spark, data_dir, "products", "inventory_store")
    )


def classify_availability(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Classify each product as ``untracked`` (no inventory records), ``out_of_stock`` (no available units),
    ``low`` (at or below the sum of its records' reorder levels) or ``in_stock``.
    """
    available = F.col("available")
    stock = (
        flatten_and_sanitize_stock(inventory)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("records"),
            F.sum(available).alias("available"),
            F.count_distinct(F.when(available > 0, F.col("warehouse_id"))).alias(
                "stocked_warehouses"
            ),
            F.sum("reorder_level").alias("reorder_level"),
        )
    )
    status = (
        F.when(available.isNull(), "untracked")
        .when(available == 0, "out_of_stock")
        .when(available <= F.col("reorder_level"), "low")
        .otherwise("in_stock")
    )
    count_columns = ["records", "available", "stocked_warehouses"]
    return (
        products.withColumnRenamed("_id", "product_id")
        .join(stock, "product_id", "left")
        .select("product_id", "name", "price", *count_columns, status.alias("status"))
        .fillna(0, count_columns)
    )
