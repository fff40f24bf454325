"""Build inventory documents from reports, flatten them and serialize them as JSON."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numbers import non_negative_units
from stockroom.functions.times import ISO_MILLISECONDS, format_iso
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.history import get_latest_reports
from stockroom.schema import ID_COLUMNS, KEY_COLUMN, QUANTITIES, STOCK_FIELDS

# A document's content fields: every path except the key and the load timestamp.
CONTENT_PATHS = (
    *ID_COLUMNS,
    *(f"stock.{field}" for field in STOCK_FIELDS),
    "last_updated",
    "batch_number",
)
# Serialization options: UTC timestamps with millisecond precision, and null fields omitted.
JSON_OPTIONS = {
    "timestampFormat": ISO_MILLISECONDS,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def to_nested_documents(
    reports: DataFrame, loaded_at: datetime, *extra_columns: str
) -> DataFrame:
    """Convert each report to a nested document, all with the same load timestamp."""
    return reports.select(
        F.col(KEY_COLUMN).alias("_id"),
        *ID_COLUMNS,
        F.struct(*(F.col(q.column).alias(q.field) for q in QUANTITIES)).alias("stock"),
        format_iso(F.col("updated_at")).alias("last_updated"),
        "batch_number",
        F.lit(loaded_at).alias("pipeline_loaded_at"),
        *extra_columns,
    )


def feed_documents(feed: DataFrame, loaded_at: datetime, *within: str) -> DataFrame:
    """Build a document from each record's latest valid report, optionally grouped by the ``within`` columns.

    Validation runs before deduplication, so an invalid newer report never supersedes a valid older one.
    """
    return to_nested_documents(
        get_latest_reports(valid_reports(feed, *within), *within), loaded_at, *within
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten ``stock`` and rename the load timestamp to ``loaded_at``. Other columns are unchanged."""
    flattened = documents.select(
        *("stock.*" if name == "stock" else name for name in documents.columns)
    )
    return flattened.withColumnRenamed("pipeline_loaded_at", "loaded_at")


def content(*extra_paths: str) -> Column:
    """Return a document's content as a struct for comparison. A null ``stock`` yields null quantities."""
    return F.struct(*(F.col(path) for path in (*CONTENT_PATHS, *extra_paths)))


def flatten_and_sanitize_stock(documents: DataFrame) -> DataFrame:
    """Flatten stored documents and sanitize their quantities for aggregation.

    The collection can be edited manually, so its quantities get the same defaults and lower bound as the feed's.
    """
    quantities = {
        q.field: non_negative_units(F.col(q.field), q.default) for q in QUANTITIES
    }
    return flatten(documents).withColumns(quantities)


def sum_available_by_product(documents: DataFrame) -> DataFrame:
    """Sum the collection's ``available`` units by ``product_id``."""
    return (
        flatten_and_sanitize_stock(documents)
        .groupBy("product_id")
        .agg(F.sum("available").alias("available"))
    )


def to_json_line(documents: DataFrame) -> Column:
    """Serialize each row as a single line of JSON."""
    return F.to_json(F.struct(*documents.columns), JSON_OPTIONS)
