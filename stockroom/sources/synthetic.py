"""Synthetic feed for trying out the job and load-testing a cluster without an external source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.cleansing import select_feed_columns

DEFAULT_RECORDS = 1000

# ID formats as (prefix, minimum digits), plus the cardinality for cyclic IDs.
RECORD_ID_FORMAT = ("INV-", 6)
CYCLIC_IDS = {
    "product_id": ("PROD-", 5, 250),
    "warehouse_id": ("WH-", 3, 8),
    "batch_number": ("BATCH-", 4, 50),
}
# Quantities as (step, modulus, offset). The value for row n is (step * n) % modulus + offset.
CYCLIC_QUANTITIES = {
    "available_stock": (3, 500, 0),
    "reserved_stock": (1, 40, 0),
    "damaged_stock": (1, 10, 0),
    "reorder_level": (2, 120, 10),
}
# The month of the report timestamps, and the number of days and hours they cycle through.
MONTH, DAYS, HOURS = "2026-01", 28, 24
# Injected defects as (column, suffix of the affected IDs, replacement value).
DEFECTS = (("available_stock", "005", None), ("last_updated", "007", "bad-ts"))


def generate_synthetic_feed(
    spark: SparkSession, num_records: int = DEFAULT_RECORDS
) -> DataFrame:
    """Generate a deterministic feed of ``num_records`` rows, one per record, with injected defects."""
    return inject_defects(generate_clean_feed(spark, num_records))


def generate_clean_feed(spark: SparkSession, num_records: int) -> DataFrame:
    """Generate the synthetic feed without defects. Each row depends only on its row number."""
    n = F.col("id")
    columns = {"inventory_id": _format_id(*RECORD_ID_FORMAT, n)}
    for name, (prefix, min_digits, cardinality) in CYCLIC_IDS.items():
        columns[name] = _format_id(prefix, min_digits, n % cardinality + 1)
    for name, (step, modulus, offset) in CYCLIC_QUANTITIES.items():
        columns[name] = (n * step % modulus + offset).cast("int")
    day = _format_id(f"{MONTH}-", 2, n % DAYS + 1)
    hour = _format_id("T", 2, n % HOURS)
    columns["last_updated"] = F.concat(day, hour, F.lit(":00:00Z"))
    return select_feed_columns(
        spark.range(1, max(num_records, 0) + 1).withColumns(columns)
    )


def inject_defects(feed: DataFrame, defects=DEFECTS) -> DataFrame:
    """For each defect, overwrite its column in rows whose ``inventory_id`` ends with the given suffix."""
    for column, id_suffix, value in defects:
        is_affected = F.col("inventory_id").endswith(id_suffix)
        feed = feed.withColumn(
            column, F.when(is_affected, value).otherwise(F.col(column))
        )
    return feed


def _format_id(prefix: str, min_digits: int, number: Column) -> Column:
    number_str = number.cast("string")
    return F.concat(
        F.lit(prefix),
        F.repeat(F.lit("0"), min_digits - F.length(number_str)),
        number_str,
    )
