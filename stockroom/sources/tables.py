"""Read the shop's tables from a data directory with one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from stockroom import storage
from stockroom.session import configure

# Tables that contain raw JSON or CSV text, mapped to their key columns.
_TEXT_TABLES = {
    "feed_files": "file_id",
    "incoming_docs": "doc_no",
    "product_exports": "export_no",
    "stored_carts": "cart_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for the jobs and read one table."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Configure the session for the jobs and read the named tables."""
    configure(spark)
    return [_load_table(spark, data_dir, name) for name in names]


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    # A single file may have only one row group, leaving all parsing to one task. Shuffling the text
    # is much cheaper than parsing it. Multi-file tables are already read in parallel and need no shuffle.
    if name in _TEXT_TABLES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, _TEXT_TABLES[name])
    return df
