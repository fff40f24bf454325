"""Read and write bucketed Parquet directories, which Spark can join on the bucket key without a shuffle.

Spark only tracks bucketing through its catalog, so each directory is temporarily registered as an external
table to write it or to plan its scan. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom import storage


def bucket_id(key: Column, num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a key."""
    return F.pmod(F.hash(key), F.lit(num_buckets))


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new directory with one file per non-empty bucket, sorted by the key."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=storage.qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    num_buckets: int,
    bucket_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return a scan that is already partitioned by the key. If ``bucket_ids`` is given, other buckets are pruned."""
    location = (
        storage.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    bucket_spec = (
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS"
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        df = spark.table(table_name)
    if bucket_ids is None or len(bucket_ids) == num_buckets:
        return df
    return df.filter(
        F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
        .cast("int")
        .isin(bucket_ids)
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"stockroom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
