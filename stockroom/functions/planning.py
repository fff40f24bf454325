"""Helpers for query plan optimization and partition sizing."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key: target rows per task for steps whose partition count is derived from a row count.
TASK_ROWS_SETTING = "spark.stockroom.taskRows"
DEFAULT_TASK_ROWS = 250_000


def once(expr: Column) -> Column:
    """Evaluate an expensive expression only once in a ``select`` that is later filtered or exploded.

    Predicate pushdown inlines the expression behind every column a filter references, and Spark then
    evaluates each copy. Filters on a generator's output are never pushed below it, so this wraps the
    expression in a single-row generator.
    """
    return F.explode(F.array(expr))


def sort_prefix_hash(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to grouping, partitioning or join keys to speed up sorting.

    Spark's sort compares an eight-byte prefix of the first key. Ids share that prefix, which forces
    full row comparisons; a leading hash avoids nearly all of them.
    """
    return F.hash(*keys)


def num_partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that keeps rows per task roughly constant as the row count grows.

    Spark sizes tasks by compressed bytes, a poor predictor of the memory needed to sort or aggregate them.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
