"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.planning import sort_prefix_hash


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with a 1-based ``position`` column.

    Spark applies the limit to each input partition before the shuffle, so even a hot key
    contributes at most ``n`` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence_cols: Sequence[str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``precedence_cols``; nulls sort lowest.

    Columns in ``sums`` are summed over all rows of the key. Partial aggregation means each input
    partition shuffles only one row per key, regardless of skew.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *precedence_cols, *sums)
    ]
    latest_row = F.max(F.struct(*precedence_cols, *other_cols)).alias("_winner")
    latest_df = df.groupBy(sort_prefix_hash(keys), *keys).agg(
        latest_row, *(F.sum(name).alias(name) for name in sums)
    )
    return latest_df.select(
        *(name if name in (*keys, *sums) else f"_winner.{name}" for name in df.columns)
    )
