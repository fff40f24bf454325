"""Approximate feed statistics from small mergeable sketches, which need one scan and no shuffle of record keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.operators.cleansing import valid_reports, select_feed_with_rules
from stockroom.schema import KEY_COLUMN, QUANTITY_COLUMNS
from stockroom.sources.tables import read_table

# 2**13 registers give distinct counts a standard error of about 1.2%.
COVERAGE_HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many items bounds the count error at 0.1% of the total rows, regardless of row order.
MAX_TRACKED_ITEMS = 3000
# Minimum estimated share of a hot key. Includes every value with a true share of 1% or more, and none below 0.5%.
HOT_KEY_MIN_SHARE = 0.0075
# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64


def approx_warehouse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct records reported by each warehouse, per load and cumulatively."""
    return estimate_coverage(
        valid_reports(read_table(spark, data_dir, "inventory_feed"), "load_no")
    )


def estimate_coverage(reports: DataFrame) -> DataFrame:
    """Estimate distinct record counts with one HyperLogLog sketch per warehouse and load.

    The cumulative union counts each record once, even if it appears in multiple loads.
    """
    sketches = reports.groupBy("warehouse_id", "load_no").agg(
        F.count("*").alias("valid_rows"),
        F.hll_sketch_agg(KEY_COLUMN, COVERAGE_HLL_PRECISION).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("warehouse_id").orderBy("load_no")
    )
    return sketches.select(
        "warehouse_id",
        "load_no",
        "valid_rows",
        F.hll_sketch_estimate("sketch").alias("records"),
        F.hll_sketch_estimate(cumulative_sketch).alias("records_so_far"),
    )


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each quantity per warehouse, to help set validation thresholds."""
    return estimate_quantiles(
        valid_reports(read_table(spark, data_dir, "inventory_feed"))
    )


def estimate_quantiles(reports: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, per warehouse and quantity column.

    Quantiles are observed values and are never interpolated.
    """

    def summarize_column(name: str):
        quantiles = F.percentile_approx(
            name, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            *(quantiles[index].alias(label) for index, label in enumerate(QUANTILES)),
        )

    distributions = F.array(*map(summarize_column, QUANTITY_COLUMNS)).alias(
        "distributions"
    )
    warehouse_stats = reports.groupBy("warehouse_id").agg(distributions)
    return warehouse_stats.select("warehouse_id", F.inline("distributions"))


def approx_hot_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records, products, warehouses and batches that account for 1% or more of the feed's rows."""
    return estimate_hot_keys(read_table(spark, data_dir, "inventory_feed"))


def estimate_hot_keys(
    feed: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find hot keys with one frequent-items sketch per column.

    All rows are counted, including rejected ones. Blank values are excluded from the result.
    """
    raw, rules = select_feed_with_rules(feed)
    columns = list(rules.trimmed)
    max_tracked = F.lit(MAX_TRACKED_ITEMS)
    top_k = F.lit(int(1 / min_share) + 2)
    partial_sketches = raw.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.coalesce(value, F.lit("")), max_tracked
            ).alias(name)
            for name, value in rules.trimmed.items()
        ),
    )

    def estimate_top_k(name: str):
        merged = F.call_function("approx_top_k_combine", F.col(name), max_tracked)
        return F.call_function("approx_top_k_estimate", merged, top_k).alias(name)

    # Group by a constant, because merging sketches in a global aggregate fails on empty input.
    top_k_df = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"), *map(estimate_top_k, columns)
    )
    candidates = top_k_df.unpivot("total_rows", columns, "column_name", "top").select(
        "column_name", F.inline("top").alias("value", "estimated_rows"), "total_rows"
    )
    is_hot = F.col("estimated_rows") >= F.col("total_rows") * min_share
    return candidates.filter(is_hot & (F.col("value") != ""))
