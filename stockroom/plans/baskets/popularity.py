"""Product popularity metrics from add-to-cart events: daily rankings, reach and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import total_value
from stockroom.functions.times import week_start
from stockroom.operators.carts import (
    distinct_adds,
    get_product_transitions,
    join_catalog,
)
from stockroom.operators.graphs import page_rank
from stockroom.operators.ranking import top_n_per_key
from stockroom.sources.tables import read_table, read_tables

# 2**13 registers give distinct counts a standard error of about 1.2%; low-cardinality sketches use less memory.
REACH_HLL_PRECISION = 13


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten catalog products by number of cart adds for each day."""
    return rank_daily_products(*read_tables(spark, data_dir, "cart_adds", "products"))


def rank_daily_products(
    adds_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most-added products per UTC day, breaking ties by ascending product id."""
    daily_counts_df = (
        distinct_adds(adds_df)
        .groupBy(F.to_date("added_at").alias("day"), "product_id")
        .agg(F.count("*").alias("adds"), F.count_distinct("cart_id").alias("carts"))
    )
    order_cols = [F.desc("adds"), F.asc("product_id")]
    return top_n_per_key(
        join_catalog(daily_counts_df, products_df), ["day"], order_cols, top_n
    ).select(
        "day",
        "position",
        "product_id",
        "name",
        "adds",
        "carts",
        total_value(F.col("adds"), F.col("price")).alias("added_value"),
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct carts that added each product, per week and overall."""
    return estimate_reach(read_table(spark, data_dir, "cart_adds"))


def estimate_reach(adds_df: DataFrame) -> DataFrame:
    """Estimate weekly and overall distinct cart counts per product with HyperLogLog sketches.

    The overall estimate merges the weekly sketches, so each cart counts once and the input is scanned once.
    """
    weekly_sketches_df = (
        adds_df.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", week_start(F.col("added_at")).alias("week"))
        .agg(
            F.hll_sketch_agg("cart_id", REACH_HLL_PRECISION).alias("sketch"),
            F.max("added_at").alias("last_added_at"),
        )
    )
    return (
        weekly_sketches_df.withColumn(
            "period", F.explode(F.array(F.col("week").cast("string"), F.lit("all")))
        )
        .groupBy("product_id", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("carts"),
            F.max("last_added_at").alias("last_added_at"),
        )
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between consecutive cart adds, to sort the product listing."""
    return compute_product_pagerank(read_table(spark, data_dir, "cart_adds"))


def compute_product_pagerank(
    adds_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the graph whose edges are product-to-product transitions within a cart.

    ``in_weight`` is the number of transitions into a product.
    """
    valid_adds_df = adds_df.filter(F.col("product_id") != "")
    transitions_df = (
        get_product_transitions(valid_adds_df).groupBy("previous", "product_id").count()
    )
    edges_df = storage.materialize(
        transitions_df.toDF("source", "target", "weight"), "links"
    )
    in_edges_df = edges_df.select(F.col("target").alias("node"), "weight")
    products_df = valid_adds_df.select(
        F.col("product_id").alias("node"), F.lit(0).alias("weight")
    )
    nodes_df = (
        products_df.union(in_edges_df)
        .groupBy("node")
        .agg(F.sum("weight").alias("in_weight"))
    )
    ranked_df = page_rank(
        storage.materialize(nodes_df, "nodes"), edges_df, iterations, damping
    )
    return ranked_df.select(F.col("node").alias("product_id"), "score", "in_weight")
