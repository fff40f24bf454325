"""Product co-occurrence in carts. A cart's basket is the set of products added to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.carts import baskets
from stockroom.operators.cooccurrence import Baskets
from stockroom.operators.graphs import connected_components
from stockroom.operators.joins import lookup_join
from stockroom.sources.tables import read_table


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three carts, with confidence and lift, for recommendations."""
    return compute_pair_associations(read_table(spark, data_dir, "cart_adds"))


def compute_pair_associations(adds_df: DataFrame, min_carts: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_carts`` carts.

    Confidence is the fraction of carts containing one product that also contain the other. Lift is
    the ratio of observed co-occurrences to the number expected if the products were independent.
    """
    cart_baskets = Baskets(baskets(adds_df))
    pair_support = F.col("shared")
    support_a = F.col("support_a")
    support_b = F.col("support_b")
    return cart_baskets.frequent_pairs(min_carts).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        pair_support.alias("carts"),
        support_a.alias("carts_a"),
        support_b.alias("carts_b"),
        (pair_support / support_a).alias("confidence_ab"),
        (pair_support / support_b).alias("confidence_ba"),
        (
            pair_support.cast("double")
            * cart_baskets.count
            / (support_a.cast("double") * support_b)
        ).alias("lift"),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product itemsets of any size that appear in at least ten carts, as candidates for bundles."""
    return mine_frequent_itemsets(read_table(spark, data_dir, "cart_adds"))


def mine_frequent_itemsets(adds_df: DataFrame, min_carts: int = 10) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_carts`` baskets, as sorted, comma-separated ids."""
    return (
        Baskets(baskets(adds_df))
        .frequent_sets(min_carts)
        .select(
            F.array_join("items", ",").alias("products"),
            F.size("items").alias("size"),
            F.col("shared").alias("carts"),
        )
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into collections by direct or transitive co-occurrence in carts."""
    return group_products(read_table(spark, data_dir, "cart_adds"))


def group_products(
    adds_df: DataFrame, min_carts: int = 3, min_jaccard_percent: int = 20
) -> DataFrame:
    """Group products by connected component of the co-occurrence graph.

    Two products share an edge if at least ``min_carts`` carts contain both, and those make up at
    least ``min_jaccard_percent`` percent of the carts that contain either.
    """
    cart_baskets = Baskets(baskets(adds_df))
    union_support = F.col("support_a") + F.col("support_b") - F.col("shared")
    edges_df = cart_baskets.frequent_pairs(min_carts).filter(
        F.col("shared") * 100 >= union_support * min_jaccard_percent
    )
    edges_df = storage.materialize(edges_df.select("a", "b"), "links")

    degrees_df = (
        edges_df.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    components_df = storage.materialize(
        connected_components(edges_df).join(degrees_df, "node"), "components"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members_df = lookup_join(components_df, groups_df, ["component"]).withColumnRenamed(
        "node", "item"
    )
    return cart_baskets.supports.join(members_df, "item", "left").select(
        F.col("item").alias("product_id"),
        F.coalesce("group_id", "item").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("count", F.lit(0)).alias("links"),
    )
