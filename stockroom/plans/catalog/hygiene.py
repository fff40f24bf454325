"""Catalog schema profiling and near-duplicate detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import variants
from stockroom.functions.text import distinct_words
from stockroom.operators.similarity import find_similar_pairs
from stockroom.sources.exports import parse_json_objects
from stockroom.sources.tables import read_table


def catalog_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types of the schemaless product documents before relying on them."""
    return profile_export_fields(read_table(spark, data_dir, "product_exports"))


def profile_export_fields(exports: DataFrame) -> DataFrame:
    """Return one row per top-level field and JSON type, with the ``share`` of well-formed documents that have it."""
    entries = F.posexplode_outer(variants.fields(F.col("document"))).alias(
        "index", "field", "value"
    )
    field_stats = (
        parse_json_objects(exports)
        .select("export_no", entries)
        .groupBy("field", variants.json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("documents"),
            F.min("export_no").alias("first_export_no"),
            # Each document has exactly one first entry, so summing these counts documents without a second parse.
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("firsts"),
        )
    )
    field_stats = storage.materialize(field_stats, "census")
    share = F.col("documents") / field_stats.agg(F.sum("firsts")).scalar()
    return field_stats.filter(F.col("field").isNotNull()).select(
        "field", "json_type", "documents", share.alias("share"), "first_export_no"
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate products, whose names have a word-set similarity of at least 80%."""
    return find_similar_names(read_table(spark, data_dir, "products"))


def find_similar_names(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all product pairs whose name similarity meets ``threshold``, without approximation.

    Case, whitespace, word order and repeated words are ignored.
    """
    names = products.select(
        F.col("_id").alias("id"), distinct_words(F.col("name")).alias("words")
    )
    return find_similar_pairs(names, threshold).toDF(
        "product_a", "product_b", "similarity"
    )
