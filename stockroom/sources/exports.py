"""Read schemaless document collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import variants
from stockroom.functions.planning import once
from stockroom.session import configure


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection exported as JSON Lines, with one ``doc`` string per line.

    Documents are left as strings because they don't share a schema. Use ``parse_json_objects`` to parse them.
    """
    configure(spark)
    return spark.read.text(path).withColumnRenamed("value", "doc")


def parse_json_objects(exports: DataFrame) -> DataFrame:
    """Parse ``doc`` into ``document``, dropping rows that aren't valid JSON objects."""
    doc = F.col("doc")
    candidates = exports.filter(variants.is_json_object(doc))
    parsed = candidates.select("*", once(variants.parse(doc)).alias("document"))
    return parsed.filter(F.col("document").isNotNull()).drop("doc")


def extract_product_listings(exports: DataFrame, *keep_columns: str) -> DataFrame:
    """Extract the storefront fields of each exported product: id (as a string), name, price and image URL.

    An id may be a string, an integer or an ObjectId. Documents without one are dropped, and
    other fields that can't be parsed are null.
    """
    listings = parse_json_objects(exports).select(
        *keep_columns, *listing_columns(F.col("document"))
    )
    return listings.filter(F.col("product_id").isNotNull())


def listing_columns(document: Column) -> list[Column]:
    """Return the ``product_id``, ``name``, ``price`` and ``image_url`` columns of a parsed product."""
    product_id = F.coalesce(
        variants.as_label(variants.field(document, "_id")), _object_id(document)
    )
    return [
        product_id.alias("product_id"),
        variants.as_label(variants.field(document, "name")).alias("name"),
        variants.as_price_lenient(variants.field(document, "price")).alias("price"),
        variants.as_label(variants.field(document, "image_url")).alias("image_url"),
    ]


def id_type(document: Column) -> Column:
    """Classify a parsed product's id as ``string``, ``integer`` or ``oid``; null for any other type."""
    raw_id = variants.field(document, "_id")
    type_name = F.when(variants.is_string(raw_id), "string").when(
        variants.is_integer(raw_id), "integer"
    )
    return type_name.when(_object_id(document).isNotNull(), "oid")


def _object_id(document: Column) -> Column:
    return variants.as_string(variants.field(document, "_id", "$oid"))
