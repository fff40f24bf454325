"""Snapshotting a document store's product collection to a versioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import variants
from stockroom.sinks.table import VersionedTable
from stockroom.sources.collections import Collection, read_collection
from stockroom.sources.exports import id_type, parse_json_objects, listing_columns

_LISTING_FIELDS = ["_id", "name", "price", "image_url"]
_SNAPSHOT_SCHEMA = """
    id_type string, product_id string, name string, price decimal(18,2), image_url string,
    other_fields string, doc string
"""


def snapshot_catalog(
    spark: SparkSession, collection: Collection, path: str
) -> DataFrame:
    """Write the full collection as a new version of the table at ``path``, and return that version.

    Each row has the raw document in ``doc``, its storefront listing columns and the remaining field names
    in ``other_fields``. ``id_type`` distinguishes IDs such as the string "7" and the integer 7. For an ID
    that the storefront can't display, both ``id_type`` and ``product_id`` are null. If the read fails,
    the previous table version remains current.
    """
    documents = parse_json_objects(
        read_collection(spark, collection).select("doc", F.col("doc").alias("whole"))
    )
    document = F.col("document")
    other_fields = F.sort_array(
        F.array_except(F.map_keys(variants.fields(document)), F.lit(_LISTING_FIELDS))
    )
    table = VersionedTable(spark, path, "product_id", _SNAPSHOT_SCHEMA)
    table.replace(
        documents.select(
            id_type(document).alias("id_type"),
            *listing_columns(document),
            F.array_join(other_fields, ",").alias("other_fields"),
            F.col("whole").alias("doc"),
        )
    )
    return table.read()
