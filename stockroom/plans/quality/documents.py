"""Report schema validation failures in incoming and stored documents."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.times import ISO_MILLISECONDS
from stockroom.operators import validation
from stockroom.operators.documents import to_json_line
from stockroom.sources.tables import read_table

# Proposed validator for the product collection.
PRODUCT_VALIDATOR = json.dumps(
    {
        "required": ["_id", "name", "price"],
        "properties": {
            "name": {"bsonType": "string"},
            "image_url": {"bsonType": "string"},
            "price": {"bsonType": ["int", "long", "double"], "minimum": 200},
            "sizes": {"bsonType": "array", "items": {"enum": ["S", "M", "L", "XL"]}},
            "care": {
                "bsonType": "object",
                "required": ["iron", "wash_c"],
                "properties": {
                    "iron": {"bsonType": "bool"},
                    "wash_c": {"bsonType": "int", "minimum": 40},
                },
            },
        },
    }
)
# Storefront requirements for products that can't be expressed as single-field type checks.
LISTING_RULES = json.dumps(
    {
        "anyOf": [
            {
                "required": [name],
                "properties": {name: {"bsonType": "string", "minLength": 1}},
            }
            for name in ("image_url", "image")
        ],
        "dependencies": {"price": ["name"]},
        "patternProperties": {"[A-Z]": {"not": {}}},
        "properties": {
            "_id": {
                "oneOf": [
                    {"bsonType": ["string", "number"]},
                    {"bsonType": "object", "required": ["$oid"]},
                ]
            },
            "price": {"multipleOf": 0.01},
            "sizes": {"uniqueItems": True},
        },
    }
)


def catalog_rule_violations(
    spark: SparkSession, data_dir: str, validator: str = LISTING_RULES
) -> DataFrame:
    """List storefront rule violations in the exported products.

    By default a product needs an image under the current or legacy field name, and a name if it has a price. Field
    names must be lowercase, ids must be strings, numbers or ObjectIds, prices must be multiples of 0.01 (whole
    paise) and sizes must be unique.
    """
    exports = read_table(spark, data_dir, "product_exports")
    violations = validation.find_violations(
        exports, "doc", "export_no", validator=validator
    )
    return violations.select("export_no", "path", "keyword")


def validator_dry_run(
    spark: SparkSession,
    data_dir: str,
    inventory_validator: str = validation.INVENTORY_VALIDATOR,
    product_validator: str = PRODUCT_VALIDATOR,
) -> DataFrame:
    """List all violations in incoming inventory documents and product exports. Both validators are JSON strings."""

    def validate_table(
        collection: str, table: str, key_col: str, validator: str
    ) -> DataFrame:
        violations = validation.find_violations(
            read_table(spark, data_dir, table), "doc", key_col, validator=validator
        )
        return violations.select(
            F.lit(collection).alias("collection"),
            F.col(key_col).alias("row_no"),
            "path",
            "keyword",
        )

    inventory_violations = validate_table(
        "inventory", "incoming_docs", "doc_no", inventory_validator
    )
    return inventory_violations.union(
        validate_table("products", "product_exports", "export_no", product_validator)
    )


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields missing from each incoming document, and any documents that are not JSON objects."""
    incoming_docs = read_table(spark, data_dir, "incoming_docs")
    violations = list_violations(
        incoming_docs, validation.MISSING, validation.NOT_AN_OBJECT
    )
    return violations.select("doc_no", "path", "problem", "document_id")


def validate_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in incoming documents that don't match their declared type."""
    violations = list_violations(
        read_table(spark, data_dir, "incoming_docs"), validation.WRONG_TYPE
    )
    return violations.select("doc_no", "path", "expected", "actual")


def validate_stock_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the negative stock quantities in incoming documents."""
    violations = list_violations(
        read_table(spark, data_dir, "incoming_docs"), validation.BELOW_MINIMUM
    )
    return violations.select("doc_no", "path", "value", "document_id")


def collection_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the violations to fix in the stored collection before its validator is enabled."""
    return audit_collection(read_table(spark, data_dir, "inventory_store"))


def audit_collection(stored_docs: DataFrame) -> DataFrame:
    """Validate stored documents in their serialized form: null fields omitted and the load time as a ``$date``."""
    loaded_at = F.date_format("pipeline_loaded_at", ISO_MILLISECONDS)
    payloads = stored_docs.withColumn(
        "pipeline_loaded_at",
        F.when(loaded_at.isNotNull(), F.struct(loaded_at.alias("$date"))),
    )
    violations = validation.find_violations(
        payloads.select("_id", to_json_line(payloads).alias("doc")), "doc", "_id"
    )
    return violations.select("_id", "path", "problem", "value")


def list_violations(incoming_docs: DataFrame, *problem_types: str) -> DataFrame:
    """Return the violations of the given types in a DataFrame of (doc_no, doc) rows."""
    return validation.find_violations(incoming_docs, "doc", "doc_no").filter(
        F.col("problem").isin(*problem_types)
    )
