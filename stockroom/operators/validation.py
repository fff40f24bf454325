"""Validate JSON strings against a document store's ``$jsonSchema``, matching the store's semantics."""

import json
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import starmap
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from stockroom.functions import variants
from stockroom.functions.numbers import INT_MAX, INT_MIN
from stockroom.functions.planning import once
from stockroom.functions.text import matching_labels
from stockroom.functions.times import parse_utc_date_time
from stockroom.operators.json_schema import (
    NUMERIC_TYPES,
    RULE_TYPE,
    SIZE_KEYWORDS,
    Rule,
    Validator,
)
from stockroom.schema import DOCUMENT_SCHEMA, ID_COLUMNS, STOCK_FIELDS

# The $jsonSchema for inventory documents.
INVENTORY_VALIDATOR = json.dumps(
    {
        "bsonType": "object",
        "required": ["_id", *ID_COLUMNS, "stock", "last_updated"],
        "properties": {
            **{
                name: {"bsonType": "string"}
                for name in ("_id", *ID_COLUMNS, "last_updated", "batch_number")
            },
            "stock": {
                "bsonType": "object",
                "required": STOCK_FIELDS,
                "properties": {
                    name: {"bsonType": "int", "minimum": 0} for name in STOCK_FIELDS
                },
            },
            "pipeline_loaded_at": {"bsonType": "date"},
        },
    }
)

NOT_AN_OBJECT = "not_an_object"
MISSING = "missing"
WRONG_TYPE = "wrong_type"
BELOW_MINIMUM = "below_minimum"
ROOT_PATH = "$"


def parse_extended_date(value: Column) -> Column:
    """Parse an Extended JSON date (an object whose only field is ``$date``) to a timestamp, or return null."""
    timestamp = parse_utc_date_time(variants.as_string(variants.field(value, "$date")))
    return F.when(
        variants.field(value, "$date").isNotNull()
        & (F.size(variants.fields(value)) == 1),
        timestamp,
    )


def infer_bson_type(value: Column, variant_type: Column | None = None) -> Column:
    """Return the BSON type a document store would assign to a JSON value, or null if the value is missing.

    Pass ``variant_type`` to reuse an already computed ``schema_of_variant`` column.
    """
    variant_type = F.schema_of_variant(value) if variant_type is None else variant_type
    json_type = variants.json_type_of(variant_type)
    integer_type = F.when(
        value.try_cast("double").between(INT_MIN, INT_MAX), "int"
    ).otherwise("long")
    return (
        F.when(
            json_type == "number",
            F.when(variants.is_integer_type(variant_type), integer_type).otherwise(
                "double"
            ),
        )
        .when((json_type == "object") & parse_extended_date(value).isNotNull(), "date")
        .otherwise(F.when(json_type == "boolean", "bool").otherwise(json_type))
    )


def find_violations(
    df: DataFrame, json_col: str, *keep_cols: str, validator: str = INVENTORY_VALIDATOR
) -> DataFrame:
    """Validate the JSON strings in ``json_col`` against a ``$jsonSchema``, with a single parse and no shuffle.

    Returns one row per violation with ``keep_cols``, the ``path`` of field names and array indices, the violated
    ``keyword``, the inventory-specific ``problem`` code, the ``expected`` and ``actual`` types, the ``value``
    if it is out of range, and the ``document_id`` if ``_id`` is a string.

    Keywords are evaluated independently, each only on the types it applies to. Input that is not a well-formed
    JSON object yields only that violation. A combinator such as ``anyOf`` yields one violation, at the path of the
    value it applies to. Raises ``ValidatorError`` immediately if the validator can't be fully applied.
    """
    compiled = Validator(validator)
    rules = F.from_json(F.lit(compiled.to_json()), f"array<{RULE_TYPE}>")
    rule = F.get(rules, "rule")
    nodes_df = _root_nodes(df, json_col, keep_cols)
    for depth in range(compiled.depth):
        nodes_df = _expand_child_nodes(nodes_df, rule, depth, compiled.keywords)

    keyword = F.col("keyword")
    value = F.col("found")
    actual_type = F.col("actual")
    violations = _keyword_violations(rule, compiled.keywords, value, actual_type)
    for rule_id in compiled.outer_rules:
        for name, is_violated in _combinator_violations(
            compiled, compiled.rules[rule_id], value, actual_type
        ).items():
            violations[name] = F.when(F.col("rule") == rule_id, is_violated).otherwise(
                violations.get(name)
            )
    problem = (
        F.when(actual_type == NOT_AN_OBJECT, NOT_AN_OBJECT)
        .when(keyword == "required", MISSING)
        .when(keyword == "bsonType", WRONG_TYPE)
        .when(keyword == "minimum", BELOW_MINIMUM)
        .otherwise(keyword)
    )
    invalid_df = nodes_df.filter(reduce(or_, violations.values()))
    return invalid_df.withColumn(
        "keyword", F.explode(matching_labels(violations))
    ).select(
        *(F.col("kept")[name].alias(name) for name in keep_cols),
        F.coalesce("path", F.lit(ROOT_PATH)).alias("path"),
        F.when(keyword == "bsonType", rule["type_keyword"])
        .otherwise(keyword)
        .alias("keyword"),
        problem.alias("problem"),
        rule["declared_type"].alias("expected"),
        F.nullif(actual_type, F.lit(NOT_AN_OBJECT)).alias("actual"),
        F.when(
            keyword.isin("minimum", "maximum"), F.col("found").try_cast("double")
        ).alias("value"),
        F.col("kept")["_document_id"].alias("document_id"),
    )


def typed_document_columns(document: Column) -> list[Column]:
    """Extract typed columns from an inventory document that has passed validation."""

    def extract_field(field: StructField, *parent_path: str) -> Column:
        value = variants.field(document, *parent_path, field.name)
        if isinstance(field.dataType, StructType):
            typed_value = F.struct(
                *(
                    extract_field(child, *parent_path, field.name)
                    for child in field.dataType
                )
            )
        else:
            typed_value = (
                parse_extended_date(value)
                if field.dataType == TimestampType()
                else value.try_cast(field.dataType)
            )
        return typed_value.alias(field.name)

    return [extract_field(field) for field in StructType.fromDDL(DOCUMENT_SCHEMA)]


def _root_nodes(df: DataFrame, json_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Parse each document to its root node: a row with a ``rule`` id, ``path``, value (``found``) and ``actual`` type."""
    document = F.col("_document")
    parsed = F.when(
        variants.is_json_object(F.col(json_col)), variants.parse(F.col(json_col))
    )
    document_id = variants.as_string(variants.field(document, "_id")).alias(
        "_document_id"
    )
    return df.select(*keep_cols, once(parsed).alias("_document")).select(
        F.struct(*keep_cols, document_id).alias("kept"),
        F.lit(0).alias("rule"),
        F.lit(None).cast("string").alias("path"),
        document.alias("found"),
        F.when(document.isNull(), NOT_AN_OBJECT).otherwise("object").alias("actual"),
    )


def _expand_child_nodes(
    nodes_df: DataFrame, rule: Column, depth: int, keywords: set[str]
) -> DataFrame:
    """Return the existing nodes plus, for nodes at ``depth``, the direct children that have a rule."""
    value = F.col("found")
    actual_type = F.col("actual")
    members = F.col("members")
    is_at_depth = rule["depth"] == depth

    def make_node(
        rule_id: Column, path: Column, node_value: Column, known_type: Column
    ) -> Column:
        return F.struct(
            rule_id.alias("rule"),
            path.alias("path"),
            node_value.alias("found"),
            known_type.alias("known"),
        )

    def make_child(
        rule_id: Column, path_segment: Column, child_value: Column
    ) -> Column:
        return make_node(
            rule_id,
            F.concat_ws(".", "path", path_segment),
            child_value,
            F.lit(None).cast("string"),
        )

    def make_children(rule_id: Column, fields: Column) -> Column:
        return F.transform(
            F.map_entries(fields),
            lambda entry: make_child(rule_id, entry["key"], entry["value"]),
        )

    current_node = F.array(make_node(F.col("rule"), F.col("path"), value, actual_type))
    declared_nodes = F.transform(
        rule["fields"],
        lambda f: make_child(
            f["rule"], f["name"], F.try_element_at(members, f["name"])
        ),
    )
    child_arrays = [F.when(members.isNotNull(), declared_nodes)]
    if "patternProperties" in keywords:
        pattern_nodes = F.transform(
            rule["matched_fields"],
            lambda f: make_children(
                f["rule"], _fields_matching_pattern(members, f["pattern"])
            ),
        )
        child_arrays.append(F.flatten(pattern_nodes))
    if "additionalProperties" in keywords:
        additional_nodes = make_children(
            rule["other_fields"], _additional_properties(rule, members)
        )
        child_arrays.append(F.when(rule["other_fields"].isNotNull(), additional_nodes))
    if "items" in keywords:
        item_nodes = F.transform(
            variants.elements(value),
            lambda item, index: make_child(
                F.coalesce(F.get(rule["first_items"], index), rule["items"]),
                index,
                item,
            ),
        )
        child_arrays.append(
            F.when(
                is_at_depth & (actual_type == "array"),
                F.filter(item_nodes, lambda item: item["rule"].isNotNull()),
            )
        )

    with_members_df = nodes_df.select(
        "*",
        once(F.when(is_at_depth, _object_fields(rule, value, actual_type))).alias(
            "members"
        ),
    )
    exploded_df = with_members_df.select(
        "kept",
        F.inline(
            F.concat(
                current_node,
                *(F.coalesce(children, F.array()) for children in child_arrays),
            )
        ),
    )
    typed_df = exploded_df.select(
        "*",
        once(F.when(F.isnull("known"), F.schema_of_variant(value))).alias(
            "variant_type"
        ),
    )
    actual_type = F.coalesce("known", infer_bson_type(value, F.col("variant_type")))
    return typed_df.select(
        "kept", "rule", "path", "found", once(actual_type).alias("actual")
    )


def _object_fields(rule: Column, value: Column, actual_type: Column) -> Column:
    """Return an object's fields, or null for other types.

    Dates are encoded as objects, so they are validated as objects where the rule doesn't allow a date.
    """
    has_fields = (actual_type == "object") | (
        actual_type == "date"
    ) & ~F.array_contains(rule["types"], "date")
    return F.when(has_fields, variants.fields(value))


def _fields_matching_pattern(members: Column, pattern: Column) -> Column:
    return F.map_filter(members, lambda name, _: F.rlike(name, pattern))


def _additional_properties(rule: Column, members: Column) -> Column:
    def is_additional(name: Column, _: Column) -> Column:
        matches_pattern = F.exists(
            rule["matched_fields"], lambda f: F.rlike(name, f["pattern"])
        )
        return ~F.array_contains(rule["declared"], name) & ~matches_pattern

    return F.map_filter(members, is_additional)


def _as_number(value: Column) -> Column:
    return F.struct(
        value.try_cast("double").alias("near"),
        value.try_cast("decimal(38,18)").alias("exact"),
    )


def _combinator_violations(
    compiled: Validator, rule: Rule, value: Column, actual_type: Column
) -> dict[str, Column]:
    """Map each of a rule's combinators to its violation condition, based on how many branches the value matches."""
    violations = {}
    for keyword, branches in rule.branches.items():
        match_count = reduce(
            add,
            (
                (~_violates_rule(compiled, rule_id, value, actual_type)).cast("int")
                for rule_id in branches
            ),
        )
        conditions = {
            "anyOf": match_count == 0,
            "oneOf": match_count != 1,
            "not": match_count > 0,
        }
        violations[keyword] = value.isNotNull() & conditions.get(
            keyword, match_count < len(branches)
        )
    return violations


def _violates_rule(
    compiled: Validator, rule_id: int, value: Column, actual_type: Column
) -> Column:
    """Build a single non-null expression for whether a value violates a rule or any of its nested rules."""
    rule_def = compiled.rules[rule_id]
    rule = F.from_json(F.lit(rule_def.to_json()), RULE_TYPE)
    members = _object_fields(rule, value, actual_type)
    items = variants.elements(value)

    def any_violates(child_id: int, values: Column) -> Column:
        typed_values = F.transform(
            values,
            lambda x: F.struct(x.alias("found"), infer_bson_type(x).alias("actual")),
        )
        return F.exists(
            typed_values,
            lambda x: _violates_rule(compiled, child_id, x["found"], x["actual"]),
        )

    child_values = {
        f["rule"]: F.array(F.try_element_at(members, F.lit(f["name"])))
        for f in rule_def.fields
    }
    child_values = {
        child_id: F.when(members.isNotNull(), values)
        for child_id, values in child_values.items()
    }
    child_values |= {
        f["rule"]: F.map_values(_fields_matching_pattern(members, F.lit(f["pattern"])))
        for f in rule_def.matched_fields
    }
    child_values |= {
        child_id: F.slice(items, position, 1)
        for position, child_id in enumerate(rule_def.first_items, 1)
    }
    if rule_def.other_fields:
        child_values[rule_def.other_fields] = F.map_values(
            _additional_properties(rule, members)
        )
    if rule_def.items:
        child_values[rule_def.items] = F.filter(
            items, lambda _, index: index >= len(rule_def.first_items)
        )
    violations = _keyword_violations(
        rule, rule_def.keywords, value, actual_type
    ) | _combinator_violations(compiled, rule_def, value, actual_type)
    return F.coalesce(
        reduce(
            or_, [*violations.values(), *starmap(any_violates, child_values.items())]
        ),
        F.lit(False),
    )


def _keyword_violations(
    rule: Column, keywords: Collection[str], value: Column, actual_type: Column
) -> dict[str, Column]:
    """Map each keyword that directly constrains a value to its violation condition. Null means no violation."""
    number = F.when(actual_type.isin(*NUMERIC_TYPES), _as_number(value))
    text = F.when(actual_type == "string", value.cast("string"))
    violations = {
        "required": actual_type.isNull() & rule["is_required"],
        "bsonType": ~F.array_contains(rule["types"], actual_type),
    }
    for bound, is_out_of_range in (
        ("minimum", number < rule["minimum"]),
        ("maximum", number > rule["maximum"]),
    ):
        if bound in keywords:
            violations[bound] = is_out_of_range | rule[f"excludes_{bound}"] & (
                number == rule[bound]
            )
    if "multipleOf" in keywords:
        remainder_checks = (
            F.try_mod(number[precision], rule["multiple_of"][precision]) != 0
            for precision in ("exact", "near")
        )
        violations["multipleOf"] = F.coalesce(*remainder_checks)
    for keyword in filter(keywords.__contains__, SIZE_KEYWORDS):
        limit = F.try_element_at(rule["sizes"], F.lit(keyword))
        elements = (
            variants.elements(value)
            if keyword.endswith("Items")
            else F.map_keys(_object_fields(rule, value, actual_type))
        )
        size = F.length(text) if keyword.endswith("Length") else F.array_size(elements)
        violations[keyword] = (
            limit > size if keyword.startswith("min") else limit < size
        )
    if "pattern" in keywords:
        violations["pattern"] = ~F.rlike(text, rule["pattern"])
    for keyword in filter(
        keywords.__contains__, ("additionalProperties", "additionalItems")
    ):
        violations[keyword] = (
            rule["forbidden_by"] == keyword
        ) & actual_type.isNotNull()
    if "uniqueItems" in keywords:
        serialized_items = F.transform(
            variants.elements(value),
            lambda item: F.when(
                variants.is_number(item), F.to_json(_as_number(item))
            ).otherwise(F.to_json(item)),
        )
        has_duplicates = F.array_size(
            F.array_distinct(serialized_items)
        ) < F.array_size(variants.elements(value))
        violations["uniqueItems"] = rule["has_unique_items"] & has_duplicates
    if "enum" in keywords:
        is_in_enum = (
            F.when(
                actual_type == "string", F.array_contains(rule["enum_strings"], text)
            )
            .when(
                actual_type.isin(*NUMERIC_TYPES),
                F.array_contains(rule["enum_numbers"], number),
            )
            .otherwise(
                F.exists(
                    rule["enum_others"],
                    lambda allowed: F.to_json(F.parse_json(allowed))
                    == F.to_json(value),
                )
            )
        )
        violations["enum"] = value.isNotNull() & ~is_in_enum
    return violations
