"""Test JSON Schema validation against hand-computed cases and a recursive reference implementation."""

import json
import random
import re
from fractions import Fraction

import pytest

from stockroom import cli
from stockroom.operators.json_schema import Validator, ValidatorError
from stockroom.operators.validation import find_violations
from stockroom.plans.quality.documents import LISTING_RULES
from tests.support import physical_plan, rows_of, make_df

LINE_SCHEMA = {
    "bsonType": "object",
    "required": ["sku", "tags"],
    "additionalProperties": False,
    "properties": {
        "sku": {"type": "string", "pattern": "^[A-Z]", "minLength": 2, "maxLength": 3},
        "units": {
            "bsonType": ["int", "null"],
            "minimum": 0,
            "exclusiveMinimum": True,
            "maximum": 9.5,
        },
        "tags": {
            "minItems": 1,
            "maxItems": 2,
            "items": {"enum": ["gift", 1, None, True, [], {"sku": 1}]},
        },
    },
}
ORDER_SCHEMA = {
    "title": "An order",
    "required": ["lines"],
    "properties": {
        "lines": {"bsonType": "array", "items": LINE_SCHEMA},
        "it's.odd": {"bsonType": "number"},
    },
    "additionalProperties": {"type": ["boolean", "object"], "required": ["units"]},
}
PARCEL_SCHEMA = {
    "required": ["sku", "x"],
    "minProperties": 2,
    "maxProperties": 2,
    "properties": {"units": {"multipleOf": 0.5}},
    "patternProperties": {
        "^s": {"type": "string"},
        "s$": {"not": {"bsonType": "null"}, "multipleOf": 2},
    },
    "additionalProperties": {"oneOf": [{"type": "number"}, {"minimum": 1}]},
    "dependencies": {"units": ["tags"], "x": {"properties": {"sku": {"maxLength": 2}}}},
    "items": [
        {"type": "string"},
        {"anyOf": [{"type": "number"}, {"bsonType": "object", "required": ["x"]}]},
    ],
    "additionalItems": False,
    "uniqueItems": True,
}
TYPE_NAMES = {
    type(None): "null",
    bool: "bool boolean",
    str: "string",
    list: "array",
    dict: "object",
    float: "double number",
}


def violations(spark, validator: dict, docs: list[str | None]) -> list[tuple]:
    docs_df = make_df(spark, "rule int, path string", enumerate(docs))
    violations_df = find_violations(
        docs_df, "path", "rule", validator=json.dumps(validator)
    )
    assert "Exchange" not in physical_plan(
        violations_df
    ) and "Python" not in physical_plan(violations_df)
    return rows_of(violations_df.select("rule", "path", "keyword"))


def reference_validate(schema: dict | bool, value, *path):
    if isinstance(schema, bool):
        yield from [] if schema else [(".".join(path), "additionalProperties")]
        return
    value_types = (
        TYPE_NAMES.get(type(value))
        or ("int number" if abs(value) < 2**31 else "long number")
    ).split()
    is_number = "number" in value_types
    is_string = isinstance(value, str)
    is_list = isinstance(value, list)
    fields = value if isinstance(value, dict) else None

    def is_valid(subschema: dict | list) -> bool:
        return not any(
            reference_validate(
                {"required": subschema} if isinstance(subschema, list) else subschema,
                value,
            )
        )

    violation_checks = {
        "allOf": lambda subschemas: not all(map(is_valid, subschemas)),
        "anyOf": lambda subschemas: not any(map(is_valid, subschemas)),
        "oneOf": lambda subschemas: sum(map(is_valid, subschemas)) != 1,
        "not": is_valid,
        "dependencies": lambda deps: fields
        and not all(is_valid(deps[name]) for name in deps.keys() & fields),
        "multipleOf": lambda divisor: is_number
        and Fraction(str(value)) % Fraction(str(divisor)),
        "uniqueItems": lambda _: is_list
        and len({json.dumps(item, sort_keys=True) for item in value}) < len(value),
        "minProperties": lambda minimum: fields is not None and len(fields) < minimum,
        "maxProperties": lambda maximum: fields is not None and len(fields) > maximum,
        "bsonType": lambda types: not set(value_types)
        & set([types] if isinstance(types, str) else types),
        "enum": lambda members: json.dumps(1 if is_number and value == 1 else value)
        not in map(json.dumps, members),
        "minimum": lambda minimum: is_number
        and (value < minimum or value == minimum and "exclusiveMinimum" in schema),
        "maximum": lambda maximum: is_number and value > maximum,
        "pattern": lambda pattern: is_string and not re.search(pattern, value),
        "minLength": lambda minimum: is_string and len(value) < minimum,
        "maxLength": lambda maximum: is_string and len(value) > maximum,
        "minItems": lambda minimum: is_list and len(value) < minimum,
        "maxItems": lambda maximum: is_list and len(value) > maximum,
    }
    violation_checks["type"] = violation_checks["bsonType"]
    yield from (
        (".".join(path), keyword)
        for keyword in violation_checks.keys() & schema
        if violation_checks[keyword](schema[keyword])
    )
    if isinstance(value, dict):
        yield from (
            (".".join([*path, name]), "required")
            for name in schema.get("required", [])
            if name not in value
        )
        for name, field_value in value.items():
            field_schemas = [
                subschema
                for pattern, subschema in schema.get("patternProperties", {}).items()
                if re.search(pattern, name)
            ]
            field_schemas += [
                subschema
                for property_name, subschema in schema.get("properties", {}).items()
                if property_name == name
            ]
            for subschema in field_schemas or [
                schema.get("additionalProperties", True)
            ]:
                yield from reference_validate(subschema, field_value, *path, name)
    for index, item in enumerate(value if is_list else []):
        subschema = schema.get("items", True)
        if isinstance(subschema, list):
            subschema = (
                subschema[index]
                if index < len(subschema)
                else schema.get("additionalItems", True)
            )
        if subschema is False:
            yield ".".join([*path, str(index)]), "additionalItems"
        else:
            yield from reference_validate(subschema, item, *path, str(index))


def random_value(rng: random.Random, depth: int):
    kind = rng.choice("sol" if depth else "s")
    if kind == "o":
        names = rng.sample(["sku", "units", "tags", "x"], rng.randrange(4))
        return {name: random_value(rng, depth - 1) for name in names}
    if kind == "l":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice(
        [None, True, False, 0, 1, -3, 10, 2**40, 0.5, 9.5, "", "gift", "AB", "É🙂"]
    )


def test_nested_schema_reports_expected_violations(spark):
    docs = [
        '{"lines": [{"sku": "AB", "units": null, "tags": [1.0, null]}], "paid": true}',
        '{"lines": [7, {"sku": "a", "units": 0, "tags": ["gift", "1", false], "note": null}], "it\'s.odd": "1"}',
        '{"Lines": {}, "at": {"$date": "2026-01-05T00:00:00Z"}}',
        # The last three are intentionally not JSON objects.
        '{"lines": [',
        "[]",
        None,
    ]
    assert violations(spark, {"$jsonSchema": ORDER_SCHEMA}, docs) == [
        (1, "it's.odd", "bsonType"),
        (1, "lines.0", "bsonType"),
        (1, "lines.1.note", "additionalProperties"),
        (1, "lines.1.sku", "minLength"),
        (1, "lines.1.sku", "pattern"),
        (1, "lines.1.tags", "maxItems"),
        (1, "lines.1.tags.1", "enum"),
        (1, "lines.1.tags.2", "enum"),
        (1, "lines.1.units", "minimum"),
        (2, "Lines.units", "required"),
        (2, "at", "type"),
        (2, "at.units", "required"),
        (2, "lines", "required"),
        *((doc_no, "$", "bsonType") for doc_no in (3, 4, 5)),
    ]


def test_random_documents_match_reference_implementation(spark):
    rng = random.Random(0)
    extra_keys = rng.choices(["it's.odd", "lines", "x"], k=400)
    docs = [
        {"lines": [random_value(rng, 3) for _ in range(3)], key: random_value(rng, 2)}
        for key in extra_keys
    ]
    expected = [
        (doc_no, *violation)
        for doc_no, doc in enumerate(docs)
        for violation in reference_validate(ORDER_SCHEMA, doc)
    ]
    assert violations(spark, ORDER_SCHEMA, list(map(json.dumps, docs))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "schema",
    [
        PARCEL_SCHEMA,
        {"not": PARCEL_SCHEMA},
        {
            "oneOf": [LINE_SCHEMA, {"items": LINE_SCHEMA}],
            "allOf": [{"minItems": 1}, {"maxLength": 2}],
        },
    ],
    ids=["listed", "negated", "combined"],
)
def test_combinators_and_uncommon_keywords_match_reference_implementation(
    spark, schema
):
    rng = random.Random(1)
    validator = {"properties": {"v": schema}}
    valid_line = {"sku": "AB", "tags": ["gift"]}
    docs = [
        {},
        *(
            {"v": value}
            for value in [
                valid_line,
                [valid_line],
                *(random_value(rng, 2) for _ in range(3000)),
            ]
        ),
    ]
    expected = [
        (doc_no, *violation)
        for doc_no, doc in enumerate(docs)
        for violation in reference_validate(validator, doc)
    ]
    assert 100 < len({doc_no for doc_no, *_ in expected}) < 2900
    assert violations(spark, validator, list(map(json.dumps, docs))) == sorted(expected)


def test_listing_rules_report_expected_violations(spark):
    docs = [
        '{"_id": {"$oid": "ab"}, "name": "Cap", "price": 0.07, "image": "a.png", "sizes": ["1", 1, true]}',
        '{"_id": {}, "Name": "Cap", "price": 19.999, "image_url": "", "sizes": [1, 1e0]}',
        '{"image_url": "a.png", "image": null, "sizes": [{"a": 1, "b": 2}, {"b": 2, "a": 1}]}',
        None,
    ]
    assert violations(spark, json.loads(LISTING_RULES), docs) == [
        (1, "$", "anyOf"),
        (1, "$", "dependencies"),
        (1, "Name", "not"),
        (1, "_id", "oneOf"),
        (1, "price", "multipleOf"),
        (1, "sizes", "uniqueItems"),
        (2, "sizes", "uniqueItems"),
        (3, "$", "bsonType"),
    ]


def test_handles_deep_nesting_and_integers_beyond_double_precision(spark):
    schema, values = {"minimum": 2**62 + 1}, [2**62, 2**62 + 1]
    for _ in range(8):
        schema, values = {"properties": {"a": {"items": schema}}}, [
            {"a": [value]} for value in values
        ]
    assert violations(spark, schema, list(map(json.dumps, values))) == [
        (0, ".".join(["a.0"] * 8), "minimum")
    ]
    assert violations(spark, {}, ["{}", "1"]) == [(1, "$", "bsonType")]


@pytest.mark.parametrize(
    "text, message",
    [
        ("{", "isn't JSON"),
        ("[]", "has to be an object"),
        (
            '{"properties": {"a": {"items": {"id": "a"}}}}',
            r"properties\.a\.items has the unsupported keyword id",
        ),
        (
            '{"anyOf": [{}, {"not": {"default": 1}}]}',
            r"anyOf\.1\.not has the unsupported keyword default",
        ),
        ('{"oneOf": []}', "oneOf can't be"),
        ('{"multipleOf": 0}', "above 0"),
        ('{"dependencies": {"a": "b"}}', r"dependencies\.a.* has to be an object"),
        ('{"$jsonSchema": {}, "status": {"$in": [1]}}', "unsupported keyword"),
        ('{"bsonType": "integer"}', 'unsupported type "integer"'),
        ('{"bsonType": "int", "type": "number"}', "both"),
        ('{"minimum": "0"}', "minimum can't be"),
        ('{"minimum": true}', "minimum can't be"),
        ('{"maximum": NaN}', "finite"),
        ('{"exclusiveMinimum": true}', "needs a minimum"),
        ('{"required": [1]}', "field names"),
        ('{"enum": []}', "enum can't be"),
        ('{"minItems": -1}', "minItems can't be"),
        ('{"properties": {"a": 1}}', r"properties\.a has to be an object"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(text, message):
    with pytest.raises(ValidatorError, match=message):
        Validator(text)


def test_try_validator_command_reports_violations_and_schema_errors(
    spark, tmp_path, capsys
):
    (tmp_path / "documents.json").write_text('{"lines": []}\n{}\n')
    path_args = [
        f"--validator={tmp_path}/rules",
        f"--documents={tmp_path}/documents.json",
        f"--output-dir={tmp_path}/out",
    ]
    for validator, exit_status in ((ORDER_SCHEMA, 0), ({"$ref": "#"}, 1)):
        (tmp_path / "rules").write_text(json.dumps(validator))
        assert cli.main(["try-validator", *path_args]) == exit_status
    assert rows_of(spark.read.parquet(f"{tmp_path}/out").select("doc", "path")) == [
        ("{}", "lines")
    ]
    assert "unsupported keyword $ref" in capsys.readouterr().err
