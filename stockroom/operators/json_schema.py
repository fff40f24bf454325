"""Compile a document store's ``$jsonSchema`` validator into a flat list of rules.

Each rule applies to one path in a document and references its child rules by index.
Queries take the list as data, so the query plan grows with the validator's depth but not with its width.
Only subschemas under ``COMBINATOR_KEYWORDS`` are inlined in the plan, since each needs a pass/fail result
for an entire value.
"""

import json
from dataclasses import asdict, dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal
from math import isfinite

NUMERIC_TYPES = ("int", "long", "double")
# Type names accepted by the two type keywords, mapped to the stored types that each matches.
_SHARED_TYPES = {name: (name,) for name in ("null", "string", "array", "object")} | {
    "number": NUMERIC_TYPES
}
_TYPES_BY_KEYWORD = {
    "bsonType": _SHARED_TYPES
    | {name: (name,) for name in ("bool", "date", *NUMERIC_TYPES)},
    "type": _SHARED_TYPES | {"boolean": ("bool",)},
}
SIZE_KEYWORDS = (
    "minLength",
    "maxLength",
    "minItems",
    "maxItems",
    "minProperties",
    "maxProperties",
)
COMBINATOR_KEYWORDS = ("allOf", "anyOf", "oneOf", "not", "dependencies")
_PYTHON_NUMBER_TYPES = (int, float)
# Supported keywords, mapped to the Python types allowed for their values.
_KEYWORD_VALUE_TYPES = {
    **dict.fromkeys(_TYPES_BY_KEYWORD, (str, list)),
    **dict.fromkeys(("title", "description", "pattern"), (str,)),
    **dict.fromkeys(("required", "enum", "allOf", "anyOf", "oneOf"), (list,)),
    **dict.fromkeys(
        ("properties", "patternProperties", "dependencies", "not"), (dict,)
    ),
    **dict.fromkeys(("minimum", "maximum", "multipleOf"), _PYTHON_NUMBER_TYPES),
    **dict.fromkeys(("exclusiveMinimum", "exclusiveMaximum", "uniqueItems"), (bool,)),
    **dict.fromkeys(SIZE_KEYWORDS, (int,)),
    **dict.fromkeys(("additionalProperties", "additionalItems"), (bool, dict)),
    "items": (dict, list),
}

#: A number as a double and, if it fits, as a decimal to distinguish values that round to the same double.
NUMBER_TYPE = "struct<near: double, exact: decimal(38,18)>"
RULE_TYPE = f"""struct<
    depth: int, is_required: boolean, forbidden_by: string,
    type_keyword: string, declared_type: string, types: array<string>,
    enum_strings: array<string>, enum_numbers: array<{NUMBER_TYPE}>, enum_others: array<string>,
    minimum: {NUMBER_TYPE}, maximum: {NUMBER_TYPE}, excludes_minimum: boolean, excludes_maximum: boolean,
    multiple_of: {NUMBER_TYPE}, sizes: map<string, bigint>, pattern: string, has_unique_items: boolean,
    declared: array<string>, fields: array<struct<name: string, rule: int>>,
    matched_fields: array<struct<pattern: string, rule: int>>, other_fields: int, first_items: array<int>, items: int
>"""


class ValidatorError(ValueError):
    """Raised when a validator is malformed or uses an unsupported feature."""


@dataclass
class Rule:
    """The constraints for one document path. None means that the constraint is not specified."""

    depth: int
    is_required: bool = False
    #: The keyword violated by any value at this path.
    forbidden_by: str | None = None
    keywords: list[str] = field(default_factory=list)
    type_keyword: str = "bsonType"
    declared_type: str | None = None
    types: list[str] | None = None
    enum_strings: list[str] | None = None
    enum_numbers: list[dict] | None = None
    #: Enum values that are neither strings nor numbers, serialized as JSON.
    enum_others: list[str] | None = None
    minimum: dict | None = None
    maximum: dict | None = None
    excludes_minimum: bool = False
    excludes_maximum: bool = False
    multiple_of: dict | None = None
    sizes: dict[str, int] = field(default_factory=dict)
    pattern: str | None = None
    has_unique_items: bool = False
    #: Field names under ``properties``. ``fields`` has rules for these and for names listed only in ``required``.
    declared: list[str] = field(default_factory=list)
    fields: list[dict] = field(default_factory=list)
    matched_fields: list[dict] = field(default_factory=list)
    other_fields: int | None = None
    first_items: list[int] = field(default_factory=list)
    items: int | None = None
    #: For each of the ``COMBINATOR_KEYWORDS``, the indices of the rules it evaluates against the same value.
    branches: dict[str, list[int]] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the rule as a JSON object of ``RULE_TYPE``."""
        return json.dumps(asdict(self))


class Validator:
    """A compiled validator. Rule 0 is that of the whole document, which has to be an object."""

    def __init__(self, text: str):
        """Compile a schema from JSON text, optionally wrapped as ``{"$jsonSchema": ...}``.

        Raises ``ValidatorError`` with the path of any malformed element or unsupported keyword or type,
        since ignoring one would accept documents that the store rejects.
        """
        try:
            schema = json.loads(text)
        except json.JSONDecodeError as error:
            raise ValidatorError(f"The validator isn't JSON: {error}") from None
        if isinstance(schema, dict) and schema.keys() == {"$jsonSchema"}:
            schema = schema["$jsonSchema"]
        self.rules: list[Rule] = []
        #: All keywords used anywhere in the validator.
        self.keywords: set[str] = set()
        root = self.rules[self._compile(schema, "$jsonSchema", Rule(depth=0))]
        root.declared_type, root.types = root.declared_type or "object", root.types or [
            "object"
        ]

    @property
    def outer_rules(self) -> list[int]:
        """The indices of rules outside any combinator. Only their violations are reported individually."""
        rule_indices = [0]
        for rule_index in rule_indices:
            rule = self.rules[rule_index]
            field_rules = (entry["rule"] for entry in rule.fields + rule.matched_fields)
            rule_indices += filter(
                None, [*field_rules, rule.other_fields, *rule.first_items, rule.items]
            )
        return rule_indices

    @property
    def depth(self) -> int:
        """The maximum nesting depth of the outer rules, relative to the document root."""
        return max(self.rules[rule_index].depth for rule_index in self.outer_rules)

    def to_json(self) -> str:
        """Serialize the rules as a JSON array of ``RULE_TYPE``."""
        return json.dumps(list(map(asdict, self.rules)))

    def _compile(self, schema: object, place: str, rule: Rule) -> int:
        """Populate a rule from a schema, register it and its descendants, and return its index."""
        _check_keywords(schema, place)
        rule.keywords = [rule.forbidden_by] if rule.forbidden_by else list(schema)
        self.keywords.update(rule.keywords)
        self.rules.append(rule)
        rule_index = len(self.rules) - 1
        for parse in (
            _parse_types,
            _parse_constraints,
            self._read_fields,
            self._read_items,
            self._read_combinations,
        ):
            parse(schema, place, rule)
        return rule_index

    def _read_fields(self, schema: dict, place: str, rule: Rule) -> None:
        required = schema.get("required", [])
        properties = schema.get("properties", {})
        child_depth = rule.depth + 1
        if not all(isinstance(name, str) for name in required):
            raise ValidatorError(f"{place}.required has to list field names")
        rule.declared = list(properties)
        for name, subschema in (dict.fromkeys(required, {}) | properties).items():
            rule_index = self._compile(
                subschema,
                f"{place}.properties.{name}",
                Rule(child_depth, name in required),
            )
            rule.fields.append({"name": name, "rule": rule_index})
        for pattern, subschema in schema.get("patternProperties", {}).items():
            rule_index = self._compile(
                subschema, f"{place}.patternProperties.{pattern}", Rule(child_depth)
            )
            rule.matched_fields.append({"pattern": pattern, "rule": rule_index})
        rule.other_fields = self._compile_rest(
            schema, "additionalProperties", place, child_depth
        )

    def _read_items(self, schema: dict, place: str, rule: Rule) -> None:
        items = schema.get("items")
        child_depth = rule.depth + 1
        if isinstance(items, list):
            rule.first_items = [
                self._compile(item, f"{place}.items.{i}", Rule(child_depth))
                for i, item in enumerate(items)
            ]
            rule.items = self._compile_rest(
                schema, "additionalItems", place, child_depth
            )
        elif items is not None:
            rule.items = self._compile(items, f"{place}.items", Rule(child_depth))

    def _compile_rest(
        self, schema: dict, keyword: str, place: str, depth: int
    ) -> int | None:
        """Compile the rule for additional properties or items. Return its index, or None if unconstrained."""
        additional = schema.get(keyword, True)
        if isinstance(additional, dict):
            return self._compile(additional, f"{place}.{keyword}", Rule(depth))
        return (
            None
            if additional
            else self._compile({}, place, Rule(depth, forbidden_by=keyword))
        )

    def _read_combinations(self, schema: dict, place: str, rule: Rule) -> None:
        for keyword in filter(schema.__contains__, COMBINATOR_KEYWORDS):
            value = schema[keyword]
            if keyword == "dependencies":
                branches = {
                    f".{name}": _dependency_to_schema(name, dependency)
                    for name, dependency in value.items()
                }
            else:
                branches = (
                    {"": value}
                    if keyword == "not"
                    else {f".{i}": branch for i, branch in enumerate(value)}
                )
            for path_suffix, subschema in branches.items():
                rule_index = self._compile(
                    subschema, f"{place}.{keyword}{path_suffix}", Rule(rule.depth)
                )
                rule.branches.setdefault(keyword, []).append(rule_index)


def _dependency_to_schema(name: str, dependency: object) -> dict:
    """Rewrite a property or schema dependency as ``anyOf``: the field is absent or the dependency is satisfied."""
    field_absent = {"properties": {name: {"not": {}}}}
    return {
        "anyOf": [
            field_absent,
            {"required": dependency} if isinstance(dependency, list) else dependency,
        ]
    }


def _check_keywords(schema: object, place: str) -> None:
    if not isinstance(schema, dict):
        raise ValidatorError(f"{place} has to be an object")
    for keyword, value in schema.items():
        if keyword not in _KEYWORD_VALUE_TYPES:
            raise ValidatorError(f"{place} has the unsupported keyword {keyword}")
        if (
            type(value) not in _KEYWORD_VALUE_TYPES[keyword]
            or value == []
            or keyword in SIZE_KEYWORDS
            and not 0 <= value < 2**63
        ):
            raise ValidatorError(f"{place}.{keyword} can't be {json.dumps(value)}")


def _parse_types(schema: dict, place: str, rule: Rule) -> None:
    if _TYPES_BY_KEYWORD.keys() <= schema.keys():
        raise ValidatorError(f"{place} can't have both bsonType and type")
    for keyword in _TYPES_BY_KEYWORD.keys() & schema.keys():
        type_names = (
            schema[keyword] if isinstance(schema[keyword], list) else [schema[keyword]]
        )
        if unsupported := [
            name
            for name in type_names
            if not isinstance(name, str) or name not in _TYPES_BY_KEYWORD[keyword]
        ]:
            raise ValidatorError(
                f"{place}.{keyword} has the unsupported type {json.dumps(unsupported[0])}"
            )
        rule.type_keyword, rule.declared_type = keyword, ",".join(type_names)
        rule.types = [
            stored_type
            for name in type_names
            for stored_type in _TYPES_BY_KEYWORD[keyword][name]
        ]


def _parse_constraints(schema: dict, place: str, rule: Rule) -> None:
    for bound in ("minimum", "maximum"):
        exclusive_keyword = f"exclusive{bound.title()}"
        if bound in schema:
            setattr(rule, bound, _number(schema[bound], f"{place}.{bound}"))
            setattr(rule, f"excludes_{bound}", schema.get(exclusive_keyword, False))
        elif exclusive_keyword in schema:
            raise ValidatorError(f"{place}.{exclusive_keyword} needs a {bound}")
    rule.sizes = {
        keyword: schema[keyword] for keyword in SIZE_KEYWORDS if keyword in schema
    }
    rule.pattern, rule.has_unique_items = schema.get("pattern"), schema.get(
        "uniqueItems", False
    )
    if "multipleOf" in schema:
        if schema["multipleOf"] <= 0:
            raise ValidatorError(f"{place}.multipleOf has to be above 0")
        rule.multiple_of = _number(schema["multipleOf"], f"{place}.multipleOf")
    if enum_values := schema.get("enum"):
        rule.enum_strings = [value for value in enum_values if type(value) is str]
        rule.enum_numbers = [
            _number(value, f"{place}.enum")
            for value in enum_values
            if type(value) in _PYTHON_NUMBER_TYPES
        ]
        rule.enum_others = [
            json.dumps(value)
            for value in enum_values
            if type(value) not in (str, *_PYTHON_NUMBER_TYPES)
        ]


def _number(value: float, place: str) -> dict:
    exact = Decimal(str(value))
    if not isfinite(exact):
        raise ValidatorError(f"{place} has to be a finite number")
    rounded = (
        exact.quantize(Decimal("1e-18"), ROUND_HALF_UP, Context(38))
        if abs(exact) < 10**20
        else None
    )
    return {"near": float(exact), "exact": None if rounded is None else f"{rounded:f}"}
