"""Typed access to schemaless JSON.

Documents are parsed as variants, which distinguish cases that a fixed schema would conflate: a missing
field (SQL null), a JSON null and a value of the wrong type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.numbers import is_numeric_string
from stockroom.schema import PRICE_TYPE

# Maps the first three letters of a Spark variant type name to its JSON type.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"""

# Integers that overflow 64 bits are stored as decimals with scale 0. So is 4.0, but with lower precision.
_INTEGER_TYPE_PATTERN = r"BIGINT|DECIMAL\((19|[23]\d),0\)"


def parse(text: Column) -> Column:
    """Parse a JSON string to a variant; null if it is malformed or has trailing content."""
    # Spark's parser stops after the first value and ignores trailing content. Wrapping the input in
    # brackets turns trailing content into a syntax error.
    wrapped_json = F.concat(F.lit('[[{"value":'), text, F.lit("}]]"))
    return F.try_variant_get(F.try_parse_json(wrapped_json), "$[0][0].value", "variant")


def is_json_object(text: Column) -> Column:
    """Check whether a JSON string is an object, assuming it is valid JSON."""
    return text.rlike(r"^\s*\{")


def field(value: Column, *names: str) -> Column:
    """Extract a nested field by a path of case-sensitive names; null if it is missing."""
    return F.try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in names), "variant"
    )


def fields(value: Column) -> Column:
    """Cast a JSON object to a map of field names to variants; null for any other type."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for any other type."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array or object); SQL null for a missing value."""
    return json_type_of(F.schema_of_variant(value))


def json_type_of(variant_type: Column) -> Column:
    """Like ``json_type``, but takes a precomputed ``schema_of_variant``, which is expensive to evaluate."""
    return F.try_element_at(F.expr(_JSON_TYPES), F.left(variant_type, F.lit(3)))


def is_string(value: Column) -> Column:
    """Check whether a value is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a value is a JSON number. Numeric strings such as "37" don't count."""
    return json_type(value) == "number"


def is_integer(value: Column) -> Column:
    """Check whether a value is an integer literal with no fraction or exponent. 4.0 doesn't count."""
    return is_integer_type(F.schema_of_variant(value))


def is_integer_type(variant_type: Column) -> Column:
    """Like ``is_integer``, but takes a precomputed ``schema_of_variant``."""
    return variant_type.rlike(f"^({_INTEGER_TYPE_PATTERN})$")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string; null for any other type."""
    return F.when(is_string(value), value.cast("string"))


def as_label(value: Column) -> Column:
    """Cast a JSON string or integer to a string for use as an id or name; null for any other type."""
    return F.when(
        F.schema_of_variant(value).rlike(f"^(STRING|{_INTEGER_TYPE_PATTERN})$"),
        value.cast("string"),
    )


def as_price(value: Column) -> Column:
    """Cast a JSON number to a price, rounded half up to two decimals; null for other types or on overflow."""
    return F.when(is_number(value), value.try_cast(PRICE_TYPE))


def as_price_lenient(value: Column) -> Column:
    """Like ``as_price``, but also accepts plain numeric strings."""
    text = as_string(value)
    return F.coalesce(
        as_price(value), F.when(is_numeric_string(text), text.try_cast(PRICE_TYPE))
    )
