"""Column expressions for parsing integers and monetary amounts from untrusted input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from stockroom.schema import AMOUNT_TYPE

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Matches an optionally signed decimal such as 12, -3.9 or .5, with no exponent, separator or unit.
_NUMERIC_PATTERN = r"^\s*(?<sign>[+-]?)(?=\.?[0-9])(?<whole>[0-9]*)(\.[0-9]*)?\s*$"


def is_numeric_string(text: Column) -> Column:
    """Check whether a string is a plain decimal number, ignoring surrounding whitespace."""
    return text.rlike(_NUMERIC_PATTERN)


def has_fraction(text: Column) -> Column:
    """Check whether a numeric string has a non-zero fractional part."""
    return text.rlike(r"\.0*[1-9]")


def to_int(value: Column, value_type: DataType) -> Column:
    """Cast a number or numeric string to int, truncating toward zero; null if non-numeric or on 32-bit overflow."""
    if isinstance(value_type, NumericType):
        return value.try_cast("int")
    text = value.cast("string")
    # Fast path: nearly all values are short digit strings, which need no regex.
    is_short_digits = F.octet_length(text).between(1, 9) & (
        F.btrim(text, F.lit("0123456789")) == ""
    )
    integer_part = F.regexp_replace(text, _NUMERIC_PATTERN, "${sign}0${whole}")
    return F.when(is_short_digits, text.cast("int")).when(
        is_numeric_string(text), integer_part.try_cast("int")
    )


def non_negative_units(value: Column, default: int) -> Column:
    """Fill a null unit count with ``default`` and clamp negatives to zero, so it is safe to sum.

    The default is applied first; otherwise a null reorder level would become 0.
    """
    return F.greatest(F.coalesce(value, F.lit(default)), F.lit(0))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative number using exact integer arithmetic, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative number using exact integer arithmetic, rounding down."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def total_value(units: Column, price: Column) -> Column:
    """Multiply units by price using exact decimal arithmetic; null if the price is null."""
    return (units.cast("decimal(19,0)") * price).cast(AMOUNT_TYPE)


def amount_or_zero(amount: Column) -> Column:
    """Replace a null monetary amount, such as a sum over no rows, with 0."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)
