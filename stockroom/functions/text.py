"""Helpers for string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters.
WHITESPACE = " \t\n\x0b\f\r"


def is_empty(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return null_to_empty(text) == ""


def is_white_space(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return is_empty(F.btrim(text, F.lit(WHITESPACE)))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def non_blank_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop blank lines."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"\S"))


def distinct_words(text: Column) -> Column:
    """Return the sorted, distinct lowercase words in a string. Punctuation is not stripped."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return F.sort_array(F.array_distinct(words))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
