"""Column expressions for splitting CSV lines when the column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field, either quoted (with "" as an escaped quote) or unquoted.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
# Matches complete fields followed by an unclosed quote. Only a leading quote starts a quoted field.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_FIELD_PATTERN = rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+"{_QUOTED_TEXT_PATTERN}\z'


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return (
        line.contains('"')
        & ~_is_simply_quoted(line)
        & line.rlike(_UNCLOSED_FIELD_PATTERN)
    )


def cells(line: Column) -> Column:
    """Split a CSV record into fields, without trimming. Quoted fields may contain commas and line breaks."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    # Wrap the split result in a single-element array so it is evaluated once despite being referenced twice.
    wrapped_parts = F.array(F.split(F.replace(line, F.lit('","'), F.lit('"')), '"'))
    unquoted_fields = F.transform(
        wrapped_parts, lambda parts: F.slice(parts, 2, F.size(parts) - 2)
    )[0]
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(_is_simply_quoted(line), unquoted_fields)
        .otherwise(F.transform(raw_fields, _unquote))
    )


def _is_simply_quoted(line: Column) -> Column:
    """Check whether every field is quoted and has no embedded quotes, so the line can be split on ``","``."""
    has_simple_ends = (
        line.startswith('"') & ~line.startswith('","') & ~line.endswith('","')
    )
    return has_simple_ends & F.replace(line, F.lit('","')).rlike(r'^"[^"]*+"\z')


def _unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.octet_length(cell) >= 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )
