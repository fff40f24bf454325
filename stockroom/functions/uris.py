"""Column expressions for parsing source URIs as written, without normalizing them.

The patterns behave the same in Spark and in Python's ``re``, so a single URI passed to a job and
a column of URIs are parsed consistently.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: scheme, authority, path. Strings without :// don't match.
URI_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)"
# Excludes user info, query and fragment, which may contain credentials. Capture groups: scheme, remainder.
SAFE_URI_PARTS_PATTERN = r"(?s)^(?:([^?#]*?://)(?:[^/?#]*@)?)?([^?#]*).*"


def scheme(uri: Column) -> Column:
    """Extract the lowercase scheme; null if there is none."""
    return F.when(uri.contains("://"), F.lower(F.substring_index(uri, "://", 1)))


def authority(uri: Column) -> Column:
    """Extract the host or container, including any user info and port."""
    return F.regexp_extract(uri, URI_PARTS_PATTERN, 2)


def path(uri: Column) -> Column:
    """Extract the path, excluding the query and fragment."""
    return F.regexp_extract(uri, URI_PARTS_PATTERN, 3)


def suffix(uri: Column) -> Column:
    """Extract the file extension of the last path segment, including the dot; null if there is none."""
    return F.nullif(F.regexp_extract(path(uri), r"[^/](\.[^./]+)\z", 1), F.lit(""))


def without_secrets(uri: Column) -> Column:
    """Redact a URI for logging by removing its user info, query and fragment."""
    return F.regexp_replace(uri, SAFE_URI_PARTS_PATTERN, "$1$2")


def decode_file_uri(file_uri: Column) -> Column:
    """Decode a percent-encoded file URI from Spark's readers to the format ``storage.qualify_path`` returns."""
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.replace(
        F.when(file_uri.contains("%"), decoded).otherwise(file_uri),
        F.lit(":///"),
        F.lit(":/"),
    )
