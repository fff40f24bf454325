"""Resolution of source URIs and formats, and URI redaction for logging."""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import uris
from stockroom.functions.text import is_empty

FORMATS = ("csv", "json", "parquet")
DEFAULT_FORMAT = "csv"
# Source kind for each URI scheme allowed in a delivery. A URI without a scheme is a local path.
SOURCE_KIND_BY_SCHEME = {"http": "http", "https": "http", "az": "blob", "file": "local"}
# Cluster file system schemes, additionally allowed for sources specified by the job's operator.
CLUSTER_SCHEMES = ("hdfs", "viewfs", "s3a", "abfs", "abfss", "wasbs", "gs")
# Name of the built-in synthetic feed in summaries.
SYNTHETIC_SOURCE = "synthetic-generator"
# Error messages recorded for missing sources and for truncated or corrupt ones.
NOT_FOUND_MESSAGE = "Nothing exists at this address"
CORRUPT_FILE_MESSAGE = "The file is cut off or damaged"


class FetchError(RuntimeError):
    """A remote source couldn't be read. The message never includes its URI or credentials."""

    @classmethod
    def of(cls, error: Exception) -> "FetchError":
        """Convert a client exception, keeping only its type and code because client messages include the URI."""
        if isinstance(error, FetchError):
            return error
        if 404 in (getattr(error, "code", None), getattr(error, "status_code", None)):
            return cls(NOT_FOUND_MESSAGE)
        return cls(f"{type(error).__name__} {getattr(error, 'code', '')}".strip())


class UnsupportedSchemeError(ValueError):
    """No reader supports the URI scheme."""


class UnsupportedFormatError(ValueError):
    """The format is not csv, json or parquet."""


@dataclass(frozen=True)
class Source:
    """A validated source. Its repr excludes credentials."""

    kind: str
    format: str
    logged_uri: str
    uri: str | None = field(repr=False)

    @classmethod
    def resolve(cls, uri: str | None, source_format: str | None = None) -> "Source":
        source_format = (
            DEFAULT_FORMAT if source_format is None else source_format.lower()
        )
        if not uri:
            return cls("synthetic", source_format, SYNTHETIC_SOURCE, None)
        uri_match = re.match(uris.URI_PARTS_PATTERN, uri)
        scheme = uri_match[1].lower() if uri_match else "file"
        kind = (
            "cluster"
            if scheme in CLUSTER_SCHEMES
            else SOURCE_KIND_BY_SCHEME.get(scheme)
        )
        if kind is None:
            raise UnsupportedSchemeError(
                f"Can't read {redact_uri(uri)}: unknown scheme"
            )
        if source_format not in FORMATS:
            raise UnsupportedFormatError(
                f"Can't read format {source_format!r}; use one of {FORMATS}"
            )
        return cls(kind, source_format, redact_uri(uri), uri)


def redact_uri(uri: str) -> str:
    """Strip the user info, query string and fragment from a URI."""
    return re.sub(uris.SAFE_URI_PARTS_PATTERN, r"\1\2", uri)


def delivery_format() -> Column:
    """Return a delivery's lowercased ``source_format``, or the default format if it is null."""
    return F.coalesce(F.lower("source_format"), F.lit(DEFAULT_FORMAT))


def delivery_kind() -> Column:
    """Derive the source kind from a delivery's ``source_uri``."""
    uri = F.col("source_uri")
    kind = F.when(is_empty(uri), "synthetic").when(uris.scheme(uri).isNull(), "local")
    for scheme, kind_name in SOURCE_KIND_BY_SCHEME.items():
        kind = kind.when(uris.scheme(uri) == scheme, kind_name)
    return kind.otherwise("unsupported")


def resolve_deliveries(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Resolve the kind, format and location of each (file_id, source_uri, source_format) without fetching it."""
    uri = F.col("source_uri")
    kind = F.col("kind")
    source_format = F.col("format")
    error = F.when(kind == "unsupported", "unsupported_scheme").when(
        (kind != "synthetic") & ~source_format.isin(*FORMATS), "unsupported_format"
    )
    path = (
        F.when(kind == "blob", F.ltrim(uris.path(uri), F.lit("/")))
        .when((kind == "local") & uris.scheme(uri).isNull(), uri)
        .when(kind == "local", uris.path(uri))
    )
    logged_uri = F.when(kind == "synthetic", SYNTHETIC_SOURCE).otherwise(
        uris.without_secrets(uri)
    )
    return files.withColumns(
        {"kind": delivery_kind(), "format": delivery_format()}
    ).select(
        "file_id",
        "kind",
        "format",
        error.alias("error"),
        F.when(kind == "blob", uris.authority(uri)).alias("container"),
        path.alias("path"),
        logged_uri.alias("logged_uri"),
        *passthrough_cols,
    )
