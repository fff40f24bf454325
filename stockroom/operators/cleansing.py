"""Validate a raw feed's schema, cleanse its values and separate valid rows from rejected ones."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from stockroom.functions.numbers import to_int, non_negative_units
from stockroom.functions.planning import once
from stockroom.functions.text import is_empty, matching_labels
from stockroom.functions.times import to_timestamp
from stockroom.schema import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    ID_COLUMNS,
    KEY_COLUMN,
    QUANTITIES,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    STATE_COLUMNS,
    TEXT_COLUMNS,
)
from stockroom.session import require_utc

MISSING_COLUMN = "missing_column:%s"
TYPE_MISMATCH = "type_mismatch:%s:expected=string:actual=%s"
BAD_TIMESTAMP = "bad_timestamp:last_updated"
#: A file's schema issues, each with the position of the affected feed column.
FINDINGS_TYPE = "array<struct<position: int, finding: string>>"
CHECKED_SCHEMA = (
    f"{REPORT_SCHEMA}, rejected struct<{FEED_SCHEMA}, reasons array<string>>"
)


class MissingColumnsError(ValueError):
    """Raised when the feed is missing columns required for cleansing."""


def find_schema_issues(schema: StructType) -> list[str]:
    """Return the differences between a feed's schema and the expected schema, in feed column order.

    Names are compared case-sensitively, so a change of case is reported even though cleansing
    still resolves the column. Extra columns and the types of quantity columns are ignored.
    """
    types = {field.name: field.dataType.simpleString() for field in schema}
    issues = []
    for name in FEED_COLUMNS:
        if name not in types:
            issues.append(MISSING_COLUMN % name)
        elif name in TEXT_COLUMNS and types[name] != "string":
            issues.append(TYPE_MISMATCH % (name, types[name]))
    return issues


def select_feed_columns(feed: DataFrame, *keep: str) -> DataFrame:
    """Select the nine feed columns in canonical order and case, followed by the ``keep`` columns."""
    source_names = {name.lower(): name for name in feed.columns}
    missing_columns = [name for name in FEED_COLUMNS if name not in source_names]
    if missing_columns:
        raise MissingColumnsError(
            f"The feed lacks these columns: {', '.join(missing_columns)}"
        )
    return feed.select(*(source_names[name] for name in FEED_COLUMNS), *keep).toDF(
        *FEED_COLUMNS, *keep
    )


@dataclass(frozen=True)
class CleansingRules:
    """The cleansing rules, as expressions over the raw feed columns."""

    #: Ids and batch number with leading and trailing spaces removed. Case and other whitespace are preserved.
    trimmed: Mapping[str, Column]
    #: The cleansed report columns, keyed by name.
    report: Mapping[str, Column]
    #: Maps each rejection reason to the condition that triggers it.
    faults: Mapping[str, Column]
    updated_at: Column
    lacks_id: Column
    is_rejected: Column
    reasons: Column


def select_feed_with_rules(
    feed: DataFrame, *keep: str
) -> tuple[DataFrame, CleansingRules]:
    """Return the feed's raw columns and the cleansing rules for their data types."""
    require_utc(feed.sparkSession)
    raw_df = select_feed_columns(feed, *keep)
    return raw_df, _get_cached_rules(
        tuple(field.dataType for field in raw_df.schema.fields[: len(FEED_COLUMNS)])
    )


def cleanse(feed: DataFrame, *keep: str) -> DataFrame:
    """Cleanse every row, valid or not, passing the ``keep`` columns through."""
    raw_df, rules = select_feed_with_rules(feed, *keep)
    return raw_df.select(*rules.report.values(), *keep)


def valid_reports(feed: DataFrame, *keep: str) -> DataFrame:
    """Return the cleansed rows that have all three ids and a valid timestamp. Duplicates are kept."""
    raw_df, rules = select_feed_with_rules(feed, *keep)
    with_ids_df = raw_df.filter(~rules.lacks_id).select(
        "*", once(rules.updated_at).alias("updated_at")
    )
    cleansed_columns = (rules.report[name] for name in (KEY_COLUMN, *STATE_COLUMNS))
    return with_ids_df.filter(F.col("updated_at").isNotNull()).select(
        *cleansed_columns, "updated_at", *keep
    )


def rejected_rows(feed: DataFrame, *keep: str) -> DataFrame:
    """Return the invalid rows with their raw values and all rejection ``reasons``. Duplicates are kept."""
    raw_df, rules = select_feed_with_rules(feed, *keep)
    return raw_df.filter(rules.is_rejected).withColumn("reasons", rules.reasons)


def cleanse_and_validate(feed: DataFrame, *keep: str) -> DataFrame:
    """Cleanse and validate every row in one pass. The output schema doesn't depend on the feed's column types.

    ``rejected`` is null for a valid report. Otherwise it holds the raw values as strings, and the ``reasons``.
    """
    raw_df, rules = select_feed_with_rules(feed, *keep)
    timestamped_df = raw_df.select("*", once(rules.updated_at).alias("updated_at"))
    raw_strings = (F.col(name).cast("string").alias(name) for name in FEED_COLUMNS)
    rejected = F.when(
        rules.lacks_id | F.isnull("updated_at"),
        F.struct(*raw_strings, rules.reasons.alias("reasons")),
    )
    cleansed_columns = (rules.report[name] for name in (KEY_COLUMN, *STATE_COLUMNS))
    return timestamped_df.select(
        *cleansed_columns, "updated_at", rejected.alias("rejected"), *keep
    )


@cache
def _get_cached_rules(column_types: tuple[DataType, ...]) -> CleansingRules:
    """Build the rules. Cached because each expression requires JVM calls and streams need them every micro-batch."""
    types = dict(zip(FEED_COLUMNS, column_types))
    trimmed = {
        name: F.trim(F.col(name).cast("string"))
        for name in (*ID_COLUMNS, "batch_number")
    }
    quantities = {
        q.column: non_negative_units(
            to_int(F.col(q.column), types[q.column]), q.default
        )
        for q in QUANTITIES
    }
    updated_at = to_timestamp(F.col("last_updated"), types["last_updated"])
    cleansed_columns = trimmed | quantities | {"updated_at": updated_at}
    reject_conditions = {
        f"blank:{name}": is_empty(trimmed[name]) for name in ID_COLUMNS
    }
    is_missing_id = reduce(or_, reject_conditions.values())
    reject_conditions[BAD_TIMESTAMP] = updated_at.isNull()
    return CleansingRules(
        trimmed=trimmed,
        report={name: cleansed_columns[name].alias(name) for name in REPORT_COLUMNS},
        faults=reject_conditions,
        updated_at=updated_at,
        lacks_id=is_missing_id,
        is_rejected=is_missing_id | reject_conditions[BAD_TIMESTAMP],
        reasons=matching_labels(reject_conditions),
    )
