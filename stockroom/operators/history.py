"""Version history of inventory records, derived from the feed's reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.cleansing import cleanse, valid_reports
from stockroom.operators.ordering import Ordering, Lag
from stockroom.operators.ranking import latest_per_key
from stockroom.schema import (
    KEY_COLUMN,
    PRECEDENCE_COLUMNS,
    REPORT_COLUMNS,
    STATE_COLUMNS,
)


def get_latest_reports(reports: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest report for each record, optionally grouped by additional columns."""
    return latest_per_key(reports, [KEY_COLUMN, *group_columns], PRECEDENCE_COLUMNS)


def get_latest_reports_with_lineage(
    reports: DataFrame, *lineage_columns: str
) -> DataFrame:
    """Return the latest report for each record, with the requested lineage columns.

    The ``reports`` lineage column counts the record's reports. Any other column is taken from the latest
    row, using the lowest ``file_id`` if that row appears in several files.
    """
    sum_columns = [name for name in lineage_columns if name == "reports"]
    tie_breakers = (
        {"inverted_id": F.bitwise_not("file_id")}
        if len(sum_columns) < len(lineage_columns)
        else {}
    )
    df = reports.withColumns({"reports": F.lit(1)} | tie_breakers).select(
        *REPORT_COLUMNS, *lineage_columns, *tie_breakers
    )
    return latest_per_key(
        df, [KEY_COLUMN], [*PRECEDENCE_COLUMNS, *tie_breakers], sum_columns
    ).drop(*tie_breakers)


def versions(reports: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reports to one row per record and timestamp, keeping the greatest state on conflict.

    If state ``columns`` are given, those that follow them in the tie-break order are omitted, since
    they cannot affect the requested values.
    """
    tie_breakers = _tiebreak_columns(columns)
    return latest_per_key(
        reports.select(KEY_COLUMN, "updated_at", *tie_breakers),
        [KEY_COLUMN, "updated_at"],
        tie_breakers,
    )


def build_version_timeline(
    feed: DataFrame, *columns: str, before: datetime | None = None
) -> tuple[Ordering, DataFrame]:
    """Return a per-record chronological ``Ordering`` and the deduplicated ``versions`` to apply it to.

    Hot keys in the feed are split into slices to mitigate skew.
    """
    tie_breakers = _tiebreak_columns(columns)
    reports = valid_reports(feed).select(KEY_COLUMN, "updated_at", *tie_breakers)
    if before:
        reports = reports.filter(F.col("updated_at") < before)
    ordering = Ordering.sample(cleanse(feed), KEY_COLUMN, ["updated_at"])
    return ordering, ordering.break_ties(reports, tie_breakers)


def stock_changes(
    feed: DataFrame, *columns: str, before: datetime | None = None
) -> DataFrame:
    """Return versions with the ``change`` in available stock since the previous one, null for the first."""
    ordering, history = build_version_timeline(
        feed, "available_stock", *columns, before=before
    )
    available = F.col("available_stock").cast("bigint")
    with_previous = ordering.with_columns(history, previous=Lag(available))
    return with_previous.withColumn("change", available - F.col("previous")).drop(
        "previous"
    )


def outflow(change: Column) -> Column:
    """Return the units removed by a stock change, or 0 for increases and first versions."""
    return F.greatest(-change, F.lit(0))


def _tiebreak_columns(columns: Sequence[str]) -> Sequence[str]:
    return STATE_COLUMNS[: max(map(STATE_COLUMNS.index, columns or STATE_COLUMNS)) + 1]
