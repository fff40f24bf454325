"""Exact data quality reports for the raw inventory feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockroom import storage
from stockroom.functions.numbers import has_fraction, is_numeric_string, to_int
from stockroom.functions.text import is_empty, is_white_space, null_to_empty
from stockroom.functions.times import seconds_between
from stockroom.operators.cleansing import (
    BAD_TIMESTAMP,
    rejected_rows,
    valid_reports,
    select_feed_with_rules,
)
from stockroom.operators.joins import lookup_join
from stockroom.schema import (
    FEED_COLUMNS,
    ID_COLUMNS,
    KEY_COLUMN,
    QUANTITY_COLUMNS,
    STATE_COLUMNS,
)
from stockroom.sinks.files import write_table
from stockroom.sources.tables import read_table, read_tables

# Possible outcomes of cleansing a quantity. Each value is assigned to the first matching category.
REPAIR_CATEGORIES = (
    "missing",
    "unreadable",
    "out_of_range",
    "clamped",
    "truncated",
    "intact",
)
_FILLABLE_COLUMNS = ("product_id", "warehouse_id")


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by reason, and distinct valid records, per load and warehouse."""
    return count_reject_reasons(read_table(spark, data_dir, "inventory_feed"))


def count_reject_reasons(feed: DataFrame) -> DataFrame:
    """Count rows, including duplicates, under every reject reason that applies.

    A null warehouse id is reported as an empty string.
    """
    raw, rules = select_feed_with_rules(feed, "load_no")
    reject_conditions = {
        f"blank_{name}": rules.faults[f"blank:{name}"] for name in ID_COLUMNS
    }
    reject_conditions["bad_timestamp"] = rules.faults[BAD_TIMESTAMP]
    warehouse_id = null_to_empty(rules.trimmed["warehouse_id"]).alias("warehouse_id")
    report = raw.groupBy("load_no", warehouse_id).agg(
        F.count("*").alias("input_rows"),
        F.count_if(rules.is_rejected).alias("rejected_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in reject_conditions.items()
        ),
        F.count_distinct(F.when(~rules.is_rejected, rules.trimmed[KEY_COLUMN])).alias(
            "records"
        ),
    )
    return report.withColumn(
        "reject_rate", F.col("rejected_rows") / F.col("input_rows")
    )


def feed_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quantities that cleansing silently defaults, clamps or truncates on valid rows."""
    return count_repairs(read_table(spark, data_dir, "inventory_feed"))


def count_repairs(feed: DataFrame) -> DataFrame:
    """Count quantity values by repair category, per load and column.

    Quantities have low cardinality, so they are pre-aggregated and each distinct value is classified once.
    """
    raw, rules = select_feed_with_rules(feed, "load_no")
    valid = raw.filter(~rules.is_rejected).select(
        "load_no", *(F.col(name).cast("string") for name in QUANTITY_COLUMNS)
    )
    frequencies = _value_counts(valid, QUANTITY_COLUMNS)
    raw_value = F.col("value")
    int_value = to_int(raw_value, StringType())
    repair_category = (
        F.when(is_white_space(raw_value), "missing")
        .when(~is_numeric_string(raw_value), "unreadable")
        .when(int_value.isNull(), "out_of_range")
        .when(int_value < 0, "clamped")
        .when(has_fraction(raw_value), "truncated")
        .otherwise("intact")
    )
    return (
        frequencies.withColumn("repair", repair_category)
        .groupBy("load_no", "column_name")
        .agg(
            *(
                _count_rows_where(F.col("repair") == category).alias(category)
                for category in REPAIR_CATEGORIES
            )
        )
    )


def feed_cleansing_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how cleansing handles each irregular feed value, to validate the rules against real data."""
    return trace_cleansing(read_table(spark, data_dir, "inventory_feed"))


def trace_cleansing(feed: DataFrame) -> DataFrame:
    """Return one row per column and ``raw`` value that cleansing changes or that causes a rejection.

    Timestamps are listed only if they fail to parse, because format differences are routine.
    """
    raw, rules = select_feed_with_rules(feed)

    def build_outcome(name: str) -> Column:
        text = F.col(name).cast("string")
        if name == "last_updated":
            is_invalid = rules.faults[BAD_TIMESTAMP]
            cleansed = F.when(~is_invalid, text)
        else:
            is_invalid = rules.faults.get(f"blank:{name}", F.lit(False))
            cleansed = rules.report[name].cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            text.alias("raw"),
            cleansed.alias("cleansed"),
            is_invalid.alias("rejects"),
        )

    outcomes = raw.select(F.inline(F.array(*map(build_outcome, FEED_COLUMNS))))
    changed_or_rejected = outcomes.filter(
        F.col("rejects") | ~F.col("raw").eqNullSafe(F.col("cleansed"))
    )
    return changed_or_rejected.groupBy(*changed_or_rejected.columns).agg(
        F.count("*").alias("row_count")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in every load to detect data drift in the sources."""
    return profile_columns(read_table(spark, data_dir, "inventory_feed"))


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts, the maximum length and the mode per load and column.

    All metrics are exact and computed on the raw rows. Ties for the mode resolve to the smallest value.
    """
    value, row_count = F.col("value"), F.col("count")
    string_feed = feed.select(
        "load_no", *(F.col(name).cast("string") for name in FEED_COLUMNS)
    )
    is_blank = F.trim(value) == ""
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rank"), value))
    )
    frequencies = _value_counts(string_feed, FEED_COLUMNS)
    return frequencies.groupBy("load_no", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(is_blank).alias("blank_count"),
        _count_rows_where(~is_blank & (F.trim(value) != value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
    )


def feed_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting reports with the same key and timestamp, which only the tie-breaker can resolve."""
    return find_conflicts(valid_reports(read_table(spark, data_dir, "inventory_feed")))


def find_conflicts(reports: DataFrame) -> DataFrame:
    """Return each key and timestamp with multiple variants. Reports equal after cleansing are one variant.

    ``is_newest`` flags conflicts at a record's latest timestamp, which determine its document.
    """
    variant_stats = (
        reports.select(KEY_COLUMN, "updated_at", *STATE_COLUMNS)
        .distinct()
        .groupBy(KEY_COLUMN, "updated_at")
        .agg(
            F.count("*").alias("variants"),
            F.min("available_stock").alias("min_available"),
            F.max("available_stock").alias("max_available"),
        )
    )
    conflicts = variant_stats.filter(F.col("variants") > 1)
    latest_times = reports.groupBy(KEY_COLUMN).agg(F.max("updated_at").alias("newest"))
    is_newest = F.col("updated_at") == F.col("newest")
    return lookup_join(conflicts, latest_times, [KEY_COLUMN]).select(
        *conflicts.columns, is_newest.alias("is_newest")
    )


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving reports per load, and the records that the load would revert to an older state."""
    return count_late_rows(
        valid_reports(read_table(spark, data_dir, "inventory_feed"), "load_no")
    )


def count_late_rows(reports: DataFrame) -> DataFrame:
    """Count late reports and regressed records per load.

    A report is late if it is older than its record's watermark, the latest timestamp in any earlier load.
    A record is regressed if all its reports in a load are late, since that load would revert it to an older state.
    """
    updated_at = F.col("updated_at")
    watermark = F.col("mark")
    # The window runs over one row per record and load, regardless of the number of reports.
    earlier_loads = (
        Window.partitionBy(KEY_COLUMN)
        .orderBy("load_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    time_ranges = (
        reports.groupBy(KEY_COLUMN, "load_no")
        .agg(
            F.count("*").alias("rows"),
            F.min(updated_at).alias("oldest"),
            F.max(updated_at).alias("newest"),
        )
        .withColumn("mark", F.max("newest").over(earlier_loads))
    )
    time_ranges = storage.materialize(time_ranges, "spans")
    oldest, newest = F.col("oldest"), F.col("newest")
    # Row-level comparison is only needed when the watermark falls within a record's time range for the load.
    partly_late = time_ranges.filter(
        (oldest < watermark) & (watermark <= newest)
    ).select(KEY_COLUMN, "load_no", "mark")
    partly_late_counts = (
        lookup_join(reports, partly_late, [KEY_COLUMN, "load_no"])
        .groupBy("load_no")
        .agg(F.count_if(updated_at < watermark).alias("late_in_part"))
    )
    load_stats = time_ranges.groupBy("load_no").agg(
        F.sum("rows").alias("valid_rows"),
        F.sum(F.when(newest < watermark, F.col("rows")).otherwise(0)).alias(
            "late_in_whole"
        ),
        F.count("*").alias("records"),
        F.count_if(newest < watermark).alias("regressed_records"),
        F.max(F.when(oldest < watermark, seconds_between(oldest, watermark))).alias(
            "max_lag_seconds"
        ),
    )
    late_rows = F.col("late_in_whole") + F.coalesce("late_in_part", F.lit(0))
    return load_stats.join(partly_late_counts, "load_no", "left").select(
        "load_no",
        "valid_rows",
        late_rows.alias("late_rows"),
        "records",
        "regressed_records",
        "max_lag_seconds",
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover rejected rows that only lack a product or warehouse id, and quarantine the rest."""
    feed, store = read_tables(spark, data_dir, "inventory_feed", "inventory_store")
    recovered, remaining = replay_rejects(rejected_rows(feed, "load_no"), store)
    output_dir = storage.resolve_output_folder(spark, output_dir, "replay")
    write_table(remaining, storage.join(output_dir, "quarantine"))
    return write_table(recovered, storage.join(output_dir, "recovered"))


def replay_rejects(rejects: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backfill blank ids from the record's stored document and rerun cleansing.

    Returns the deduplicated recovered reports, with ``filled`` indicating which ids were backfilled, and the
    rows that are still rejected, unchanged.
    """
    stored_ids = store.select(
        "_id", *(F.col(name).alias(f"stored_{name}") for name in _FILLABLE_COLUMNS)
    )
    joined = lookup_join(
        rejects.withColumn("_id", F.trim(KEY_COLUMN)), stored_ids, ["_id"], "left"
    )
    joined = storage.materialize(joined, "rejects")

    is_blank = {name: is_empty(F.trim(name)) for name in _FILLABLE_COLUMNS}
    filled_label = (
        F.when(is_blank["product_id"] & is_blank["warehouse_id"], "both")
        .when(is_blank["product_id"], "product_id")
        .otherwise("warehouse_id")
    )
    backfilled = joined.withColumns(
        {
            name: F.when(is_blank[name], F.col(f"stored_{name}")).otherwise(F.col(name))
            for name in is_blank
        }
        | {"filled": filled_label, "original": F.struct(*rejects.columns)}
    )
    recovered = valid_reports(backfilled, "filled").distinct()
    return recovered, rejected_rows(backfilled, "original").select("original.*")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per load and ``column_name``."""
    unpivoted = df.unpivot("load_no", list(columns), "column_name", "value")
    return unpivoted.groupBy("load_no", "column_name", "value").count()


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``count`` column over the values that match ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
