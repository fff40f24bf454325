"""Streaming jobs for inventory reports."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom import storage
from stockroom.functions.numbers import floor_div
from stockroom.functions.planning import sort_prefix_hash, num_partitions_for_rows
from stockroom.functions.text import null_to_empty
from stockroom.operators.cleansing import rejected_rows, valid_reports
from stockroom.operators.documents import flatten, to_nested_documents
from stockroom.operators.history import (
    get_latest_reports,
    get_latest_reports_with_lineage,
)
from stockroom.plans.collection.weekly import list_load_numbers
from stockroom.schema import (
    DOCUMENT_SCHEMA,
    FEED_SCHEMA,
    KEY_COLUMN,
    PRECEDENCE_COLUMNS,
    REPORT_SCHEMA,
)
from stockroom.sources import deliveries
from stockroom.sources.tables import read_table
from stockroom.streaming.job import RunningAggregate, StreamJob, merge_aggregates
from stockroom.streaming.replay import replay_loads, replay_table

_REJECTS_SCHEMA = f"{FEED_SCHEMA}, reasons array<string>"
# Documents keep the full-precision report timestamp, since last_updated drops fractional seconds.
_LIVE_DOCUMENTS_SCHEMA = f"{DOCUMENT_SCHEMA}, updated_at timestamp"
# To limit skew, a hot key in a load is reduced to one report per chunk of this many feed rows.
_CHUNK_ROWS = 50_000


class LiveCollection(RunningAggregate):
    """Maintains each record's latest report as a document, with a count of its valid ``reports``.

    Rejected rows need no state, so a second, independent query writes them to the quarantine table.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            spark,
            output_dir,
            "collection",
            "_id",
            f"{_LIVE_DOCUMENTS_SCHEMA}, reports bigint",
        )
        self.documents = self.result
        self.quarantine = self.log("quarantine", _REJECTS_SCHEMA)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return get_latest_reports_with_lineage(valid_reports(stream), "reports")

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        queries = super().start(stream, **trigger)
        return [
            *queries,
            self._follow(
                rejected_rows(stream),
                self.quarantine.append,
                "quarantine-checkpoint",
                trigger,
            ),
        ]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(
            to_nested_documents(batch, datetime.now(UTC), "updated_at", "reports"),
            batch_id,
        )


def stream_inventory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a streaming feed into the collection. A late report never overwrites a newer one."""
    job = LiveCollection(
        spark, storage.resolve_output_folder(spark, output_dir, "live-collection")
    )
    job.catch_up(replay_table(spark, data_dir, "inventory_feed", job.output_dir))
    return flatten(job.documents.read()).drop("loaded_at", "updated_at")


class DeliveredCollection(RunningAggregate):
    """Maintains each record's latest report as a document, from a stream with one report per record and file.

    Each document stores the lowest ``file_id`` containing its report and the number of ``files`` containing the record.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            spark,
            output_dir,
            "collection",
            "_id",
            f"{_LIVE_DOCUMENTS_SCHEMA}, file_id bigint, files bigint",
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return get_latest_reports_with_lineage(
            stream, "file_id", "reports"
        ).withColumnRenamed("reports", "files")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(
            to_nested_documents(
                batch, datetime.now(UTC), "updated_at", "file_id", "files"
            ),
            batch_id,
        )


class DeliveryIntake(StreamJob):
    """Like ``LiveCollection``, but ingests delivered files and validates each one separately.

    Validating a file requires all of its lines, so it can't precede an aggregation in the same query. One query
    validates the files and appends their reports to a log, which a ``DeliveredCollection`` consumes concurrently.
    """

    # Trigger interval at which the collection polls for new reports during catch_up.
    POLLING = "250 milliseconds"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.collection = DeliveredCollection(spark, output_dir)
        self.documents = self.collection.result
        self.reports = self.log("reports", f"{REPORT_SCHEMA}, file_id bigint")
        self.quarantine = self.log(
            "quarantine", f"{_REJECTS_SCHEMA}, file_id bigint, broken_line string"
        )
        self.set_aside = self.log(
            "set_aside", "file_id bigint, status string, absent_columns array<string>"
        )

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        if trigger.get("availableNow") or trigger.get("once"):
            raise ValueError(
                "The collection would stop before the reports are logged. Call catch_up instead."
            )
        return [
            self._take_in(stream, trigger),
            *self.collection.start(self.reports.follow(), **trigger),
        ]

    def catch_up(self, stream: DataFrame) -> None:
        [merge_query] = self.collection.start(
            self.reports.follow(), processingTime=self.POLLING
        )
        try:
            self._take_in(stream, {"availableNow": True}).awaitTermination()
            # Wait twice: the first call may return on a poll made just before the log's last batch was committed.
            for _ in range(2):
                merge_query.processAllAvailable()
        finally:
            merge_query.stop()
        self.collection.compact_if_due()

    def _take_in(self, stream: DataFrame, trigger: dict) -> StreamingQuery:
        return self._follow(stream, self.process, "intake-checkpoint", trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with storage.staged(deliveries.parse_lines(batch), self.spark) as lines:
            unusable_files = deliveries.find_unusable_files(
                deliveries.check_file_schemas(lines)
            )
            unreadable_files = batch.filter(~deliveries.is_readable()).select(
                "file_id", F.lit("not_read").alias("status")
            )
            rejected_files = unusable_files.withColumn(
                "status", F.lit("missing_columns")
            )
            self.set_aside.append(
                rejected_files.unionByName(unreadable_files, allowMissingColumns=True),
                batch_id,
            )

            feed = deliveries.extract_feed_rows(lines, self.set_aside.read(batch_id))
            self.quarantine.append(
                rejected_rows(feed, *deliveries.PROVENANCE_COLUMNS), batch_id
            )
            # Each file arrives in full and exactly once, so file counts are additive across batches.
            self.reports.append(
                get_latest_reports(valid_reports(feed, "file_id"), "file_id"), batch_id
            )


def stream_delivery_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV or JSON delivery exactly once as it arrives, and upsert it into the collection."""
    job = DeliveryIntake(
        spark, storage.resolve_output_folder(spark, output_dir, "intake")
    )
    job.catch_up(replay_table(spark, data_dir, "feed_files", job.output_dir))
    return flatten(job.documents.read()).drop("loaded_at", "updated_at")


class FeedQuality(StreamJob):
    """Routes rows to an accepted or a quarantine table, and counts both per warehouse."""

    COUNTERS = ("accepted_rows", "rejected_rows", "blank_id_rows", "bad_timestamp_rows")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.accepted = self.log("accepted", REPORT_SCHEMA)
        self.quarantine = self.log("quarantine", _REJECTS_SCHEMA)
        counters_schema = ", ".join(f"{name} bigint" for name in self.COUNTERS)
        self.counters = self.table(
            "counters",
            "warehouse_id",
            f"warehouse_id string, {counters_schema}, newest_report timestamp",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.accepted.append(valid_reports(batch), batch_id)
        self.quarantine.append(rejected_rows(batch), batch_id)

        # Counting the written rows keeps the counters consistent with the tables and avoids a third parse.
        def count_with_reason(prefix: str) -> Column:
            return F.count_if(
                F.exists("reasons", lambda reason: reason.startswith(prefix))
            )

        warehouse = null_to_empty(F.trim("warehouse_id")).alias("warehouse_id")
        accepted_counts = (
            self.accepted.read(batch_id)
            .groupBy(warehouse)
            .agg(
                F.count("*").alias("accepted_rows"),
                F.max("updated_at").alias("newest_report"),
            )
        )
        rejected_counts = (
            self.quarantine.read(batch_id)
            .groupBy(warehouse)
            .agg(
                F.count("*").alias("rejected_rows"),
                count_with_reason("blank:").alias("blank_id_rows"),
                count_with_reason("bad_timestamp:").alias("bad_timestamp_rows"),
            )
        )
        counts = accepted_counts.unionByName(
            rejected_counts, allowMissingColumns=True
        ).fillna(0)
        sum_exprs = (F.sum(name).alias(name) for name in self.COUNTERS)
        merge_aggregates(
            self.counters,
            counts,
            batch_id,
            *sum_exprs,
            F.max("newest_report").alias("newest_report"),
        )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a streaming feed into accepted and quarantined rows, with running counts per warehouse."""
    job = FeedQuality(
        spark, storage.resolve_output_folder(spark, output_dir, "feed-quality")
    )
    job.catch_up(replay_table(spark, data_dir, "inventory_feed", job.output_dir))
    return job.counters.read()


class ReorderAlerts(StreamJob):
    """Logs an event when a load leaves a record's stock at or below its reorder level, and when it recovers.

    Loads must arrive complete and in order, but a batch may contain several. The number of sort tasks scales with
    the batch size, so the size of each task stays the same.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.states = self.table("states", KEY_COLUMN, f"{REPORT_SCHEMA}, load_no int")
        self.alerts = self.log(
            "alerts",
            """inventory_id string, load_no int, event string, product_id string, warehouse_id string,
            available_stock int, reorder_level int, updated_at timestamp""",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = self.states.version()
        if version.includes(batch_id):
            return
        num_partitions = num_partitions_for_rows(self.spark, batch.count())
        new_reports = _prune_reports(valid_reports(batch, "load_no"), num_partitions)
        stored_states = self.states.read_keys(
            batch.select(F.trim(KEY_COLUMN).alias(KEY_COLUMN)).distinct(), version
        )
        with storage.staged(
            _compute_states_after_loads(stored_states, new_reports, num_partitions),
            self.spark,
        ) as new_states:
            self.alerts.append(new_states.filter(F.col("event").isNotNull()), batch_id)
            # Commit the states last, so that a retried batch is recomputed from the same stored states.
            self.states.upsert(new_states.filter("is_last"), batch_id)


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a load drops a record's stock to its reorder level or below, and clear it on recovery."""
    feed = read_table(spark, data_dir, "inventory_feed")
    job = ReorderAlerts(
        spark, storage.resolve_output_folder(spark, output_dir, "reorder-alerts")
    )
    for stream in replay_loads(
        spark, data_dir, list_load_numbers(feed), job.output_dir
    ):
        job.catch_up(stream)
    return job.alerts.read()


def _prune_reports(reports: DataFrame, num_partitions: int) -> DataFrame:
    """Reduce the reports to a few candidates per record and load, always including the latest one."""
    chunked = reports.withColumn(
        "stretch", floor_div(F.monotonically_increasing_id(), _CHUNK_ROWS)
    )
    return get_latest_reports(
        chunked.repartition(num_partitions, KEY_COLUMN, "load_no", "stretch"),
        "load_no",
        "stretch",
    ).drop("stretch")


def _compute_states_after_loads(
    stored_states: DataFrame, new_reports: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each record's state after each new load, with an ``event`` if its low-stock status changed."""
    # Each record has its stored state and a few rows per load. The running max at a load's last row covers them all.
    window = Window.partitionBy("_hash", KEY_COLUMN).orderBy("is_new", "load_no")
    sort_key = F.struct("is_new", "load_no")
    history = stored_states.withColumn("is_new", F.lit(False)).unionByName(
        new_reports.withColumn("is_new", F.lit(True))
    )
    history = history.repartition(num_partitions, KEY_COLUMN).withColumn(
        "_hash", sort_prefix_hash([KEY_COLUMN])
    )
    state = F.max(F.struct(*PRECEDENCE_COLUMNS)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last_in_load = ~F.lead(sort_key).over(window).eqNullSafe(sort_key)
    states = history.withColumns({"state": state, "ends_load": is_last_in_load}).filter(
        "ends_load"
    )
    states = states.select("_hash", KEY_COLUMN, "load_no", "is_new", "state.*")

    is_low = F.col("available_stock") <= F.col("reorder_level")
    was_low = F.lag(is_low, default=False).over(window)
    out_of_order = F.lag("load_no").over(window) >= F.col("load_no")
    event = (
        F.when(
            out_of_order, F.raise_error("A load arrived in parts or after a later one")
        )
        .when(is_low & ~was_low, "raised")
        .when(was_low & ~is_low, "cleared")
    )
    is_last = F.lead("load_no").over(window).isNull()
    return (
        states.withColumns({"event": event, "is_last": is_last})
        .filter("is_new")
        .drop("_hash")
    )
