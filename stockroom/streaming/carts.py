"""Streaming jobs for add-to-cart events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.numbers import amount_or_zero
from stockroom.functions.planning import sort_prefix_hash
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.joins import lookup_join, stream_lookup_join
from stockroom.operators.ordering import Ordering, RunningMax
from stockroom.schema import AMOUNT_TYPE, KEY_COLUMN
from stockroom.sources.tables import read_table
from stockroom.streaming.job import DistinctAddsJob, RunningAggregate, StreamJob
from stockroom.streaming.replay import replay_table


def deduplicate_and_price_adds(
    adds: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate a stream of adds by ``add_id`` and join the catalog ``price``. ``listed`` is null if unmatched."""
    events = adds.select("add_id", "cart_id", "product_id", "added_at").dropDuplicates(
        ["add_id"]
    )
    prices = products.select(
        F.col("_id").alias("product_id"),
        F.col("price").cast(AMOUNT_TYPE),
        F.lit(True).alias("listed"),
    )
    return stream_lookup_join(events, prices, ["product_id"], "add_id", how)


class CartTotals(RunningAggregate):
    """Maintains one row per cart with its line count and total. Cart state never expires."""

    def __init__(self, spark: SparkSession, output_dir: str, products: DataFrame):
        schema = f"cart_id bigint, line_count bigint, total {AMOUNT_TYPE}, last_added_at timestamp"
        super().__init__(spark, output_dir, "totals", "cart_id", schema)
        self.products = products
        self.totals = self.result

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_and_price_adds(stream, self.products)
            .groupBy("cart_id")
            .agg(
                F.count("*").alias("line_count"),
                amount_or_zero(F.sum("price")).alias("total"),
                F.max("added_at").alias("last_added_at"),
            )
        )


def stream_cart_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each cart's running total from the stream of add-to-cart events."""
    products = read_table(spark, data_dir, "products")
    job = CartTotals(
        spark, storage.resolve_output_folder(spark, output_dir, "cart-totals"), products
    )
    job.catch_up(replay_table(spark, data_dir, "cart_adds", job.output_dir))
    return job.totals.read()


class AddActivity(RunningAggregate):
    """Maintains the count and value of adds in sliding windows. Late events update earlier windows."""

    LENGTH, SLIDE = "1 hour", "15 minutes"

    def __init__(self, spark: SparkSession, output_dir: str, products: DataFrame):
        schema = f"""window_start timestamp, window_end timestamp,
            adds bigint, unlisted_adds bigint, added_value {AMOUNT_TYPE}"""
        super().__init__(spark, output_dir, "windows", "window_start", schema)
        self.products = products
        self.windows = self.result

    def aggregate(self, stream: DataFrame) -> DataFrame:
        windows = (
            deduplicate_and_price_adds(stream, self.products, "left")
            .groupBy(F.window("added_at", self.LENGTH, self.SLIDE))
            .agg(
                F.count("*").alias("adds"),
                F.count_if(F.isnull("listed")).alias("unlisted_adds"),
                amount_or_zero(F.sum("price")).alias("added_value"),
            )
        )
        return windows.withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )


def stream_add_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the count and value of adds in one-hour windows that slide every 15 minutes."""
    products = read_table(spark, data_dir, "products")
    job = AddActivity(
        spark,
        storage.resolve_output_folder(spark, output_dir, "add-activity"),
        products,
    )
    job.catch_up(replay_table(spark, data_dir, "cart_adds", job.output_dir))
    return job.windows.read()


class CartSessions(DistinctAddsJob):
    """Maintains each cart's sessions (``visits``): sequences of adds no more than ``GAP`` apart.

    Spark's session windows either drop late events or rewrite every session in every batch. Instead,
    adds are logged in time slots of length ``GAP``, so a slot never spans two sessions. Each batch
    then recomputes only the sessions it can affect, and a cart's window partition has one row per
    slot regardless of event volume.
    """

    GAP = timedelta(minutes=30)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.slots = self.log(
            "slots",
            "cart_id bigint, slot bigint, product_id string, first_at timestamp, last_at timestamp, adds bigint",
        )
        self.visits = self.table(
            "visits",
            "cart_id",
            "cart_id bigint, started_at timestamp, ended_at timestamp, adds bigint, products bigint",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = self.visits.version()
        if version.includes(batch_id):
            return
        slots = batch.groupBy(
            "cart_id", self._slot_of("added_at").alias("slot"), "product_id"
        ).agg(
            F.min("added_at").alias("first_at"),
            F.max("added_at").alias("last_at"),
            F.count("*").alias("adds"),
        )
        self.slots.append(slots.sortWithinPartitions("slot"), batch_id)

        carts = batch.groupBy("cart_id").agg(F.min("added_at").alias("earliest"))
        existing_sessions = self.visits.read_keys(carts, version)
        with storage.staged(
            carts.join(existing_sessions, "cart_id", "left"), self.spark
        ) as cart_sessions:
            # Keep sessions that ended more than GAP before the cart's earliest new add; recompute the rest.
            is_unaffected = F.coalesce(
                F.col("ended_at") < F.col("earliest") - self.GAP, F.lit(False)
            )
            start_slot = self._slot_of(
                F.least("earliest", F.when(~is_unaffected, F.col("started_at")))
            )
            lower_bounds = cart_sessions.groupBy("cart_id").agg(
                F.min(start_slot).alias("since")
            )
            # Pass the global lower bound as a literal so that predicate pushdown skips older log data.
            slot_log = self.slots.read().filter(
                F.col("slot") >= F.lit(cart_sessions.agg(F.min(start_slot)).first()[0])
            )
            recomputed = self._visits_of(
                lookup_join(slot_log, lower_bounds, ["cart_id"]).filter(
                    F.col("slot") >= F.col("since")
                )
            )
            # The upsert replaces all of a cart's rows, which removes sessions that were merged into others.
            self.visits.upsert(
                cart_sessions.filter(is_unaffected)
                .select(existing_sessions.columns)
                .unionByName(recomputed),
                batch_id,
            )

    def _slot_of(self, timestamp: Column | str) -> Column:
        return F.floor(
            F.unix_micros(timestamp) / (self.GAP // timedelta(microseconds=1))
        )

    def _visits_of(self, slots: DataFrame) -> DataFrame:
        cart_window = Window.partitionBy("cart_id").orderBy("slot")
        first_at = F.col("first_at")
        is_same_session = first_at <= F.lag("last_at").over(cart_window) + self.GAP
        session_starts = (
            slots.groupBy("cart_id", "slot")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("opens_at", F.when(is_same_session, None).otherwise(first_at))
            .select(
                "cart_id",
                "slot",
                F.max("opens_at").over(cart_window).alias("started_at"),
            )
        )
        return (
            lookup_join(slots, session_starts, ["cart_id", "slot"])
            .groupBy("cart_id", "started_at")
            .agg(
                F.max("last_at").alias("ended_at"),
                F.sum("adds").alias("adds"),
                F.count_distinct("product_id").alias("products"),
            )
        )


def stream_cart_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each cart's adds, splitting on gaps of over 30 minutes. A late event may merge two sessions."""
    job = CartSessions(
        spark, storage.resolve_output_folder(spark, output_dir, "cart-visits")
    )
    job.catch_up(replay_table(spark, data_dir, "cart_adds", job.output_dir))
    return job.visits.read()


class AddsAfterStockout(StreamJob):
    """Flags adds made within one day after any warehouse reported the product out of stock.

    A stream-stream join would match every add of a popular product with each of that day's reports.
    Only the latest report matters, so both streams are appended to one event log, and each batch
    forward-fills the latest report over the affected products and days.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.events = self.log(
            "events",
            "product_id string, day date, at timestamp, add_id bigint, cart_id bigint, inventory_id string",
        )
        self.flagged = self.table(
            "flagged",
            "add_id",
            """add_id bigint, cart_id bigint, product_id string, added_at timestamp,
            last_zero_at timestamp, inventory_id string""",
        )

    @staticmethod
    def events_of(adds: DataFrame, feed: DataFrame) -> DataFrame:
        """Build the job's input stream by unioning adds with the stockout reports from a raw feed stream."""
        stockouts = valid_reports(feed).filter(F.col("available_stock") == 0)
        add_events = adds.filter(F.col("product_id").isNotNull()).withColumnRenamed(
            "added_at", "at"
        )
        stockout_events = stockouts.select(
            "product_id", F.col("updated_at").alias("at"), KEY_COLUMN
        )
        return add_events.unionByName(stockout_events, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.flagged.version().includes(batch_id):
            return
        self.events.append(
            batch.withColumn("day", F.to_date("at")).sortWithinPartitions("day"),
            batch_id,
        )

        # A new add can match the previous day's reports, and a new report can match the next day's adds.
        is_report = F.col("add_id").isNull()
        days = F.array("day", F.date_add("day", F.when(is_report, 1).otherwise(-1)))
        affected_keys = self.events.read(batch_id).select(
            "product_id", F.explode(days).alias("day")
        )
        # Pass the days as literals so that predicate pushdown skips the rest of the log.
        affected_days = [
            row.day for row in affected_keys.select("day").distinct().collect()
        ]
        event_log = self.events.read().filter(F.col("day").isin(affected_days))
        dedup_keys = ["product_id", "at", "add_id"]
        events = (
            lookup_join(
                event_log, affected_keys.distinct(), ["product_id", "day"], "left_semi"
            )
            .groupBy(sort_prefix_hash(dedup_keys), *dedup_keys)
            .agg(F.min("cart_id").alias("cart_id"), F.min(KEY_COLUMN).alias(KEY_COLUMN))
        )
        # Reports have a null add_id, so they sort before adds with the same timestamp.
        with_last_stockout = Ordering.sample(
            event_log, "product_id", ["at", "add_id"]
        ).with_columns(
            events, zero=RunningMax(F.when(is_report, F.struct("at", KEY_COLUMN)))
        )
        flagged = with_last_stockout.filter(
            ~is_report & (F.col("zero.at") >= F.col("at") - timedelta(days=1))
        ).select(
            "add_id",
            "cart_id",
            "product_id",
            F.col("at").alias("added_at"),
            F.col("zero.at").alias("last_zero_at"),
            F.col("zero")[KEY_COLUMN].alias(KEY_COLUMN),
        )
        self.flagged.upsert(flagged, batch_id)


def stream_adds_after_stockout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag adds made within one day after a warehouse reported the product out of stock."""
    job = AddsAfterStockout(
        spark, storage.resolve_output_folder(spark, output_dir, "adds-after-stockout")
    )
    adds = replay_table(spark, data_dir, "cart_adds", job.output_dir)
    feed = replay_table(spark, data_dir, "inventory_feed", job.output_dir)
    job.catch_up(job.events_of(adds, feed))
    return job.flagged.read()
