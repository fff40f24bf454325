"""Base classes and helpers for streaming jobs: running micro-batches and merging them into tables exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockroom import storage
from stockroom.session import configure, run_concurrently
from stockroom.sinks.table import MAX_CHANGES, AppendLog, VersionedTable


class StreamJob(ABC):
    """Streaming queries whose tables and checkpoints share one output directory.

    After a restart, Spark reruns the unfinished batch with the same batch ID. ``process`` must
    therefore be idempotent, as ``AppendLog`` and ``merge_batch`` are.
    """

    OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = configure(spark)
        self.output_dir = output_dir

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job's queries in the background. Keyword arguments are passed to Spark's ``trigger``."""
        return [self._follow(stream, self._run_batch, "checkpoint", trigger)]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        run_concurrently(
            self.spark,
            *(
                query.awaitTermination
                for query in self.start(stream, availableNow=True)
            ),
        )

    def table(self, name: str, key: str, schema: str, **options) -> VersionedTable:
        return VersionedTable(
            self.spark, storage.join(self.output_dir, name), key, schema, **options
        )

    def log(self, name: str, schema: str) -> AppendLog:
        return AppendLog(self.spark, storage.join(self.output_dir, name), schema)

    def _follow(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_name: str,
        trigger: dict,
    ) -> StreamingQuery:
        writer = stream.writeStream.outputMode(self.OUTPUT_MODE).foreachBatch(
            process_batch
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(
            checkpointLocation=storage.join(self.output_dir, checkpoint_name)
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)


class RunningAggregate(StreamJob):
    """A job that keeps one row per key in Spark's state store and mirrors it to a table for readers.

    Each batch looks up state by key and emits the updated rows. These are appended to the table without reading it,
    so the cost of a batch depends on the rows it changes, not on the table size. ``catch_up`` compacts the table once
    enough changes accumulate. For a long-running query, call ``compact`` on the table periodically.
    """

    OUTPUT_MODE = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, key: str, schema: str
    ):
        super().__init__(spark, output_dir)
        self.result = self.table(name, key, schema, max_changes=None)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation. It has no watermark, so late data is never dropped."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        return super().start(self.aggregate(stream), **trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = self.result.version()
        if version.includes(batch_id + 1):
            # Spark only replays the last batch. Continuing would skip new rows as if they were already committed.
            raise RuntimeError(
                f"{self.result.path} is ahead of its checkpoint. Rebuild it in a new folder."
            )
        if version.includes(batch_id):
            # The batch was committed before a restart, but Spark only saves its state if it is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.result.upsert(batch, batch_id)

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact the table if it has more than ``MAX_CHANGES`` change sets."""
        if len(self.result.version().changes) > MAX_CHANGES:
            self.result.compact()


class DistinctAddsJob(StreamJob):
    """A job that deduplicates add-to-cart events by ``add_id``, however late they are redelivered."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        return super().start(stream.dropDuplicates(["add_id"]), **trigger)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only saves deduplication state if the batch is fully evaluated, and it disables adaptive
        # execution in stateful queries. Staging forces full evaluation, even for a batch that is
        # already committed, and lets adaptive execution split skewed join keys again.
        with storage.staged(batch, self.spark) as adds:
            self.process(adds, batch_id)


def merge_batch(
    table: VersionedTable,
    changes: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's rows with the stored rows for the same keys, unless the batch is already committed.

    ``changes`` has one row per key, and ``combine`` reduces each key's stored and new rows to one.
    Only the keys in ``changes`` are written.
    """
    version = table.version()
    if version.includes(batch_id):
        return
    if version.number == 0:
        table.upsert(changes, batch_id)
        return
    # The changes are read twice. Staging them also gives Spark size statistics for planning.
    with storage.staged(changes, table.spark) as changes:
        table.upsert(
            combine(table.read_keys(changes, version).unionByName(changes)), batch_id
        )


def merge_aggregates(
    table: VersionedTable, df: DataFrame, batch_id: int, *agg_exprs: Column
) -> None:
    """Apply ``merge_batch`` to a table of sums, minima and maxima. ``agg_exprs`` reduce any rows of a key to one."""

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(table.key).agg(*agg_exprs)

    merge_batch(table, aggregate_by_key(df), batch_id, aggregate_by_key)
