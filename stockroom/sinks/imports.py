"""Tables of imported files, where re-importing a file replaces all of its previous rows.

Each import writes its rows once, to an immutable batch directory. A ledger keyed by file records which batch
holds each file's rows. A ledger update atomically commits reports, quarantine and findings, and soft-deletes
a file's previous rows even if the file is now empty. Earlier batches are neither read nor rewritten.

The ledger also tracks each file's size and modification time, so a directory can be imported incrementally.
Soft-deleted rows use storage and slow down reads until ``compact`` is called.
"""

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.cleansing import CHECKED_SCHEMA, FINDINGS_TYPE
from stockroom.operators.joins import lookup_join
from stockroom.schema import REPORT_COLUMNS
from stockroom.sinks.table import VersionedTable, empty_dataframe
from stockroom.sources.parquet_files import read_error

_ROW_SCHEMA = f"{CHECKED_SCHEMA}, file string, batch string"
_COUNT_COLUMNS = ("accepted_rows", "rejected_rows")
_LEDGER_SCHEMA = f"""
    file string, status string, error string, findings {FINDINGS_TYPE}, absent_columns array<string>,
    accepted_rows bigint, rejected_rows bigint, batch string, batch_rows bigint,
    stamp struct<bytes: bigint, changed_at: timestamp>
"""


class ImportSnapshot(NamedTuple):
    """A consistent snapshot of the reports, quarantine and files tables."""

    #: Accepted rows after cleansing, with their source ``file``.
    reports: DataFrame
    #: Rejected rows as strings, with their ``reasons`` and source ``file``.
    quarantine: DataFrame
    #: Each file's ``status`` (imported, missing_columns, unreadable or withdrawn), findings and, if imported, counts.
    files: DataFrame

    def reconciled(self) -> DataFrame:
        """Reconcile each file's row counts in reports and quarantine against the ledger.

        ``agrees`` is false if data was lost from storage, for example because an unexpired directory was deleted.
        """
        accepted_stats = self.reports.groupBy("file").agg(
            F.count("*").alias("report_rows"),
            F.max("updated_at").alias("newest_report"),
        )
        rejected_stats = self.quarantine.groupBy("file").agg(
            F.count("*").alias("quarantined_rows")
        )
        actual_cols = ["report_rows", "quarantined_rows"]
        files = (
            self.files.join(accepted_stats, "file", "left")
            .join(rejected_stats, "file", "left")
            .fillna(0, [*actual_cols, *_COUNT_COLUMNS])
        )
        counts_match = F.array(*actual_cols) == F.array(*_COUNT_COLUMNS)
        return files.select(
            "file",
            "status",
            *actual_cols,
            "newest_report",
            counts_match.alias("agrees"),
        )


class _Batch(NamedTuple):
    name: str
    rows: int
    #: Number of soft-deleted rows in the batch.
    hidden: int


class FileImports:
    """Manages the imports stored in one directory. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._batches = storage.join(storage.qualify_path(spark, base_dir), "batches")
        self._ledger = VersionedTable(
            spark, storage.join(base_dir, "ledger"), "file", _LEDGER_SCHEMA
        )

    def add(
        self, files: DataFrame, validated_dfs: Iterable[DataFrame]
    ) -> ImportSnapshot:
        """Import files from one or more ``cleanse_and_validate`` results that include a ``file`` column.

        ``files`` lists each ``file`` with its ``findings``, ``absent_columns``, ``error``, ``stamp`` and, if known,
        its expected row count in ``stored_rows``. On a row count mismatch, the file is marked unreadable and all
        of its rows are excluded.
        """
        batch_id = uuid.uuid4().hex
        target_table = F.when(F.isnull("rejected"), "reports").otherwise("quarantine")
        for df in validated_dfs:
            tagged_df = df.withColumns(
                {"batch": F.lit(batch_id), "table": target_table}
            )
            tagged_df.write.mode("append").partitionBy("table").parquet(
                storage.join(self._batches, batch_id)
            )

        accepted = self._scan("reports", [batch_id]).selectExpr(
            "file", "1 AS accepted_rows", "0 AS rejected_rows"
        )
        rejected = self._scan("quarantine", [batch_id]).selectExpr("file", "0", "1")
        counts = (
            accepted.union(rejected)
            .groupBy("file")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        counts = storage.materialize(counts, "counts")
        rows_read = F.col("accepted_rows") + F.col("rejected_rows")
        entries = (
            files.join(counts, "file", "left")
            .fillna(0, _COUNT_COLUMNS)
            .withColumn("error", read_error(rows_read))
        )
        status = (
            F.when(F.isnotnull("error"), "unreadable")
            .when(F.size("absent_columns") > 0, "missing_columns")
            .otherwise("imported")
        )
        updates = {
            "status": status,
            "batch": F.lit(batch_id),
            "batch_rows": F.lit(counts.agg(F.sum(rows_read)).first()[0]),
        }
        updates |= {
            name: F.when(status == "imported", F.col(name)) for name in _COUNT_COLUMNS
        }
        self._ledger.upsert(entries.withColumns(updates))
        return self.read()

    def changed(self, files: DataFrame) -> DataFrame:
        """Filter (file, stamp) rows to files that are new, modified or were previously unreadable."""
        processed = (
            self._ledger.read()
            .filter("status <> 'unreadable'")
            .select(F.struct("file", "stamp").alias("known"))
        )
        return files.join(
            processed, F.struct("file", "stamp") == F.col("known"), "left_anti"
        )

    def withdraw(self, condition: Column) -> int:
        """Soft-delete the rows of files matching a condition on ``ImportSnapshot.files`` and return the file count.

        Withdrawn files stay in the ledger, so ``changed`` skips them unless the source file is modified.
        """
        entries = self._ledger.read().filter(
            condition & (F.col("status") != "withdrawn")
        )
        entries, count = storage.materialize_with_count(entries, "withdrawn")
        if count:
            updates = {"status": F.lit("withdrawn")} | dict.fromkeys(
                _COUNT_COLUMNS, F.lit(None)
            )
            self._ledger.upsert(entries.withColumns(updates))
        return count

    def compact(self, hidden_share: float = 0.25) -> int:
        """Rewrite batches whose soft-deleted fraction exceeds ``hidden_share`` and return the live rows moved.

        Other batches aren't read. Table contents are unchanged, and a single ledger update commits the rewrite.
        The old batches are retained for in-flight readers and are listed by ``expired_folders``.
        """
        ledger = self._ledger.read()
        sparse_batches = {
            batch.name: batch
            for batch in self._live_batches(ledger)
            if batch.hidden > hidden_share * batch.rows
        }
        if not sparse_batches:
            return 0
        entries = ledger.filter(
            (F.col("status") == "imported") & F.col("batch").isin(*sparse_batches)
        )
        entries = storage.materialize(entries, "moved")
        new_batch_id = uuid.uuid4().hex
        for table in ("reports", "quarantine"):
            live_df = self._still_counting(table, sparse_batches, entries).withColumn(
                "batch", F.lit(new_batch_id)
            )
            live_df.write.parquet(
                storage.join(self._batches, new_batch_id, f"table={table}")
            )
        moved_count = sum(
            batch.rows - batch.hidden for batch in sparse_batches.values()
        )
        self._ledger.upsert(
            entries.withColumns(
                {"batch": F.lit(new_batch_id), "batch_rows": F.lit(moved_count)}
            )
        )
        return moved_count

    def read(self) -> ImportSnapshot:
        """Return a snapshot of the current tables, isolated from later imports.

        Only batches with soft-deleted rows are joined to the ledger; the rest are scanned directly.
        """
        ledger = self._ledger.read()
        batches = self._live_batches(ledger)

        def read_live_rows(table: str) -> DataFrame:
            fully_live_df = self._scan(
                table, (batch.name for batch in batches if not batch.hidden)
            )
            return fully_live_df.unionByName(
                self._still_counting(
                    table, (b.name for b in batches if b.hidden), ledger
                )
            )

        return ImportSnapshot(
            read_live_rows("reports").select(*REPORT_COLUMNS, "file"),
            read_live_rows("quarantine").select("rejected.*", "file"),
            ledger.drop("batch", "batch_rows"),
        )

    def expired_folders(self) -> list[str]:
        """List batch directories with no live rows, including those of failed imports, for the caller to delete."""
        live_batch_ids = {
            batch.name for batch in self._live_batches(self._ledger.read())
        }
        batch_dirs = storage.matches(self.spark, storage.join(self._batches, "*"))
        return [
            batch_dir
            for batch_dir in batch_dirs
            if batch_dir.rpartition("/")[2] not in live_batch_ids
        ]

    @staticmethod
    def _live_batches(ledger: DataFrame) -> list[_Batch]:
        """Collect the batches that contain live rows. There is at most one per import."""
        live_row_count = F.sum(F.col("accepted_rows") + F.col("rejected_rows")).alias(
            "counting"
        )
        batches = (
            ledger.groupBy("batch", "batch_rows")
            .agg(live_row_count)
            .filter("counting > 0")
        )
        return [
            _Batch(batch_id, total_rows, total_rows - live_rows)
            for batch_id, total_rows, live_rows in batches.collect()
        ]

    def _still_counting(
        self, table: str, batch_ids: Iterable[str], ledger: DataFrame
    ) -> DataFrame:
        live_keys = ledger.filter("status = 'imported'").select("file", "batch")
        return lookup_join(
            self._scan(table, batch_ids), live_keys, live_keys.columns, "left_semi"
        )

    def _scan(self, table: str, batch_ids: Iterable[str]) -> DataFrame:
        paths = [
            storage.join(self._batches, batch_id, f"table={table}")
            for batch_id in batch_ids
        ]
        paths = [path for path in paths if storage.exists(self.spark, path)]
        return (
            self.spark.read.schema(_ROW_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, _ROW_SCHEMA)
        )
