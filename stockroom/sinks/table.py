"""Persistent tables with atomic commits on plain Parquet.

Parquet can't be updated in place, and overwriting a directory breaks concurrent readers. Data
directories are therefore immutable, and a small commit log entry lists the ones that make up each
version. An interrupted write leaves an unreferenced directory, and readers continue to see the
previous version. Supports concurrent readers and a single writer.
"""

import json
import re
import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom import storage
from stockroom.functions.planning import estimate_size_bytes, sort_prefix_hash
from stockroom.sinks.buckets import bucket_id, read_bucketed, write_bucketed

# Limits how many bucket IDs a lookup collects to the driver. Past this limit, bucket size grows instead.
MAX_BUCKETS = 8192
MAX_CHANGES = 16


@dataclass(frozen=True)
class TableVersion:
    """A table version: an optional full snapshot plus subsequent upserts, oldest first."""

    number: int = 0
    snapshot: str | None = None
    changes: Sequence[str] = ()
    #: ID of the last load or micro-batch included in this version.
    progress: int | None = None
    #: Number of Spark buckets in the snapshot, bucketed by key. 1 means unbucketed.
    buckets: int = 1

    @property
    def folders(self) -> list[str]:
        return [data_dir for data_dir in (self.snapshot, *self.changes) if data_dir]

    def includes(self, step: int) -> bool:
        return self.progress is not None and step <= self.progress


class VersionedTable:
    """A keyed table with atomic overwrites, atomic upserts and load progress tracking.

    An upsert writes only the changed rows. Once there are more than ``max_changes`` upserts, the table is
    compacted into one snapshot to keep reads cheap. If the limit is None, call ``compact`` explicitly.

    Snapshots are bucketed by key into buckets of about ``bucket_bytes``. Joins on the key don't shuffle
    the snapshot, and key lookups benefit from bucket pruning.

    The last ``kept_versions`` versions stay readable. A writer deletes the directories it created once no
    retained version references them; ``expired_folders`` lists those left over from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        max_changes: int | None = MAX_CHANGES,
        kept_versions: int = 32,
        bucket_bytes: int = 64 << 20,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = StructType.fromDDL(schema)
        self.max_changes = max_changes
        self.kept_versions = kept_versions
        self.bucket_bytes = bucket_bytes
        self._last_seen: int | None = None
        # Maps each directory created by this writer to the last version that references it.
        self._own_folders: dict[str, int] = {}
        self._committing = threading.Lock()

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the empty table."""
        if number is None:
            number = self._newest_number()
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(storage.read_text(self.spark, self._entry_path(number)))
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, the latest by default. The result is isolated from later writes."""
        version = version or self.version()
        snapshot_df = self._scan(version.snapshot)
        if not version.changes:
            return snapshot_df
        changes_df = self._aged(map(self._scan, version.changes))
        unchanged_df = snapshot_df.join(
            changes_df.select(self.key), self.key, "left_anti"
        )
        latest_df = (
            self._newest(changes_df)
            if len(version.changes) > 1
            else changes_df.drop("_age")
        )
        return latest_df.unionByName(unchanged_df)

    def read_keys(
        self, keys_df: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Read only the rows whose keys appear in ``keys_df``.

        The keys are shuffled to match the buckets, or broadcast if they come from a small materialized table.
        Only matching rows are passed downstream.
        """
        version = version or self.version()
        matched_dfs = [
            scan.join(keys_df.select(self.key), self.key, "left_semi")
            for scan in self._parts_for(keys_df, version)
        ]
        return self._newest(self._aged(matched_dfs))

    def with_stored(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``stored`` struct with the given columns of the stored row for each key, or null if there is none.

        Requires one stored row per key. Only the requested columns are read. If the table is bucketed,
        ``df`` is shuffled once to match the buckets and the stored side isn't shuffled.
        """
        scans = self._parts_for(df, self.version())
        temp_cols = [f"_stored_{age}" for age in range(len(scans))]
        for temp_col, scan in zip(temp_cols, reversed(scans)):
            df = df.join(
                scan.select(self.key, F.struct(*columns).alias(temp_col)),
                self.key,
                "left",
            )
        return df.withColumn("stored", F.coalesce(*temp_cols)).drop(*temp_cols)

    def make_room(self, df: DataFrame) -> TableVersion:
        """Rebucket the table if needed before loading the materialized ``df``, and return the version to load into.

        The table is rewritten if the combined size requires bucketing for the first time, or more than twice
        the current bucket count. This is the only case in which a load shuffles the table.
        """
        version = self.version()
        num_buckets = self._buckets_for(version, estimate_size_bytes(df))
        if (
            num_buckets == 1
            or version.buckets > 1
            and num_buckets <= 2 * version.buckets
        ):
            return version
        snapshot_dir = self._write(self.read(version), num_buckets)
        return self._commit(
            TableVersion(
                version.number + 1, snapshot_dir, (), version.progress, num_buckets
            )
        )

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table from existing Parquet data without copying it. No-op if already initialized.

        The source data is never modified and must stay in place until the table's next snapshot.
        Missing columns are read as null.
        """
        if self.version().number == 0:
            self._commit(
                TableVersion(1, storage.qualify_path(self.spark, parquet_path))
            )

    def replace(self, df: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        current = self.version()
        progress = current.progress if progress is None else progress
        self._commit(self._snapshot(current.number + 1, df, progress, like=current))

    def restore(self, version: TableVersion) -> None:
        """Restore an earlier version, including its progress, as a new snapshot."""
        number = self.version().number + 1
        self._commit(
            self._snapshot(number, self.read(version), version.progress, like=version)
        )

    def upsert(
        self, df: DataFrame, progress: int | None = None, in_buckets: bool = False
    ) -> None:
        """Replace all stored rows for each key in ``df``, and insert rows with new keys.

        Set ``in_buckets`` for large upserts to bucket them like the snapshot and avoid shuffles in later joins.
        """
        data_dir = self._write(df, self.version().buckets if in_buckets else 1)
        with self._committing:
            self._add_changes(self.version(), data_dir, progress)

    def compact(self) -> None:
        """Merge the existing upserts into a new snapshot. Another thread may call ``upsert`` concurrently."""
        base = self.version()
        if not base.changes:
            return
        compacted = self._snapshot(
            base.number, self.read(base), base.progress, like=base
        )
        with self._committing:
            current = self.version()
            if current.snapshot == base.snapshot:
                new_changes = current.changes[len(base.changes) :]
                self._commit(
                    replace(
                        compacted,
                        number=current.number + 1,
                        changes=new_changes,
                        progress=current.progress,
                    )
                )

    def upsert_in_steps(
        self, df: DataFrame, step_column: str, steps: Sequence[int]
    ) -> None:
        """For each step in order, upsert the rows whose ``step_column`` equals that step.

        All rows are computed and written in a single job, but each step is committed as a separate version.
        """
        data_dir = self._new_folder()
        self._conform(df, F.col(step_column).alias("step")).write.partitionBy(
            "step"
        ).parquet(storage.join(self.path, data_dir))
        version = self.version()
        for step in steps:
            partition_dir = storage.join(data_dir, f"step={step}")
            has_rows = storage.exists(
                self.spark, storage.join(self.path, partition_dir)
            )
            version = self._add_changes(
                version, partition_dir if has_rows else None, step
            )

    def expired_folders(self) -> list[str]:
        """List table-owned directories referenced only by expired versions, for the caller to delete."""
        versions = [
            self.version(number) for number in range(1, self._newest_number() + 1)
        ]
        retained_dirs = {
            data_dir
            for version in versions[-self.kept_versions :]
            for data_dir in version.folders
        }
        owned_dirs = {
            data_dir
            for version in versions
            for data_dir in version.folders
            if ":" not in data_dir
        }
        return [
            path
            for path in map(self._path_of, sorted(owned_dirs - retained_dirs))
            if storage.exists(self.spark, path)
        ]

    def _newest_number(self) -> int:
        """Return the latest version number. The log grows with every micro-batch, so list it once and then probe."""
        if self._last_seen is None:
            latest_entry = storage.find_last_name(
                self.spark, storage.join(self.path, "log", "[0-9]*.json")
            )
            self._last_seen = (
                int(latest_entry.removesuffix(".json")) if latest_entry else 0
            )
        number = self._last_seen
        while storage.exists(self.spark, self._entry_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _add_changes(
        self, current: TableVersion, data_dir: str | None, progress: int | None
    ) -> TableVersion:
        changes = (*current.changes, data_dir) if data_dir else current.changes
        progress = current.progress if progress is None else progress
        version = TableVersion(
            current.number + 1, current.snapshot, changes, progress, current.buckets
        )
        if self.max_changes is not None and len(changes) > self.max_changes:
            version = self._snapshot(
                version.number, self.read(version), progress, like=version
            )
        return self._commit(version)

    def _commit(self, version: TableVersion) -> TableVersion:
        storage.publish_text(
            self.spark, self._entry_path(version.number), json.dumps(asdict(version))
        )
        for data_dir, last_used_version in list(self._own_folders.items()):
            if data_dir in version.folders:
                self._own_folders[data_dir] = version.number
            elif last_used_version <= version.number - self.kept_versions:
                storage.discard(self.spark, self._path_of(data_dir))
                del self._own_folders[data_dir]
        return version

    def _snapshot(
        self, number: int, df: DataFrame, progress: int | None, like: TableVersion
    ) -> TableVersion:
        """Write a full snapshot, choosing the bucket count from the size of version ``like``."""
        num_buckets = self._buckets_for(like)
        return TableVersion(
            number, self._write(df, num_buckets), (), progress, num_buckets
        )

    def _buckets_for(self, version: TableVersion, extra_bytes: int = 0) -> int:
        total_bytes = extra_bytes + sum(
            storage.size(self.spark, self._path_of(data_dir))
            for data_dir in version.folders
        )
        return max(
            min(total_bytes // self.bucket_bytes + 1, MAX_BUCKETS), version.buckets
        )

    def _write(self, df: DataFrame, num_buckets: int = 1) -> str:
        """Write a new data directory and return its relative path, suffixed with the bucket count if bucketed."""
        data_dir = self._new_folder()
        if num_buckets > 1:
            data_dir = f"{data_dir}-{num_buckets}"
            write_bucketed(
                self._conform(df), self._path_of(data_dir), self.key, num_buckets
            )
        else:
            self._conform(df).write.parquet(self._path_of(data_dir))
        self._own_folders[data_dir] = self._newest_number()
        return data_dir

    def _conform(self, df: DataFrame, *extra_cols) -> DataFrame:
        return df.select(
            *(F.col(f.name).cast(f.dataType) for f in self.schema), *extra_cols
        )

    def _parts_for(self, keys_df: DataFrame, version: TableVersion) -> list[DataFrame]:
        """Return a scan of each directory in a version, oldest first, pruned to the buckets the keys hash to."""
        bucket_ids = None
        if version.buckets > 1:
            bucket_col = bucket_id(
                F.col(self.key).cast(self.schema[self.key].dataType), version.buckets
            )
            bucket_ids = [
                row[0] for row in keys_df.select(bucket_col).distinct().collect()
            ]
        return [
            self._scan(data_dir, bucket_ids)
            for data_dir in (version.snapshot, *version.changes)
        ]

    def _path_of(self, data_dir: str) -> str:
        """Resolve a data directory. Table-owned directories use relative paths so the table can be relocated."""
        return data_dir if ":" in data_dir else storage.join(self.path, data_dir)

    def _scan(
        self, data_dir: str | None, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        if data_dir is None:
            return empty_dataframe(self.spark, self.schema)
        if bucket_match := re.fullmatch(r"data/\w+-(\d+)", data_dir):
            return read_bucketed(
                self.spark,
                self._path_of(data_dir),
                self.schema,
                self.key,
                int(bucket_match[1]),
                bucket_ids,
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._path_of(data_dir))
            .select(self.schema.names)
        )

    @staticmethod
    def _aged(dfs: Iterable[DataFrame]) -> DataFrame:
        """Union DataFrames given oldest first, adding an ``_age`` column that is 0 for the latest."""
        tagged_dfs = (
            df.withColumn("_age", F.lit(age))
            for age, df in enumerate(reversed(list(dfs)))
        )
        return reduce(DataFrame.union, tagged_dfs)

    def _newest(self, df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(sort_prefix_hash([self.key]), self.key).orderBy("_age")
        )
        return (
            df.withColumn("_rank", rank).filter("_rank = 1").select(self.schema.names)
        )

    def _entry_path(self, number: int) -> str:
        return storage.join(self.path, "log", f"{number:012d}.json")

    @staticmethod
    def _new_folder() -> str:
        return f"data/{uuid.uuid4().hex}"


class AppendLog:
    """An append-only table with one directory per micro-batch.

    Batches are written atomically and are immutable. A batch replayed after a restart is assumed to contain
    the same rows and is skipped, so each row is written exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        storage.write_atomic_if_absent(
            self.spark, self._folder(batch_id), typed_df.write.parquet
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        path = self.path if batch_id is None else self._folder(batch_id)
        if not storage.exists(self.spark, path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(self.schema.names)
        )

    def follow(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future rows, for use by a downstream job."""
        batch_glob = storage.join(storage.literal(self.path), "batch=*")
        return (
            self.spark.readStream.schema(self.schema)
            .parquet(batch_glob)
            .select(self.schema.names)
        )

    def _folder(self, batch_id: int) -> str:
        return storage.join(self.path, f"batch={batch_id}")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*columns).limit(0)
