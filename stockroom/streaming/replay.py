"""Replay a stored table as a stream, to backfill a streaming job or rebuild its tables."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.sources.tables import read_table, table_path

DEFAULT_BATCHES = 3
# Approximate size limit per batch. Large tables are split into more batches to stay within it.
MAX_BATCH_BYTES = 8 << 30
# Below this size, the overhead of small files outweighs the benefit of reading them in parallel.
_MIN_ROWS_PER_FILE = 25_000
# Each landing directory is named after its last load. Landing a load again would stream it twice.
_LANDING_PREFIX = "up-to-load_"


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str,
    batches: int = DEFAULT_BATCHES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream all rows of a table in roughly ``batches`` micro-batches, or more if ``max_bytes`` requires it.

    Batches consist of whole files. A table with enough files is read in place; one with too few
    is copied once into smaller files under ``work_dir``.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        path = storage.join(work_dir, "landing", table_name)
        _write_landing_files(df, path, _rows_per_file(df, batches))
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(df.schema)
    if storage.size(spark, path) > batches * max_bytes:
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)
    return reader.option(
        "maxFilesPerTrigger", max(ceil(num_files / batches), 1)
    ).parquet(path)


def replay_loads(
    spark: SparkSession,
    data_dir: str,
    loads: list[int],
    work_dir: str,
    batches: int = DEFAULT_BATCHES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[DataFrame]:
    """Yield the feed as a stream repeatedly, adding the next few complete loads in order each time.

    A per-trigger file limit could split a load across batches, so the caller drains the stream after each
    yield instead. A feed partitioned by ``load_no`` is streamed in place. Any other feed is copied to a landing
    directory under ``work_dir``, skipping loads from earlier runs, so the directory can be reused across weekly runs.
    """
    feed = read_table(spark, data_dir, "inventory_feed")
    path = table_path(data_dir, "inventory_feed")
    batches = max(batches, ceil(storage.size(spark, path) / max_bytes))
    landing_dir = storage.join(work_dir, "landing")

    def split_into_batches(load_numbers: list[int]) -> list[list[int]]:
        batch_size = max(ceil(len(load_numbers) / batches), 1)
        return [
            load_numbers[start : start + batch_size]
            for start in range(0, len(load_numbers), batch_size)
        ]

    def read_landing_stream() -> DataFrame:
        return (
            spark.readStream.schema(feed.schema)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir)
        )

    if folders := storage.matches(
        spark, storage.join(storage.literal(landing_dir), f"{_LANDING_PREFIX}*")
    ):
        last_landed = max(
            int(folder.rpartition(_LANDING_PREFIX)[2]) for folder in folders
        )
        loads = [load for load in loads if load > last_landed]
        if not loads:
            yield read_landing_stream()
    elif storage.exists(spark, storage.join(path, "load_no=*")):
        # The checkpoint tracks processed files. A large maxFileAge stops it from evicting them or skipping old loads.
        for load_numbers in split_into_batches(loads):
            reader = spark.readStream.schema(feed.schema).options(
                basePath=path, maxFileAge="36500d"
            )
            yield reader.parquet(
                storage.join(path, f"load_no={{{','.join(map(str, load_numbers))}}}")
            )
        return
    rows_per_file = _rows_per_file(feed, batches)
    for load_numbers in split_into_batches(loads):
        batch_df = feed.filter(
            F.col("load_no").between(load_numbers[0], load_numbers[-1])
        )
        _write_landing_files(
            batch_df,
            storage.join(landing_dir, f"{_LANDING_PREFIX}{load_numbers[-1]}"),
            rows_per_file,
        )
        yield read_landing_stream()


def _rows_per_file(df: DataFrame, batches: int) -> int:
    """Return a row count per file that gives every batch at least one file, and large batches one per core."""
    rows_per_batch = max(ceil(df.count() / batches), 1)
    files_per_batch = min(
        ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return ceil(rows_per_batch / files_per_batch)


def _write_landing_files(df: DataFrame, folder: str, rows_per_file: int) -> None:
    storage.write_atomic_if_absent(
        df.sparkSession,
        folder,
        df.write.option("maxRecordsPerFile", rows_per_file).parquet,
    )
