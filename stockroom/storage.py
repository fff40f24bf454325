"""Shared storage helpers for small control files, working directories and intermediate tables.

All access goes through the Hadoop FileSystem API, so paths and credentials resolve the same way
as they do for ``spark.read``.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_ROOT_SETTING = "spark.checkpoint.dir"

# Paths of the tables materialized in this thread's innermost ``passing_tables`` block, or None outside one.
_temp_paths: ContextVar[list[str] | None] = ContextVar("passing", default=None)


class OverlapError(ValueError):
    """Raised when a job's output would overwrite its input."""


def join(base: str, *names: str) -> str:
    """Append path segments to ``base``, which may be a plain path or a URI."""
    return "/".join([str(base).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent directory and its base name."""
    parent_dir, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent_dir}/", name


def literal(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    file_system, hadoop_path = _locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def require_no_overlap(spark: SparkSession, path: str, *folders: str) -> None:
    """Raise ``OverlapError`` if ``path`` is in any of ``folders``, which the job overwrites or reads in full."""
    for folder in folders:
        if join(qualify_path(spark, path), "").startswith(
            join(qualify_path(spark, folder), "")
        ):
            raise OverlapError(
                f"{path} can't lie inside {folder}, which the job reads or replaces as a whole"
            )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not exist."""
    file_system, target = _locate(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _locate(spark, path)[1], target
    ):
        raise OSError(f"Couldn't move {path} to {new_path}")


def require_empty_output(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output directory, or raise ``FileExistsError`` if it isn't empty."""
    if exists(spark, join(path, "*")):
        raise FileExistsError(f"{path} isn't empty")
    return qualify_path(spark, path)


def find_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sorted order, or None if nothing matches."""
    file_system, hadoop_path = _locate(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, or raise ``FileExistsError`` if it already exists."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = join(parent_dir, f".{name}.{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    file_system, target = _locate(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _locate(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by someone else")


def write_atomic_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create a directory atomically, or do nothing if it already exists.

    ``write`` populates a hidden temporary directory that Spark's readers ignore. Committed files are immutable,
    so a stream reading the parent directory sees each row exactly once, even if the writer is stopped and retried.
    """
    if exists(spark, literal(path)):
        return
    temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
    try:
        write(temp_path)
        rename(spark, temp_path, path)
    finally:
        discard(spark, temp_path)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, falling back to a temporary one in local mode."""
    root = (
        spark.conf.get(SHARED_ROOT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_ROOT_SETTING} to a folder that all executors share."
        )
    return _create_local_root()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in shared storage."""
    return join(shared_root(spark), "stockroom", f"{purpose}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in shared storage."""
    return str(output_dir) if output_dir else fresh_folder(spark, job)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory for intermediate results that is deleted when the application exits."""
    path = fresh_folder(spark, purpose)
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table is
    columnar and has a known size, so downstream steps benefit from column pruning and Spark can
    check whether it is small enough to broadcast.
    """
    path = create_scratch_folder(rows.sparkSession, purpose)
    if (tracked_paths := _temp_paths.get()) is not None:
        tracked_paths.append(path)
    return store(rows, path, rows.sparkSession)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Track the temporary tables that ``materialize`` creates in this block and delete them on exit."""
    tracked_paths = []
    token = _temp_paths.set(tracked_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in tracked_paths:
            discard(spark, path)


def materialize_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, which is collected during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows")), purpose),
        observation.get["rows"],
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the table in the given session and delete it when the block exits."""
    path = fresh_folder(spark, "staged")
    try:
        yield store(rows, path, spark)
    finally:
        discard(spark, path)


def store(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write a DataFrame as Parquet to a new or empty directory and read it back in the given session."""
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _create_local_root() -> str:
    """Create a temporary root for local sessions with no checkpoint directory. It is deleted on process exit."""
    root = tempfile.mkdtemp(prefix="stockroom-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
