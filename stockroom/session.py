"""Spark session configuration and helpers for the jobs. The caller owns the session lifecycle."""

import io
import threading
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stockroom import storage

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # Timestamps without a time zone are treated as UTC, and reporting days and weeks use UTC.
    "spark.sql.session.timeZone": "UTC",
    # For duplicate JSON keys the last value wins, as in browsers and document stores.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory use, so values set by the caller take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds compress well and are expensive to cleanse, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Cart and event deduplication state never expires, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ship_library_lock = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to a session. This is idempotent, and every job calls it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_session(app_name: str = "stockroom") -> SparkSession:
    """Create a session for a standalone application. The master and resource sizing are left to ``spark-submit``."""
    # Recording the Python call site of every column expression makes plans slow to build.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return configure(builder.appName(app_name).getOrCreate())


def require_utc(spark: SparkSession) -> None:
    """Raise if the session time zone isn't UTC, since parsing or formatting would silently shift timestamps."""
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    if time_zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise RuntimeError(
            f"The session time zone is {time_zone}, not UTC. Call stockroom.session.configure first."
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, so that cores don't sit idle while straggler tasks finish.

    The actions inherit the caller's job group. If one fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


def pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits stable when executors are added or removed, for scans that are read twice."""
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, for the few steps that run Python there."""
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}-tasks.zip"
    with _ship_library_lock:
        # If the package isn't a directory, it was imported from an archive already distributed by --py-files.
        if not package_dir.is_dir() or any(
            path.endswith(zip_name) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = storage.qualify_path(
            spark,
            storage.join(storage.create_scratch_folder(spark, "library"), zip_name),
        )
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
